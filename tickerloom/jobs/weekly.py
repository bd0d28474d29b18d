"""The weekly pipeline, from raw feed ingestion to forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs.features import update_features
from tickerloom.jobs.forecasting import forecast_tickers
from tickerloom.jobs.news import load_news_responses
from tickerloom.jobs.prices import load_prices
from tickerloom.jobs.training import train_and_publish
from tickerloom.models import registry
from tickerloom.models.direction import BoostingSettings
from tickerloom.operators.sentiment import NamedScorer
from tickerloom.storage.store import Store


def weekly_refresh(
    store: Store,
    assets: DataFrame,
    landed_bars: DataFrame,
    responses: DataFrame,
    scorer: NamedScorer,
    today: date,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Load prices and news, refresh features, retrain, forecast, and return a per-asset summary.

    Writes are labelled with a run ID derived from the date. The job is idempotent: a retry adds
    only missing data, does not train twice, and reports the same counts. If a newer model has been
    published, a rerun leaves both that model and this run's forecasts unchanged.
    """
    run_id = f"weekly-{today.isoformat()}"
    tomorrow = today + timedelta(days=1)
    load_prices(store, assets, landed_bars, today, run_id)
    load_news_responses(store, assets, responses, run_id)
    update_features(store, scorer, run_id)

    existing_run = registry.find_run(store, run_id)
    if existing_run is None:
        train_and_publish(store, store.features.read(), settings, run_id)
    elif registry.is_superseded(store, existing_run):
        store.forecasts.create()
        run_forecasts = store.forecasts.read(today).where(F.col("run_id") == run_id)
        return _build_summary(
            store,
            assets,
            run_forecasts.where(F.col("prediction_date") == tomorrow),
            run_id,
        )
    else:
        registry.publish_model(store, existing_run)
    return _build_summary(store, assets, forecast_tickers(store, today, run_id), run_id)


def _build_summary(
    store: Store, assets: DataFrame, forecasts: DataFrame, run_id: str
) -> DataFrame:
    bar_counts = (
        store.prices.read_label(run_id)
        .groupBy("ticker")
        .agg(F.count("*").alias("new_bars"))
    )
    news_counts = (
        store.news.read_label(run_id)
        .groupBy("ticker")
        .agg(F.count("*").alias("new_headlines"))
    )
    feature_stats = (
        store.features.read()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("feature_rows"),
            F.max("date").alias("feature_date"),
            F.max_by("sentiment_score", "date").alias("sentiment_score"),
        )
    )
    predictions = forecasts.select(
        "ticker", "direction", "confidence", "prediction_date"
    )
    summary = assets.select("ticker")
    for df in (bar_counts, news_counts, feature_stats, predictions):
        summary = summary.join(df, "ticker", "left")
    return summary.fillna(0, ["new_bars", "new_headlines", "feature_rows"])
