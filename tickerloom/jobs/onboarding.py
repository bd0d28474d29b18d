"""Onboard newly tracked tickers between weekly runs without retraining the model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs.forecasting import store_forecasts
from tickerloom.jobs.news import load_news_responses
from tickerloom.jobs.prices import load_prices
from tickerloom.models import registry
from tickerloom.operators.features import feature_rows
from tickerloom.operators.keys import join_lookup, filter_new_rows
from tickerloom.operators.sentiment import Scorer
from tickerloom.runtime.parallel import run_concurrently
from tickerloom.runtime.scratch import materialize
from tickerloom.storage.store import Store

_SCORED_NEWS_COLUMNS = ("ticker", "published", "title")


def onboard_tickers(
    store: Store,
    assets: DataFrame,
    raw_bars: DataFrame,
    responses: DataFrame,
    scorer: Scorer,
    today: date,
) -> DataFrame:
    """Backfill, build features and forecast for assets with no stored bars; return a status report.

    Nothing is written unless a model is published. Writes are labeled with the run date, so a
    rerun identifies the same new tickers and reports the same counts.
    """
    run_id, model = registry.published_model(store)
    label = f"onboard-{today.isoformat()}"
    known_tickers = store.prices.read().select("ticker").distinct()
    known_tickers = filter_new_rows(
        known_tickers, store.prices.read_label(label), ["ticker"]
    )
    new_assets = materialize(filter_new_rows(assets, known_tickers, ["ticker"]))

    def filter_new_tickers(df: DataFrame) -> DataFrame:
        return join_lookup(df, new_assets, ["ticker"], "left_semi")

    run_concurrently(
        store.spark,
        lambda: load_prices(
            store, new_assets, filter_new_tickers(raw_bars), today, label
        ),
        lambda: load_news_responses(
            store, new_assets, filter_new_tickers(responses), label
        ),
    )
    # Materialize so the feature build is sized by the new tickers' headlines, not all stored news.
    news = materialize(
        filter_new_tickers(
            store.news.read_near(new_assets, ("ticker",)).select(*_SCORED_NEWS_COLUMNS)
        )
    )
    store.features.insert_new(
        feature_rows(store.prices.read_label(label), news, scorer), label
    )
    features = store.features.read_label(label)
    forecasts = store_forecasts(store, features, run_id, model, today, label)

    tables = {
        "new_bars": store.prices,
        "new_headlines": store.news,
        "feature_rows": store.features,
    }
    report = new_assets.select("ticker")
    for name, table in tables.items():
        counts = table.read_label(label).groupBy("ticker").agg(F.count("*").alias(name))
        report = report.join(counts, "ticker", "left").fillna(0, [name])
    status = (
        F.when(F.col("new_bars") == 0, "no_bars")
        .when(F.col("feature_rows") == 0, "incomplete_history")
        .otherwise("ok")
    )
    outlooks = forecasts.drop("id", "run_id", "created_at")
    return report.select("ticker", status.alias("status"), *tables).join(
        outlooks, "ticker", "left"
    )
