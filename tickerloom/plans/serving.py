"""Plans for generating forecasts, serving forecast requests and running the weekly refresh."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import forecasting, onboarding, studies, training, weekly
from tickerloom.models import registry
from tickerloom.models.direction import BoostingSettings, DirectionModel
from tickerloom.operators import dashboard, forecasts
from tickerloom.plans.context import (
    AS_OF,
    STUDY_TREES,
    WEEKLY_TREES,
    Inputs,
    open_store,
    load_cached_scorer,
)
from tickerloom.storage.dataset import read_table, read_tables
from tickerloom.storage.store import Store
from tickerloom.streaming.replay import replay
from tickerloom.streaming.requests import start_answering


def _open_serving_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    """Open the given store, or create a scratch store and train a model in it.

    A given store must already have a published model.
    """
    if store_dir:
        return Store(spark, store_dir)
    store = open_store(spark, data_dir, None)
    training.retrain(store, load_cached_scorer(store, data_dir))
    return store


def forecast_tickers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
    model_dir: str | None = None,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Forecast next-day direction for some or all tickers from the latest stored feature rows.

    ``model_dir`` points to a saved model that overrides the store's published model.
    """
    if model_dir and not store_dir:
        raise ValueError("A saved model needs a store to read the features from.")
    store = _open_serving_store(spark, data_dir, store_dir)
    predictions = forecasting.forecast_tickers(
        store, today, model_path=model_dir, tickers=tickers
    )
    return predictions.drop("id", "run_id", "created_at")


def answer_forecast_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process the forecast request log in one batch and return the stored responses."""
    store = _open_serving_store(spark, data_dir, store_dir)
    requests = read_table(spark, data_dir, "forecast_requests")
    forecasting.store_answers(store, requests, forecasting.get_current_outlooks(store))
    return store.answers.read()


def stream_forecast_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the forecast requests through the streaming query and return the stored responses."""
    store = _open_serving_store(spark, data_dir, store_dir)
    requests = read_table(spark, data_dir, "forecast_requests")
    replay([(requests, "request_id")], lambda source: start_answering(store, source))
    return store.answers.read()


def multi_horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    trees: int = STUDY_TREES,
) -> DataFrame:
    """Forecast every ticker's direction 1, 7 and 21 bars ahead, with one model per horizon."""
    store = open_store(spark, data_dir, store_dir)
    scorer = load_cached_scorer(store, data_dir, sentiment_model)
    return forecasting.forecast_horizons(store, scorer, BoostingSettings(trees))


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
    sentiment_model: str | None = None,
    trees: int = WEEKLY_TREES,
) -> DataFrame:
    """Ingest prices and news, refresh the features, retrain, publish, and forecast every ticker."""
    store = open_store(spark, data_dir, store_dir)
    return weekly.weekly_refresh(
        store,
        *read_tables(spark, data_dir, "assets", "vendor_bars", "news_responses"),
        load_cached_scorer(store, data_dir, sentiment_model),
        today,
        BoostingSettings(trees),
    )


def onboard_tickers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Backfill the assets that have no stored bars, and forecast them with the published model."""
    store = _open_serving_store(spark, data_dir, store_dir)
    feeds = read_tables(spark, data_dir, "assets", "vendor_bars", "news_responses")
    return onboarding.onboard_tickers(
        store, *feeds, load_cached_scorer(store, data_dir), today
    )


def audit_published_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the published model's settings, and each feature's split granularity and importance.

    ``model_dir`` selects a different model saved by one of the store's runs.
    """
    if model_dir and not store_dir:
        raise ValueError("A saved model needs a store to read the features from.")
    store = _open_serving_store(spark, data_dir, store_dir)
    run = registry.get_run_for_model(store, model_dir)
    cutoff_date = date.fromisoformat(run.params["cutoff_date"])
    model = DirectionModel.load(spark, run.model_path)
    return studies.audit_model(model, store.features.read(), cutoff_date)


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requested tickers that cannot be forecast, with request counts and the reason."""
    return forecasts.find_unknown_tickers(
        *read_tables(spark, data_dir, "forecast_requests", "prices")
    )


def ticker_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Return each tracked asset's latest price, indicators, recent sentiment and last forecast."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    tables = map(inputs.table, ("assets", "prices", "news", "prediction_log"))
    return dashboard.ticker_dashboard(*tables, inputs.scorer())
