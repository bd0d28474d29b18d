"""Serve forecasts from the published model and the stored features."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.models import registry
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    build_training_set,
)
from tickerloom.operators.features import feature_rows, get_latest_rows, filter_tickers
from tickerloom.operators.forecasts import answer_requests, to_forecasts, to_outlooks
from tickerloom.operators.labels import HORIZONS, horizon_target_name
from tickerloom.operators.sentiment import Scorer
from tickerloom.runtime.parallel import run_concurrently
from tickerloom.runtime.scratch import materialize
from tickerloom.storage.store import Store


def store_forecasts(
    store: Store,
    features: DataFrame,
    run_id: str,
    model: DirectionModel,
    today: date,
    label: str,
) -> DataFrame:
    """Upsert a next-day forecast from each ticker's latest feature row.

    Forecasts for other tickers and dates are left unchanged.
    """
    forecasts = to_forecasts(model.score(get_latest_rows(features)), today)
    return store.forecasts.upsert(forecasts.withColumn("run_id", F.lit(run_id)), label)


def forecast_tickers(
    store: Store,
    today: date,
    label: str = "",
    model_path: str | None = None,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Store and return next-day forecasts for ``tickers`` (by default, all with features).

    Uses the published model unless ``model_path`` is set, in which case the path also serves as
    the run ID. Earlier forecasts are kept; a same-day rerun overwrites that day's forecasts.
    """
    if model_path:
        run_id = model_path
        model = DirectionModel.load(store.spark, model_path)
    else:
        run_id, model = registry.published_model(store)
    features = filter_tickers(store.features.read(), tickers)
    return store_forecasts(store, features, run_id, model, today, label)


def get_current_outlooks(store: Store) -> DataFrame:
    """Return the published model's outlook for each ticker's latest stored feature row."""
    _, model = registry.published_model(store)
    return to_outlooks(model.score(get_latest_rows(store.features.read())))


def store_answers(
    store: Store, requests: DataFrame, outlooks: DataFrame, label: str = ""
) -> DataFrame:
    """Insert and return answers for requests that have no stored answer yet."""
    return store.answers.insert_new(answer_requests(requests, outlooks), label)


def forecast_horizons(
    store: Store,
    scorer: Scorer,
    settings: BoostingSettings,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Fit and save one model per horizon on all labeled rows; store and return the forecasts."""
    prices = store.prices.read()
    news = store.news.read()
    features = materialize(feature_rows(prices, news, scorer, horizons=horizons))
    latest_features = get_latest_rows(features)

    def forecast(horizon: int) -> DataFrame:
        relabeled = features.withColumn("target", F.col(horizon_target_name(horizon)))
        training = build_training_set(relabeled.dropna(subset="target"))
        model = DirectionModel.fit(training, settings)
        model.save(registry.new_model_path(store, f"horizon_{horizon}"))
        metadata = {"horizon": F.lit(horizon), "train_rows": F.lit(training.row_count)}
        return to_outlooks(model.score(latest_features)).withColumns(metadata)

    forecasts = run_concurrently(
        store.spark, *(partial(forecast, horizon) for horizon in horizons)
    )
    return store.horizon_forecasts.replace(reduce(DataFrame.unionByName, forecasts))
