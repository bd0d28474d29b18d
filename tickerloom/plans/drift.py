"""Data drift and concept drift reports, and monitoring alerts to check after a weekly run.

If ``store_dir`` is set, indicators, prices, news and forecasts are read from that store. Otherwise
they are read or computed from the data directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import alerts, drift, sketches
from tickerloom.operators.distributions import stability_bins
from tickerloom.operators.drift import CURRENT_DAYS
from tickerloom.operators.features import complete_bars
from tickerloom.plans.context import AS_OF, Inputs
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import INDICATORS
from tickerloom.storage.dataset import read_table
from tickerloom.storage.store import Store


def _load_indicator_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    if store_dir:
        return Store(spark, store_dir).features.read()
    return complete_bars(read_table(spark, data_dir, "prices"))


def _pooled_values(samples: DataFrame) -> DataFrame:
    normalized = materialize(
        drift.normalize_features(samples.select("period", *INDICATORS))
    )
    return drift.unpivot_features(normalized, "period")


def drift_samples(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
    current_days: int = CURRENT_DAYS,
) -> DataFrame:
    """Split the indicator rows into a current sample and the preceding baseline."""
    return drift.drift_samples(
        _load_indicator_rows(spark, data_dir, store_dir), today, current_days
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Measure each indicator's mean shift and distribution distance from the baseline."""
    return drift.drift_report(
        _pooled_values(drift_samples(spark, data_dir, store_dir, today))
    )


def drift_psi(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Return each indicator's population stability index (PSI) and its baseline decile bins."""
    return stability_bins(
        _pooled_values(drift_samples(spark, data_dir, store_dir, today))
    )


def drift_by_ticker(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Identify drifting tickers by comparing each with its own historical baseline."""
    return drift.drift_by_ticker(drift_samples(spark, data_dir, store_dir, today))


def weekly_drift_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Replay the drift check for every past Friday to show when each indicator began to drift."""
    return drift.weekly_drift_history(
        _load_indicator_rows(spark, data_dir, store_dir), today
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Estimate each indicator's baseline and current percentiles in a single pass."""
    return sketches.feature_quantiles(drift_samples(spark, data_dir, store_dir, today))


def approx_drift_distance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each indicator's KS distance between each month and all earlier months."""
    return sketches.monthly_drift_distance(
        _load_indicator_rows(spark, data_dir, store_dir)
    )


def concept_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Track the monthly relationship between each feature and the next price move."""
    features = Inputs(spark, data_dir, store_dir, sentiment_model).features(
        "outcome_known"
    )
    return drift.concept_drift(features.where("outcome_known"))


def monitoring_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Flag drifting indicators, models that perform worse than chance, and stale asset classes."""
    inputs = Inputs(spark, data_dir, store_dir)
    assets, prediction_log, prices = map(
        inputs.table, ("assets", "prediction_log", "prices")
    )
    samples = materialize(
        drift.normalize_features(drift_samples(spark, data_dir, store_dir, today))
    )
    return (
        alerts.drift_alerts(drift.unpivot_features(samples, "period"))
        .union(alerts.error_alerts(prediction_log, prices, today))
        .union(alerts.staleness_alerts(assets, samples, today))
    )
