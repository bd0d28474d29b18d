"""Threshold alerts for monitoring feature drift, forecast error rate and data staleness."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.distributions import stability_bins
from tickerloom.operators.drift import CURRENT_DAYS
from tickerloom.operators.loading import get_latest_dates
from tickerloom.operators.quality import prediction_outcomes, quality_by_run

# By convention, a population stability index (PSI) above 0.25 indicates a major shift.
MAX_STABILITY_INDEX = 0.25
MAX_ERROR_RATE = 0.5
MAX_STALE_SHARE = 0.1
# A ticker is stale once it has missed a weekly load.
STALE_DAYS = 14


def _check_threshold(
    df: DataFrame, metric_name: str, subject_col: str, value: Column, threshold: float
) -> DataFrame:
    return df.select(
        F.lit(metric_name).alias("measure"),
        F.col(subject_col).alias("subject"),
        value.alias("value"),
        F.lit(threshold).alias("threshold"),
        (value > threshold).alias("alert"),
    )


def drift_alerts(
    feature_values: DataFrame, threshold: float = MAX_STABILITY_INDEX
) -> DataFrame:
    """Check each feature's population stability index."""
    psi_df = stability_bins(feature_values).where(F.col("bin") == 1)
    return _check_threshold(
        psi_df, "stability_index", "feature", F.col("psi"), threshold
    )


def error_alerts(
    prediction_log: DataFrame,
    prices: DataFrame,
    today: date,
    threshold: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Check each model's error rate in the current period."""
    recent_predictions = prediction_log.where(
        F.col("feature_date") > today - timedelta(days=CURRENT_DAYS)
    )
    run_metrics = quality_by_run(prediction_outcomes(recent_predictions, prices))
    return _check_threshold(
        run_metrics, "error_rate", "run_id", 1 - F.col("accuracy"), threshold
    )


def staleness_alerts(
    assets: DataFrame,
    features: DataFrame,
    today: date,
    threshold: float = MAX_STALE_SHARE,
) -> DataFrame:
    """Check each asset class's fraction of tickers with stale or missing features."""
    latest_dates = assets.join(
        get_latest_dates(features, "date", "newest"), "ticker", "left"
    )
    is_stale = F.when(
        F.col("newest") > today - timedelta(days=STALE_DAYS), 0
    ).otherwise(1)
    stale_shares = latest_dates.groupBy("asset_class").agg(
        F.avg(is_stale).alias("stale")
    )
    return _check_threshold(
        stale_shares, "stale_share", "asset_class", F.col("stale"), threshold
    )
