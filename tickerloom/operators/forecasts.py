"""User-facing forecasts and responses to forecast requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import day_after
from tickerloom.functions.scores import direction_and_confidence, is_probability
from tickerloom.operators.features import is_complete
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.keys import join_lookup


def to_outlooks(scored_df: DataFrame) -> DataFrame:
    """Convert scored rows to ``feature_date``, ``p_up``, ``direction`` and ``confidence``."""
    predictions_df = scored_df.select(
        "ticker", F.col("date").alias("feature_date"), "p_up"
    )
    return predictions_df.withColumns(direction_and_confidence(F.col("p_up")))


def to_forecasts(scored_df: DataFrame, today: date) -> DataFrame:
    """Convert scored rows to forecasts for the day after ``today``, regardless of feature date."""
    return to_outlooks(scored_df).withColumn("prediction_date", day_after(F.lit(today)))


def logged_outlooks(prediction_log_df: DataFrame) -> DataFrame:
    """Reconstruct the outlook for each distinct log entry with a valid probability."""
    valid_df = prediction_log_df.where(is_probability(F.col("p_up")))
    return (
        valid_df.withColumns(direction_and_confidence(F.col("p_up")))
        .withColumn("prediction_date", day_after("logged_at"))
        .select(
            "log_id",
            "ticker",
            "feature_date",
            "direction",
            "confidence",
            "prediction_date",
        )
        .distinct()
    )


def answer_requests(requests_df: DataFrame, outlooks_df: DataFrame) -> DataFrame:
    """Join each distinct request to its ticker's outlook and assign a ``status``.

    The status is invalid for a null ticker, not_found if there is no outlook, and ok otherwise.
    Tickers must match exactly. Predictions are precomputed per ticker rather than per request.
    """
    deduped_df = requests_df.select("request_id", "ticker", "requested_at").distinct()
    has_outlook = F.col("feature_date").isNotNull()
    status = (
        F.when(has_outlook, "ok")
        .when(F.col("ticker").isNull(), "invalid")
        .otherwise("not_found")
    )
    return join_lookup(deduped_df, outlooks_df, ["ticker"], "left").select(
        "request_id",
        "ticker",
        status.alias("status"),
        "feature_date",
        "direction",
        "confidence",
        F.when(has_outlook, day_after("requested_at")).alias("prediction_date"),
    )


def find_unknown_tickers(requests_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return requested tickers that have no feature row, with request stats and a ``reason``."""
    request_stats_df = (
        requests_df.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    requested_prices_df = prices_df.join(
        requests_df.select("ticker").distinct(), "ticker", "left_semi"
    )
    bars_df = with_indicators(requested_prices_df)
    readiness_df = bars_df.groupBy("ticker").agg(
        F.bool_or(is_complete()).alias("ready")
    )
    is_ready = F.col("ready")
    reason = F.when(is_ready.isNull(), "no_bars").when(~is_ready, "incomplete_history")
    classified_df = request_stats_df.join(readiness_df, "ticker", "left").withColumn(
        "reason", reason
    )
    return classified_df.where(F.col("reason").isNotNull()).drop("ready")
