"""Compute indicators incrementally, resuming from saved state instead of the full history.

Rolling indicators look back at most 20 bars. Exponential moving averages (EMAs) depend on the
entire history, but an EMA and its weight summarize all earlier bars. A bar with this state and
the 20 bars after it are therefore enough to compute the next bar's indicators.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.indicators import MACD_SPANS, WARM_UP_BARS, with_indicators
from tickerloom.operators.smoothing import Observation
from tickerloom.schemas import INDICATOR_STATE

LOOKBACK_BARS = WARM_UP_BARS + 1
# Data can arrive this many bars late without triggering a full recompute of its ticker.
LATE_BARS = 64

# Preserves an EMA whose weight has underflowed after thousands of bars with no close.
_MIN_WEIGHT = 1e-200


def _resumed_observation(span: int) -> Observation:
    weight = F.greatest(
        F.coalesce(f"state.ema_{span}_weight", F.lit(1.0)), F.lit(_MIN_WEIGHT)
    )
    return Observation(F.coalesce(f"state.ema_{span}", "close"), weight)


def with_resumed_indicators(bars: DataFrame) -> DataFrame:
    """Add indicators, resuming from the ``state`` on a ticker's first bar if present.

    A resumed ticker's indicators are valid only after ``LOOKBACK_BARS`` bars. The updated state
    is valid on every bar.
    """
    filled_cols = {
        name: F.coalesce(f"state.known_{name}", name) for name in ("close", "volume")
    }
    observations = {span: _resumed_observation(span) for span in MACD_SPANS}
    return with_indicators(bars.withColumns(filled_cols), observations)


def resume_points(indicators: DataFrame) -> DataFrame:
    """Return an incremental checkpoint for each ticker in ``indicators``.

    ``state`` is taken from the bar at ``resume_date`` and is valid for any change after
    ``settled_date``. A short history has no resume date or state and is recomputed from
    ``first_date``.
    """
    age = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date"))) - 1
    is_resume_bar = F.col("age") == LATE_BARS + LOOKBACK_BARS
    return (
        indicators.withColumn("age", age)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max(F.when(is_resume_bar, F.col("date"))).alias("resume_date"),
            F.max(F.when(F.col("age") == LATE_BARS, F.col("date"))).alias(
                "settled_date"
            ),
            F.max(F.when(is_resume_bar, F.struct(*INDICATOR_STATE))).alias("state"),
        )
    )


def plan_restarts(changed_bars: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each changed ticker's ``first_new`` and ``read_from`` dates and any reusable state."""
    earliest_changes = changed_bars.groupBy("ticker").agg(
        F.min("date").alias("first_new")
    )
    can_resume = F.col("state").isNotNull() & (
        F.col("first_new") > F.col("settled_date")
    )
    first_date = F.least("first_date", "first_new")
    return earliest_changes.join(checkpoints, "ticker", "left").select(
        "ticker",
        "first_new",
        first_date.alias("first_date"),
        F.when(can_resume, F.col("resume_date"))
        .otherwise(first_date)
        .alias("read_from"),
        F.when(can_resume, F.col("state")).alias("state"),
    )
