"""Target labels for future price direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.series import lead_bars

HORIZONS = (1, 7, 21)


def _label_direction(future_close: Column) -> Column:
    """Return 1 if ``future_close`` exceeds the close, 0 otherwise, or null if either is null."""
    return (future_close > F.col("close")).cast("int")


def with_next_move(bars_df: DataFrame) -> DataFrame:
    """Add the next bar's ``next_date`` and ``next_close``, and the price direction labels.

    ``actual`` is 1 if the price rose, 0 otherwise, and null when ``outcome_known`` is false.
    ``target``, the training label, is ``actual`` with nulls replaced by 0.
    """
    next_bar_df = bars_df.withColumns(
        {"next_date": lead_bars("date"), "next_close": lead_bars("close")}
    )
    actual = _label_direction(F.col("next_close"))
    return next_bar_df.withColumns(
        {
            "actual": actual,
            "target": F.zeroifnull(actual),
            "outcome_known": actual.isNotNull(),
        }
    )


def horizon_target_name(horizon: int) -> str:
    """Return the label column name for a horizon, measured in bars."""
    return f"target_{horizon}"


def with_horizon_targets(
    bars_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``future_date_<h>`` and ``target_<h>`` for each horizon; null where not yet known."""
    label_cols = {}
    for horizon in horizons:
        label_cols[f"future_date_{horizon}"] = lead_bars("date", horizon)
        label_cols[horizon_target_name(horizon)] = _label_direction(
            lead_bars("close", horizon)
        )
    return bars_df.withColumns(label_cols)


def horizon_labels(bars_df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return one row per bar and ``horizon``, with its ``future_date`` and ``target``."""
    label_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(f"future_date_{horizon}").alias("future_date"),
            F.col(horizon_target_name(horizon)).alias("target"),
        )
        for horizon in horizons
    ]
    return with_horizon_targets(bars_df, horizons).select(
        "ticker", "date", F.inline(F.array(*label_structs))
    )
