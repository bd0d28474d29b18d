"""The model's input rows: nine indicators, daily sentiment and the next-bar label."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_infinite
from tickerloom.operators.indicators import WARM_UP_BARS, with_indicators
from tickerloom.operators.keys import first_per_key
from tickerloom.operators.labels import (
    horizon_target_name,
    with_horizon_targets,
    with_next_move,
)
from tickerloom.operators.sentiment import Scorer, attach_sentiment, daily_sentiment
from tickerloom.schemas import BAR_KEY, FEATURES, INDICATORS

FEATURE_COLUMNS = (*BAR_KEY, *FEATURES, "target")


def is_complete() -> Column:
    """Check whether a bar has all nine indicators. Infinite values count as present.

    ``macd`` is non-null from the first close onward, so it never affects the result. Omitting it
    avoids computing the exponential moving averages when only the keys of complete rows are needed.
    """
    return reduce(
        operator.and_,
        (F.col(name).isNotNull() for name in INDICATORS if name != "macd"),
    )


def count_infinite_features() -> Column:
    """Count a feature row's infinite values."""
    return reduce(operator.add, (is_infinite(name).cast("int") for name in FEATURES))


def complete_bars(prices: DataFrame) -> DataFrame:
    """Return bars that have every indicator. Next-bar labels are computed before filtering."""
    return with_indicators(with_next_move(prices)).where(is_complete())


def feature_rows(
    prices: DataFrame,
    news: DataFrame,
    scorer: Scorer,
    *also: str,
    horizons: Sequence[int] = (),
) -> DataFrame:
    """Return the ticker, date, ten features and ``target`` for every complete bar.

    ``also`` lists extra columns to select from ``prices`` or ``with_next_move``. Each entry in
    ``horizons`` adds a ``target_<horizon>`` label column.
    """
    bars_df = attach_sentiment(prices, daily_sentiment(scorer(news)))
    label_cols = [horizon_target_name(horizon) for horizon in horizons]
    complete_df = complete_bars(with_horizon_targets(bars_df, horizons))
    return complete_df.select(*FEATURE_COLUMNS, *also, *label_cols)


def incomplete_bars(prices: DataFrame) -> DataFrame:
    """Return bars that produce no feature row, listing their null indicators in ``missing``."""
    missing_indicators = [F.when(F.col(name).isNull(), name) for name in INDICATORS]
    return (
        with_indicators(prices)
        .where(~is_complete())
        .select(
            *BAR_KEY,
            "bar_no",
            (F.col("bar_no") <= WARM_UP_BARS).alias("warm_up"),
            F.array_compact(F.array(*missing_indicators)).alias("missing"),
        )
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each ticker."""
    return first_per_key(df, ["ticker"], F.desc("date"))


def filter_tickers(df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Filter to ``tickers``, or keep all rows if empty. The filter is pushed down to the scan."""
    return df.where(F.col("ticker").isin(*tickers)) if tickers else df


def _is_loaded_before(cutoff: datetime) -> Column:
    return (
        F.col("created_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    ).eqNullSafe(True)


def filter_loaded_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows loaded before ``cutoff`` (UTC), excluding those with a null load time."""
    return df.where(_is_loaded_before(cutoff))


def filter_loaded_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows loaded at or after ``cutoff`` (UTC), including those with a null load time."""
    return df.where(~_is_loaded_before(cutoff))


def find_stale_rows(
    stored_df: DataFrame, fresh_df: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Return the keys whose stored label or sentiment differs from the recomputed value."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *BAR_KEY,
            F.col("target").alias(f"{prefix}_target"),
            F.col("sentiment_score").alias(f"{prefix}_sentiment"),
        )

    target_changed = F.col("stored_target") != F.col("fresh_target")
    sentiment_changed = (
        F.abs(F.col("stored_sentiment") - F.col("fresh_sentiment")) > tolerance
    )
    return (
        select_with_prefix(stored_df, "stored")
        .join(select_with_prefix(fresh_df, "fresh"), list(BAR_KEY))
        .where(target_changed | sentiment_changed)
        .select(
            *BAR_KEY,
            "stored_target",
            "fresh_target",
            "stored_sentiment",
            "fresh_sentiment",
        )
    )
