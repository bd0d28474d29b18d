"""Technical indicators for daily bars.

Every ``with_...`` function preserves all rows and adds columns. All windows are partitioned by
ticker and ordered by date, so any combination needs only one shuffle. An indicator is defined as
a list of steps, each of which may reference columns from earlier steps. When indicators are added
together their steps are merged, so Spark evaluates them all in one window pass per step.
"""

from collections import ChainMap
from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import finite_or_null, ratio
from tickerloom.functions.series import bar_number, forward_fill, lag_bar, rolling
from tickerloom.operators.smoothing import Observation, with_exponential_means
from tickerloom.schemas import INDICATOR_INPUTS

# Window lengths and spans, in bars, for the indicators used by the model.
SHORT_MA_BARS = 7
LONG_MA_BARS = 21
VOLATILITY_BARS = 7
RSI_BARS = 14
STOCHASTIC_BARS = 14
MACD_SPANS = (12, 26)

# Number of initial bars per ticker before the longest window is full.
WARM_UP_BARS = LONG_MA_BARS - 1

# Prices have six decimals. Scaling to whole ticks makes double addition and subtraction exact,
# so a constant series averages to its price and offsetting values sum to 0.
_TICKS_PER_UNIT = 1e6

Steps = list[dict[str, Column]]


def _apply_indicator_steps(bars_df: DataFrame, *indicators: Steps) -> DataFrame:
    """Apply the steps of several indicators together, then drop their temporary columns."""
    input_cols = bars_df.columns
    cast_cols = {
        f"_{name}": F.col(name).cast("double")
        for name in INDICATOR_INPUTS
        if name in input_cols
    }
    df = bars_df.withColumns(cast_cols)
    for steps in zip_longest(*indicators, fillvalue={}):
        df = df.withColumns(dict(ChainMap(*steps)))
    return df.drop(
        *(
            name
            for name in df.columns
            if name.startswith("_") and name not in input_cols
        )
    )


def _close_ticks() -> Column:
    return F.rint(F.col("_close") * _TICKS_PER_UNIT)


def _percent_change_steps(input_col: str, output_col: str) -> Steps:
    filled_col = f"known_{input_col}"
    prev_col = f"_{input_col}_before"
    return [
        {
            filled_col: forward_fill(f"_{input_col}"),
            prev_col: forward_fill(f"_{input_col}", bars_back=1),
        },
        {output_col: ratio(F.col(filled_col), F.col(prev_col)) - 1},
    ]


def _volatility_steps(length: int) -> Steps:
    return [
        *_percent_change_steps("close", "daily_return"),
        {
            f"volatility_{length}": rolling(
                F.stddev_samp, finite_or_null(F.col("daily_return")), length
            )
        },
    ]


def _moving_average_steps(short_length: int, long_length: int) -> Steps:
    ticks = _close_ticks()
    return [
        {
            f"ma_{n}": rolling(F.sum, ticks, n) / (n * _TICKS_PER_UNIT)
            for n in (short_length, long_length)
        },
        {"ma_ratio": ratio(F.col(f"ma_{short_length}"), F.col(f"ma_{long_length}"))},
    ]


def _rsi_steps(length: int) -> Steps:
    ticks = _close_ticks()
    price_change = F.col("_move")
    gains = F.col("_gains")
    return [
        {"_move": (ticks - lag_bar(ticks)) / _TICKS_PER_UNIT},
        {
            "gain": F.when(price_change > 0, price_change).otherwise(0.0),
            "loss": F.when(price_change < 0, -price_change).otherwise(0.0),
        },
        {
            "_gains": rolling(F.sum, F.col("gain"), length),
            "_losses": rolling(F.sum, F.col("loss"), length),
        },
        {"rsi": 100 * F.try_divide(gains, gains + F.col("_losses"))},
    ]


def _stochastic_steps(length: int) -> Steps:
    low = F.col("lowest_low")
    high = F.col("highest_high")
    return [
        {
            "lowest_low": rolling(F.min, F.col("_low"), length),
            "highest_high": rolling(F.max, F.col("_high"), length),
        },
        {"stochastic": ratio(100 * (F.col("_close") - low), high - low)},
    ]


def with_percent_changes(bars_df: DataFrame) -> DataFrame:
    """Add ``daily_return`` and ``volume_change``: the fractional change from the previous bar.

    Null closes and volumes are forward-filled first, and the results are added as ``known_close``
    and ``known_volume``. A change from 0 to a nonzero value is infinite, and from 0 to 0 is null.
    """
    return_steps = _percent_change_steps("close", "daily_return")
    return _apply_indicator_steps(
        bars_df, return_steps, _percent_change_steps("volume", "volume_change")
    )


def with_moving_averages(
    bars_df: DataFrame,
    short_length: int = SHORT_MA_BARS,
    long_length: int = LONG_MA_BARS,
) -> DataFrame:
    """Add the short and long moving averages of the close (``ma_<length>``) and their ``ma_ratio``.

    An average is null until its window is full, and whenever the window contains a null close.
    """
    return _apply_indicator_steps(
        bars_df, _moving_average_steps(short_length, long_length)
    )


def with_volatility(bars_df: DataFrame, length: int = VOLATILITY_BARS) -> DataFrame:
    """Add ``daily_return`` and its rolling sample standard deviation, ``volatility_<length>``.

    Volatility is not annualised, and is null if the window contains a null or infinite return.
    """
    return _apply_indicator_steps(bars_df, _volatility_steps(length))


def with_relative_strength(bars_df: DataFrame, length: int = RSI_BARS) -> DataFrame:
    """Add ``gain``, ``loss`` and the relative strength index, ``rsi``.

    A price change involving a null close counts as 0. Gains and losses use simple rolling sums
    rather than Wilder's smoothing, and the RSI is null if the price is flat over the window.
    """
    return _apply_indicator_steps(bars_df, _rsi_steps(length))


def with_stochastic(bars_df: DataFrame, length: int = STOCHASTIC_BARS) -> DataFrame:
    """Add ``lowest_low``, ``highest_high`` and the unsmoothed ``stochastic`` oscillator (%K)."""
    return _apply_indicator_steps(bars_df, _stochastic_steps(length))


def with_macd(
    bars_df: DataFrame,
    spans: tuple[int, int] = MACD_SPANS,
    observations: Mapping[int, Observation] | None = None,
) -> DataFrame:
    """Add an exponential moving average ``ema_<span>`` per span, and their difference ``macd``.

    By default each bar contributes its close with a weight of 1. ``observations`` overrides this,
    so that a single row can represent all prior history when a computation is resumed.
    """
    fast, slow = spans
    default_observation = Observation(F.col("close").cast("double"), F.lit(1.0))
    ema_df = with_exponential_means(
        bars_df, observations or dict.fromkeys(spans, default_observation)
    )
    return ema_df.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))


def with_indicators(
    bars_df: DataFrame, observations: Mapping[int, Observation] | None = None
) -> DataFrame:
    """Add ``bar_no`` and all nine indicators. Spark prunes any that are not selected downstream."""
    windowed_df = _apply_indicator_steps(
        bars_df,
        [{"bar_no": bar_number()}],
        _volatility_steps(VOLATILITY_BARS),
        _percent_change_steps("volume", "volume_change"),
        _moving_average_steps(SHORT_MA_BARS, LONG_MA_BARS),
        _rsi_steps(RSI_BARS),
        _stochastic_steps(STOCHASTIC_BARS),
    )
    return with_macd(windowed_df, observations=observations)
