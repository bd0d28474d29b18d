"""Full-history exponential moving averages (EMAs) in linear time, using only built-in windows.

With decay ``b``, the decayed sum at bar ``i`` is ``sum(b**k * x[i - k])``. It equals
``b**i * sum(x[j] * b**-j)``, which is a running sum, but ``b**-j`` overflows on long histories.
Bars are therefore split into blocks, each of which resets the scale factor and carries over the
previous block's final sum. Blocks are long enough that the contribution of any older block is
below double precision.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.series import bar_number

# Natural-log bounds on the scale factor's growth within a block. The maximum prevents overflow.
# The minimum makes the block before last negligible across the range of stored prices.
_MAX_GROWTH = 600
_MIN_GROWTH = 90


class Observation(NamedTuple):
    """A bar's contribution to an EMA: a value and its weight, measured in bars."""

    value: Column
    weight: Column


def _decay_factor(span: int) -> float:
    if span < 2:
        raise ValueError(f"A span must be at least 2, not {span}.")
    return (span - 1) / (span + 1)


def _block_length(decays: list[float]) -> int:
    length = int(_MAX_GROWTH / -math.log(min(decays)))
    if length * -math.log(max(decays)) < _MIN_GROWTH:
        raise ValueError(
            "These spans are too far apart to share a pass; add them separately."
        )
    return length


def _block_ordered_window() -> WindowSpec:
    """Return a chronological per-ticker window that reuses the sort from the per-block sums."""
    return Window.partitionBy("ticker").orderBy("_block", "date")


def _with_decayed_sums(
    bars: DataFrame, series: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add a decayed sum column for each named (term, decay) pair, treating null terms as 0."""
    block_length = _block_length([decay for _, decay in series.values()])
    bar_index = F.col("bar_no") - 1
    offset = F.col("_step")
    block_window = Window.partitionBy("ticker", "_block").orderBy("date")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = _block_ordered_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    block_sums, decayed_sums = {}, {}
    for name, (term, decay) in series.items():
        scale = F.exp(offset * -math.log(decay))
        block_sums[name] = F.sum(F.coalesce(term, F.lit(0.0)) * scale).over(
            cumulative_window
        )
        prev_block_sum = F.last(
            F.when(offset == block_length - 1, F.col(name)), ignorenulls=True
        ).over(preceding_window)
        decayed_sums[name] = (
            F.col(name) + F.coalesce(prev_block_sum, F.lit(0.0)) * decay**block_length
        ) / scale

    indexed_bars = bars.withColumns(
        {"_block": F.floor(bar_index / block_length), "_step": bar_index % block_length}
    )
    return indexed_bars.withColumns(block_sums).withColumns(decayed_sums)


def with_exponential_means(
    bars: DataFrame, observations: Mapping[int, Observation]
) -> DataFrame:
    """Add ``ema_<span>`` and its total weight, ``ema_<span>_weight``, for each span.

    A value ``k`` bars back is weighted by ``((span - 1) / (span + 1)) ** k``. On a null value,
    earlier weights still decay and the previous EMA is forward-filled. The EMA is null before
    the first non-null value.
    """
    if "bar_no" not in bars.columns:
        bars = bars.withColumn("bar_no", bar_number())
    cumulative_window = _block_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    series, ema_cols = {}, {}
    for span, (value, weight) in observations.items():
        ema_col = f"ema_{span}"
        weight_col = f"ema_{span}_weight"
        has_value = value.isNotNull()
        series[ema_col] = (value * weight, _decay_factor(span))
        series[weight_col] = (F.when(has_value, weight), _decay_factor(span))
        ema = F.when(has_value, F.try_divide(ema_col, weight_col))
        ema_cols[ema_col] = F.last(ema, ignorenulls=True).over(cumulative_window)
    return (
        _with_decayed_sums(bars, series).withColumns(ema_cols).drop("_block", "_step")
    )
