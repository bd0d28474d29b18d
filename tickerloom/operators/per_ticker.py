"""Apply a user-defined pandas indicator to each ticker's history."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

TickerTransform = Callable[[pd.DataFrame], pd.DataFrame]


def apply_per_ticker(
    bars: DataFrame,
    transform: TickerTransform,
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Return ``ticker``, ``date``, ``bar_no`` and the columns ``transform`` computes for each bar.

    The transform receives one ticker's bars sorted by date, with ``ticker``, ``date`` and
    ``input_cols``; decimals are cast to doubles. It must return one row per bar matching
    ``output_schema``, a DDL string such as ``"signal double"``. NaN is converted to null. A ticker
    has at most one bar per day, so the date range bounds the size of each in-memory group.
    """
    decimal_cols = {
        field.name for field in bars.schema if isinstance(field.dataType, DecimalType)
    }
    input_exprs = [
        F.col(name).cast("double") if name in decimal_cols else F.col(name)
        for name in input_cols
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def transform_group(group: pa.Table) -> pa.Table:
        sorted_bars = group.sort_by("date")
        result_pdf = transform(
            sorted_bars.to_pandas(date_as_object=False, use_threads=False)
        )
        if len(result_pdf) != len(sorted_bars):
            raise ValueError(
                f"The rule gave {len(result_pdf)} rows for {len(sorted_bars)} bars."
            )
        key_arrays = {name: sorted_bars[name] for name in ("ticker", "date")}
        bar_no = np.arange(1, len(sorted_bars) + 1, dtype=np.int32)
        output_arrays = {
            field.name: pa.array(result_pdf[field.name], field.type)
            for field in arrow_schema
        }
        return pa.table({**key_arrays, "bar_no": bar_no, **output_arrays})

    by_ticker = bars.select("ticker", "date", *input_exprs).groupBy("ticker")
    return by_ticker.applyInArrow(
        transform_group, f"ticker string, date date, bar_no int, {output_schema}"
    )


def make_smoothed_rsi_transform(period: int = 14) -> TickerTransform:
    """Build a transform that computes ``smoothed_rsi`` from ``close`` using Wilder's smoothing.

    Average gain and loss are seeded with the simple means of the first ``period`` price changes,
    then updated with a smoothing factor of ``1 / period``. A change to or from a missing close
    is treated as zero.
    """

    def smooth(magnitudes: np.ndarray) -> pd.Series:
        seeded = magnitudes.copy()
        seeded[:period] = np.nan
        seeded[period : period + 1] = magnitudes[1 : period + 1].sum() / period
        return pd.Series(seeded).ewm(alpha=1 / period, adjust=False).mean()

    def compute_rsi(history: pd.DataFrame) -> pd.DataFrame:
        deltas = np.nan_to_num(np.diff(history["close"], prepend=np.nan))
        avg_gain = smooth(np.maximum(deltas, 0.0))
        avg_abs_change = smooth(np.abs(deltas))
        return (100 * (avg_gain / avg_abs_change)).to_frame("smoothed_rsi")

    return compute_rsi
