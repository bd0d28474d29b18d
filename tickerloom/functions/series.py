"""Window expressions over price bars, partitioned by ticker and ordered by date.

Each ticker has at most one bar per day, which bounds partition size and limits skew: a century
of data is under 37,000 rows for any ticker. Larger tables have more tickers and therefore more
window partitions. Window frames are measured in bars, not calendar days.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def history() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def bar_number() -> Column:
    """Return each bar's 1-based row number within its ticker."""
    return F.row_number().over(history())


def lag_bar(value: Column | str) -> Column:
    """Return the value from the previous bar."""
    return F.lag(value).over(history())


def lead_bars(value: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars ahead."""
    return F.lead(value, offset).over(history())


def forward_fill(value: Column | str, bars_back: int = 0) -> Column:
    """Return the last non-null value as of the current bar, or ``bars_back`` bars earlier."""
    frame = history().rowsBetween(Window.unboundedPreceding, -bars_back)
    return F.last(value, ignorenulls=True).over(frame)


def rolling(
    agg_func: Callable[[Column], Column], value: Column, window_size: int
) -> Column:
    """Aggregate the last ``window_size`` bars, or return null if any is missing or null."""
    frame = history().rowsBetween(1 - window_size, Window.currentRow)
    return F.when(
        F.count(value).over(frame) == window_size, agg_func(value).over(frame)
    )
