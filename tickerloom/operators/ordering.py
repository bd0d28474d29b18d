"""Consecutive global row numbers without a single-partition sort of the table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.series import bar_number
from tickerloom.runtime.scratch import materialize


def _exclusive_running_sum(count_col: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(count_col).over(running_window) - F.col(count_col)


def _with_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute each ticker's ``offset``: the total ``bars`` of all preceding tickers.

    Tickers are range-partitioned and summed within each partition. Only the partition totals, one
    row per shuffle partition, go through a single task. The partition assignment is materialized
    because range boundaries are sampled and both sums must use the same ones.
    """
    partitioned_df = counts_df.repartitionByRange("ticker")
    materialized_df = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id())
    )
    totals_df = materialized_df.groupBy("slice").agg(F.sum("bars").alias("bars"))
    offsets_df = totals_df.select(
        "slice", _exclusive_running_sum("bars", Window.orderBy("slice")).alias("start")
    )
    local_offset = _exclusive_running_sum(
        "bars", Window.partitionBy("slice").orderBy("ticker")
    )
    return materialized_df.join(F.broadcast(offsets_df), "slice").select(
        "ticker", (F.col("start") + local_offset).alias("offset")
    )


def ordered_history(
    prices_df: DataFrame, tickers_df: DataFrame | None = None
) -> DataFrame:
    """Number bars by ticker and date: ``bar_no`` within each ticker and ``position`` globally.

    If ``tickers_df`` is provided, only its tickers are included.
    """
    counts_df = prices_df.groupBy("ticker").agg(F.count("*").alias("bars"))
    if tickers_df is not None:
        counts_df = counts_df.join(
            tickers_df.select("ticker").distinct(), "ticker", "left_semi"
        )
    numbered_df = prices_df.join(_with_offsets(counts_df), "ticker").withColumn(
        "bar_no", bar_number()
    )
    return numbered_df.withColumn("position", F.col("offset") + F.col("bar_no")).drop(
        "offset"
    )
