"""Deduplication and join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.runtime.parallel import estimate_source_bytes

# A broadcast filter is held as a hash table, so each key uses far more memory than its raw size.
_MAX_FILTER_BYTES = 32 << 20
_FILTER_BYTES_PER_KEY = 64
MAX_BROADCAST_KEYS = _MAX_FILTER_BYTES // _FILTER_BYTES_PER_KEY


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, with a 1-based ``position``.

    Spark also applies the rank filter on the map side (``WindowGroupLimit``), so each task
    shuffles at most ``count`` rows per key, even for hot keys.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= count)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each task shuffles only one row per key."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join a skewed fact table to a lookup with few rows per key, allowing hot keys to be split.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits
    skewed partitions. It skips the split if the operator before or after the join shares its
    partitioning, e.g. a lookup just grouped by the join key. Adding the key's hash to the join
    key forces a separate shuffle without changing the result.
    """
    fact_df, lookup_df = (
        df.withColumn("_key_hash", F.xxhash64(*key)) for df in (fact_df, lookup_df)
    )
    return fact_df.join(lookup_df, [*key, "_key_hash"], how).drop("_key_hash")


def avoid_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the table has too many rows to broadcast.

    Spark estimates size from the files, where sorted keys compress to almost nothing. Files with
    under one bit per allowed key are too small to justify a job to count their rows.
    """
    is_large = (
        estimate_source_bytes(df) * 8 > MAX_BROADCAST_KEYS
        and df.count() > MAX_BROADCAST_KEYS
    )
    return df.hint("merge") if is_large else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Drop rows of a large ``df`` that cannot join to ``keys_df``, during the scan.

    The result is a superset of the matches and should be followed by an exact join. If
    ``key_count``, the row count of ``keys_df``, is within the limit, the key hashes are broadcast
    for a semi join, which avoids shuffling the full table. Otherwise ``df`` is returned unchanged.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return df
    hashes_df = keys_df.select(F.xxhash64(*key).alias("_key_hash"))
    return df.join(
        F.broadcast(hashes_df), F.xxhash64(*key) == F.col("_key_hash"), "left_semi"
    )


def filter_new_rows(
    batch: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored_df``."""
    return batch.join(stored_df.select(*key), list(key), "left_anti")


def with_exists_flag(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other_df``."""
    keys_df = other_df.select(*key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(keys_df, list(key), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def classify_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Compare ``source_df`` with ``target_df``. Both must be unique on ``key``.

    Each row has the source's ``value_cols``, the target's other columns (such as its id) and a
    ``change``: inserted, updated or unchanged. The comparison is null-safe. Target rows missing
    from the source are omitted with ``how="left"`` and marked as deleted with ``how="full"``.
    """
    passthrough_cols = [
        name for name in target_df.columns if name not in (*key, *value_cols)
    ]
    after_df = source_df.select(*key, F.struct(*value_cols).alias("after"))
    before_df = target_df.select(
        *key, F.struct(*value_cols).alias("before"), *passthrough_cols
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "deleted")
        .when(F.col("after").eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(before_df, list(key), how).select(
        *key, "after.*", *passthrough_cols, change_type.alias("change")
    )
