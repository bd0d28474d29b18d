"""Helpers for document keys, checkpointing intermediate tables, and skew-aware joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.runtime.scratch import materialize

DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
BROADCAST_BYTES = 16 << 20
SAMPLED_SHARE = 0.01
ROWS_PER_SALT = 1000

_MISSING_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key(id_column: str = "doc_id", text: Column | str = "text") -> Column:
    """Build a document key from the ID and text hash. Keys sort by ID, with null IDs last."""
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MISSING_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text_hash")).cast(
        DOC_KEY_TYPE
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_MISSING_ID))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the key), ``doc_id`` and ``text``, filling null text with an empty string."""
    return docs.select(
        doc_key().alias("doc"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Add the document key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's uncompressed size is at most ``BROADCAST_BYTES``."""
    if _estimate_size_bytes(df) > BROADCAST_BYTES:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join materialized findings on ``doc``, broadcasting them if small to avoid shuffling text."""
    return docs.join(
        F.broadcast(findings) if fits_broadcast(findings) else findings, "doc", how
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with one row per join key.

    Spark broadcasts the lookup table if it is within the session's threshold. Otherwise, hot keys
    are detected by sampling ``df``. Their rows are salted by hashing ``salt_columns``, and the
    matching lookup rows are replicated for each salt. Sampling affects only the partitioning,
    never the result.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    if _estimate_size_bytes(lookup_df) <= conf.autoBroadcastJoinThreshold():
        return df.join(lookup_df, key, how)
    num_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(key)
    key_counts_df = (
        df.sample(SAMPLED_SHARE, seed=0).groupBy(key_hash.alias("hot")).count()
    )
    num_salts = F.least(
        F.ceil(F.col("count") / (SAMPLED_SHARE * ROWS_PER_SALT)), F.lit(num_partitions)
    )
    # Any key outside the top 2 * num_partitions by frequency fills at most half a partition.
    top_keys_df = key_counts_df.orderBy(F.desc("count")).limit(2 * num_partitions)
    hot_df = F.broadcast(
        checkpoint_to_storage(
            top_keys_df.select("hot", num_salts.alias("salts")).where("salts > 1")
        )
    )

    num_salts = F.coalesce("salts", F.lit(1))
    df, lookup_df = (
        side.join(hot_df, key_hash == F.col("hot"), "left") for side in (df, lookup_df)
    )
    df = df.withColumn("salt", F.pmod(F.xxhash64(*salt_columns), num_salts))
    lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.join(lookup_df, [key, "salt"], how).drop("hot", "salts", "salt")
