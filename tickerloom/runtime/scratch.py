"""Scratch storage and caching for intermediate results that must tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = files.make_temporary_folder(
            spark, tempfile.gettempdir(), "tickerloom"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage, deleted when its scope or application ends."""
    return files.make_temporary_folder(
        spark, _current_scope.get() or ensure_shared_folder(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the context."""
    with files.temporary_folder(
        spark, ensure_shared_folder(spark), "scope"
    ) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, enables column pruning on later reads,
    and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for actions within the context; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
