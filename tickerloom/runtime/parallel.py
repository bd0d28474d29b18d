"""Concurrency and repartitioning helpers for jobs that would otherwise leave cores idle."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# Spark does not split scans below _SMALLEST_SCAN_SPLIT, but as little as _TEXT_BYTES_PER_TASK
# of compressed text justifies a separate task.
_SMALLEST_SCAN_SPLIT = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 10
# Bars expand to roughly 30x their stored size when sorted with their indicators.
_STORED_BYTES_PER_TASK = 8 << 20


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks in a bounded thread pool and return their results in order.

    Fitting a model or committing a small table is a sequence of short Spark jobs, so running
    several concurrently takes little longer than one. Each thread inherits job groups and tags.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def repartition_small_text(df: DataFrame) -> DataFrame:
    """Repartition text data that is too small for Spark to split, before an expensive step.

    A DataFrame large enough to use every core is returned unchanged, with no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    partitions = min(cores, size // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(partitions)
        if partitions > 1 and size < cores * _SMALLEST_SCAN_SPLIT
        else df
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the estimated sizes of a DataFrame's sources, skipping those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a large DataFrame by ``key``, deriving the partition count from its source size.

    Spark sizes partitions by compressed bytes and caps their count, which leaves too many rows in
    each if the next step widens them or is slow. A small DataFrame is returned unchanged.
    """
    if df.isStreaming:
        return df
    partitions = math.ceil(estimate_source_bytes(df) / _STORED_BYTES_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores * math.ceil(partitions / cores), *key)
        if partitions > cores
        else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before an expensive step, when filtered rows lie in only a few files.

    A small DataFrame is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores, estimate_source_bytes(df) // _SMALLEST_SCAN_SPLIT)
    return df.repartition(partitions) if partitions > 1 else df
