"""Exact distribution comparisons between two samples, without a full sort.

There are only a handful of features, so ranking in a window partitioned by feature would put a
ninth of the data into each task. Instead, a first pass builds a histogram of narrow, ordered
buckets to identify the few that can contain the result. A second pass ranks the distinct values
of only those buckets, each in its own window partition.

``values_df`` has the columns ``feature``, ``period`` and a finite ``value``. It is scanned twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("baseline", "current")
PSI_BINS = 10

_MIN_BIN_SHARE = 0.0001
# Buckets are log-scaled with a relative width of 0.4%. Even the full range of doubles needs
# fewer than 400,000 buckets per feature, regardless of table size.
_BUCKETS_PER_LOG_UNIT = 256
_RESOLUTION = 1e-6


def _bucketize(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing, log-scaled bucket index."""
    abs_index = F.floor(F.log1p(F.abs(value) / _RESOLUTION) * _BUCKETS_PER_LOG_UNIT)
    return F.when(value < 0, -abs_index).otherwise(abs_index)


def _period_counts() -> list[Column]:
    return [
        F.count_if(F.col("period") == period).alias(f"{period}_here")
        for period in PERIODS
    ]


def _build_histogram(values_df: DataFrame) -> DataFrame:
    """Count each period's values in a bucket (``_here``), below it (``_below``) and overall."""
    bucketed_df = values_df.withColumn("bucket", _bucketize(F.col("value")))
    counts_df = bucketed_df.groupBy("feature", "bucket").agg(*_period_counts())
    running_window = Window.partitionBy("feature").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {}
    for period in PERIODS:
        bucket_count = F.col(f"{period}_here")
        sum_cols[f"{period}_below"] = (
            F.sum(bucket_count).over(running_window) - bucket_count
        )
        sum_cols[f"{period}_total"] = F.sum(bucket_count).over(full_window)
    has_both_periods = (F.col("baseline_total") > 0) & (F.col("current_total") > 0)
    return counts_df.withColumns(sum_cols).where(has_both_periods)


def _refine_histogram(values_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Compute the histogram columns for each distinct value in the selected buckets.

    The buckets are safe to broadcast because their width bounds their count. A bucket that could
    hold n values is ranked in about sqrt(n) partitions, to avoid skew from large, tightly
    clustered values.
    """
    passthrough_cols = [
        f"{period}_{suffix}" for period in PERIODS for suffix in ("below", "total")
    ]
    selected_df = F.broadcast(buckets_df.select("feature", "bucket", *passthrough_cols))
    values_per_part = (
        F.exp(F.abs("bucket") / (2 * _BUCKETS_PER_LOG_UNIT))
        / _BUCKETS_PER_LOG_UNIT**0.5
    )
    counts_df = (
        values_df.withColumn("bucket", _bucketize(F.col("value")))
        .join(selected_df, ["feature", "bucket"])
        .groupBy("feature", "bucket", "value", *passthrough_cols)
        .agg(*_period_counts())
        .withColumn("part", F.rint(F.col("value") / (values_per_part * _RESOLUTION)))
    )
    part_key = ["feature", "bucket", "part"]
    part_window = Window.partitionBy(*part_key).orderBy("value")
    bucket_window = Window.partitionBy("feature", "bucket").orderBy("part")
    size_cols, offset_cols, below_cols = [], [], {}
    for period in PERIODS:
        count = F.col(f"{period}_here")
        offset_name = f"{period}_start"
        name = f"{period}_below"
        size_cols.append(F.sum(count).alias(f"{period}_here"))
        offset_cols.append(
            (F.sum(count).over(bucket_window) - count).alias(offset_name)
        )
        below_cols[name] = (
            F.col(name) + F.col(offset_name) + F.sum(count).over(part_window) - count
        )
    offsets_df = (
        counts_df.groupBy(*part_key).agg(*size_cols).select(*part_key, *offset_cols)
    )
    return counts_df.join(offsets_df, part_key).withColumns(below_cols)


def _cumulative_count(period: str) -> Column:
    return F.col(f"{period}_below") + F.col(f"{period}_here")


def _cumulative_share(period: str) -> Column:
    return F.try_divide(_cumulative_count(period), f"{period}_total")


def _share_below(period: str) -> Column:
    return F.try_divide(f"{period}_below", f"{period}_total")


def ks_distances(values_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``ks_distance`` of each feature seen in both periods.

    The CDF difference at any bucket's upper edge is a lower bound on the distance. Only buckets
    whose upper bound reaches the largest lower bound are refined.
    """
    cdf_diff = F.abs(_cumulative_share("baseline") - _cumulative_share("current"))
    upper_bound = F.greatest(
        _cumulative_share("baseline") - _share_below("current"),
        _cumulative_share("current") - _share_below("baseline"),
    )
    lower_bound = F.max(cdf_diff).over(Window.partitionBy("feature"))
    histogram_df = _build_histogram(values_df).withColumn("reached", lower_bound)
    candidates_df = histogram_df.where(upper_bound >= F.col("reached"))
    return (
        _refine_histogram(values_df, candidates_df)
        .groupBy("feature")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )


def stability_bins(values_df: DataFrame, num_bins: int = PSI_BINS) -> DataFrame:
    """Count both periods in the baseline's exact quantile bins and compute each feature's ``psi``.

    Edge ``k`` is the baseline value of rank ``ceil(k * n / num_bins)`` and belongs to bin ``k``.
    Duplicate edges produce empty bins, and the last bin has no upper bound. Only features with
    values in both periods are included.
    """

    def contains_edge(k: Column) -> Column:
        scaled_rank = k * F.col("baseline_total")
        within_upper_bound = scaled_rank <= num_bins * _cumulative_count("baseline")
        return within_upper_bound & (scaled_rank > num_bins * F.col("baseline_below"))

    edge_indices = F.filter(F.sequence(F.lit(1), F.lit(num_bins)), contains_edge)
    candidates_df = _build_histogram(values_df).where(F.size(edge_indices) > 0)
    edges_df = _refine_histogram(values_df, candidates_df).withColumn(
        "bin", F.explode(edge_indices)
    )

    has_upper_edge = F.col("bin") < num_bins
    feature_window = Window.partitionBy("feature")
    count_cols, shares = {}, {}
    for period in PERIODS:
        name = f"{period}_rows"
        total = F.col(f"{period}_total")
        cum_count = F.when(has_upper_edge, _cumulative_count(period)).otherwise(total)
        count_cols[name] = cum_count - F.lag(cum_count, default=0).over(
            feature_window.orderBy("bin")
        )
        shares[period] = F.greatest(F.col(name) / total, F.lit(_MIN_BIN_SHARE))
    psi_term = (shares["current"] - shares["baseline"]) * F.log(
        shares["current"] / shares["baseline"]
    )
    return edges_df.withColumns(count_cols).select(
        "feature",
        "bin",
        F.when(has_upper_edge, F.col("value")).alias("upper_edge"),
        *count_cols,
        F.sum(psi_term).over(feature_window).alias("psi"),
    )
