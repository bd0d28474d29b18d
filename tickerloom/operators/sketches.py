"""Single-pass estimates for monitoring very large tables. Only fixed-size sketches are shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import month_start
from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.drift import normalize_features
from tickerloom.schemas import INDICATORS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Each distribution's sketch has a rank error of about 0.001, and sampling it at evenly spaced
# ranks adds up to 0.001 more. The combined error in a KS distance stays well below 0.01.
_RANK_SKETCH_SIZE = 4096
_RANK_POINTS = 500
# 2**14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _sketch_indicators(
    df: DataFrame, group_col: str, sketch_agg: Callable[[Column], Column]
) -> DataFrame:
    """Compute a ``sketch`` and ``value_count`` of the finite values per group and indicator.

    All nine indicators are aggregated as columns before unpivoting. This keeps the number of
    groups low enough for Spark to aggregate in memory instead of sorting the values.
    """
    finite_values = {name: finite_or_null(F.col(name)) for name in INDICATORS}
    summaries = [
        F.struct(
            F.count(value).alias("value_count"), sketch_agg(value).alias("sketch")
        ).alias(name)
        for name, value in finite_values.items()
    ]
    sketches = (
        df.groupBy(group_col)
        .agg(*summaries)
        .unpivot(group_col, list(finite_values), "feature", "summary")
    )
    return sketches.select(group_col, "feature", "summary.*").where("value_count > 0")


def feature_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each indicator's finite values in each period."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = _sketch_indicators(
        samples,
        "period",
        lambda value: F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY),
    )
    estimates = F.map_from_arrays(F.lit(list(percentiles)), "sketch")
    exploded = sketches.select(
        "*", F.explode(estimates).alias("percentile", "estimate")
    )
    return exploded.select("period", "feature", "percentile", "value_count", "estimate")


def monthly_drift_distance(features: DataFrame) -> DataFrame:
    """Estimate, per indicator and month, the Kolmogorov-Smirnov distance from all earlier months.

    Each month is sketched once, and the baseline is a cumulative merge of the earlier sketches.
    The two distributions are then compared using quantiles at the same evenly spaced ranks.
    """
    normalized = normalize_features(features).withColumn(
        "month_start", month_start("date")
    )
    monthly_sketches = _sketch_indicators(
        normalized,
        "month_start",
        lambda value: F.kll_sketch_agg_double(value, _RANK_SKETCH_SIZE),
    ).withColumnsRenamed({"value_count": "current_rows", "sketch": "current"})
    feature_window = Window.partitionBy("feature").orderBy("month_start")
    baseline_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    sketch_pairs = monthly_sketches.withColumns(
        {
            "baseline_rows": F.sum("current_rows").over(baseline_window),
            "baseline": F.kll_merge_agg_double("current", _RANK_SKETCH_SIZE).over(
                baseline_window
            ),
        }
    ).where(F.col("baseline_rows") > 0)

    group_cols = ["month_start", "feature", "baseline_rows", "current_rows"]
    ranks_sql = ", ".join(f"{(i + 0.5) / _RANK_POINTS}D" for i in range(_RANK_POINTS))
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({ranks_sql})")
    )
    quantile_points = sketch_pairs.unpivot(
        group_cols, ["baseline", "current"], "period", "sketch"
    ).select(
        *group_cols,
        F.when(F.col("period") == "current", 1).otherwise(-1).alias("step"),
        F.explode(quantiles).alias("value"),
    )
    cumulative_diff = F.sum("step").over(
        Window.partitionBy("feature", "month_start").orderBy("value")
    )
    cdf_gaps = quantile_points.withColumn("gap", F.abs(cumulative_diff) / _RANK_POINTS)
    return cdf_gaps.groupBy(*group_cols).agg(F.max("gap").alias("ks_distance"))


def scoring_load(news: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct title counts.

    Titles are hashed first because the HLL sketch ignores empty strings. The cumulative union
    processes only one sketch per month.
    """
    monthly_sketches = news.groupBy(
        month_start(F.to_date("published")).alias("month_start")
    ).agg(
        F.count("*").alias("headlines"),
        F.hll_sketch_agg(F.xxhash64("title"), _DISTINCT_SKETCH_BITS).alias("titles"),
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "headlines",
        F.hll_sketch_estimate("titles").alias("distinct_titles"),
        F.hll_sketch_estimate(F.hll_union_agg("titles").over(cumulative_window)).alias(
            "titles_to_date"
        ),
    )
