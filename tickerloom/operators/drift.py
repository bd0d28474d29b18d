"""Feature drift and concept drift metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import month_start
from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.distributions import ks_distances
from tickerloom.schemas import BAR_KEY, FEATURES, INDICATORS

# Length in days of the trailing window that is checked for drift.
CURRENT_DAYS = 30
# Compare at the precision of the stored prices, so floating-point noise is not reported as drift.
COMPARED_DECIMALS = 6

_FRIDAY = 4


def drift_samples(
    features: DataFrame, today: date, current_days: int = CURRENT_DAYS
) -> DataFrame:
    """Select the nine indicators and assign each row a ``period``: current, or baseline if older."""
    is_current = F.col("date") > today - timedelta(days=current_days)
    period = F.when(is_current, "current").otherwise("baseline")
    return features.select(*BAR_KEY, period.alias("period"), *INDICATORS)


def normalize_features(
    df: DataFrame, features: Sequence[str] = INDICATORS
) -> DataFrame:
    """Round the features for comparison and replace infinite values with null."""
    rounded_cols = {
        name: F.round(finite_or_null(F.col(name)), COMPARED_DECIMALS)
        for name in features
    }
    return df.withColumns(rounded_cols)


def unpivot_features(
    df: DataFrame, *id_cols: Column | str, features: Sequence[str] = INDICATORS
) -> DataFrame:
    """Unpivot to ``feature`` and ``value`` rows, keeping ``id_cols`` and dropping null values."""
    values_df = df.unpivot(list(id_cols), list(features), "feature", "value")
    return values_df.where(F.col("value").isNotNull())


def _mean_shift(
    mean_diff: Column, stddev: Column, min_value: Column, max_value: Column
) -> Column:
    """Scale a mean difference by the baseline standard deviation; null for a constant baseline."""
    return F.when(min_value < max_value, F.try_divide(mean_diff, stddev))


def compare_means(values_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's count and mean per period, and the ``mean_shift`` between periods."""
    baseline = F.when(F.col("period") == "baseline", F.col("value"))
    current = F.when(F.col("period") == "current", F.col("value"))
    shift = _mean_shift(
        F.avg(current) - F.avg(baseline),
        F.stddev_samp(baseline),
        F.min(baseline),
        F.max(baseline),
    )
    return values_df.groupBy(*group_cols).agg(
        F.count(baseline).alias("baseline_rows"),
        F.count(current).alias("current_rows"),
        F.avg(baseline).alias("baseline_mean"),
        F.avg(current).alias("current_mean"),
        shift.alias("mean_shift"),
    )


def drift_report(values_df: DataFrame) -> DataFrame:
    """Report every indicator's mean shift and exact KS distance between the periods."""
    all_features_df = values_df.sparkSession.tvf.explode(F.lit(list(INDICATORS))).toDF(
        "feature"
    )
    return (
        all_features_df.join(compare_means(values_df, "feature"), "feature", "left")
        .join(ks_distances(values_df), "feature", "left")
        .fillna(0, ["baseline_rows", "current_rows"])
    )


def drift_by_ticker(samples_df: DataFrame) -> DataFrame:
    """Compute the mean shift for each ticker and feature that has values in both periods."""
    values_df = unpivot_features(normalize_features(samples_df), "ticker", "period")
    shifts_df = compare_means(values_df, "ticker", "feature")
    return shifts_df.where((F.col("baseline_rows") > 0) & (F.col("current_rows") > 0))


def _daily_moments(features: DataFrame, today: date) -> DataFrame:
    """Aggregate each indicator for every calendar day from the first row through ``today``.

    ``total`` and ``squares`` are centred on the feature's first daily mean, so they can be summed
    over any date range without the catastrophic cancellation of raw sums of squares.
    """
    normalized_df = normalize_features(features.where(F.col("date") <= today))
    daily_df = (
        normalized_df.unpivot("date", list(INDICATORS), "feature", "value")
        .groupBy("feature", "date")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    feature_window = Window.partitionBy("feature").orderBy("date")
    centred_df = daily_df.withColumns(
        {
            "offset": F.col("mean")
            - F.first("mean", ignorenulls=True).over(feature_window),
            "until": F.coalesce(
                F.date_sub(F.lead("date").over(feature_window), 1), F.lit(today)
            ),
        }
    )
    count = F.when(F.col("day") == F.col("date"), F.col("count"))
    offset = F.col("offset")
    return centred_df.withColumn("day", F.explode(F.sequence("date", "until"))).select(
        "feature",
        "day",
        count.alias("count"),
        (count * offset).alias("total"),
        (count * (F.col("variance") + offset * offset)).alias("squares"),
        "lowest",
        "highest",
    )


def weekly_drift_history(
    features: DataFrame, today: date, current_days: int = CURRENT_DAYS
) -> DataFrame:
    """Compute each indicator's mean shift as of every past Friday.

    The input is scanned once and pre-aggregated to daily sums, which are reused for every week.
    """
    feature_window = Window.partitionBy("feature").orderBy("day")
    current_window = feature_window.rowsBetween(1 - current_days, Window.currentRow)
    baseline_window = feature_window.rowsBetween(
        Window.unboundedPreceding, -current_days
    )
    sums_df = _daily_moments(features, today).select(
        F.col("day").alias("as_of"),
        "feature",
        F.sum("count").over(baseline_window).alias("baseline_rows"),
        F.sum("count").over(current_window).alias("current_rows"),
        F.sum("total").over(baseline_window).alias("baseline_total"),
        F.sum("total").over(current_window).alias("current_total"),
        F.sum("squares").over(baseline_window).alias("squares"),
        F.min("lowest").over(baseline_window).alias("lowest"),
        F.max("highest").over(baseline_window).alias("highest"),
    )
    baseline_mean = F.try_divide("baseline_total", "baseline_rows")
    sum_sq_deviations = F.col("squares") - F.col("baseline_total") * baseline_mean
    shift = _mean_shift(
        F.try_divide("current_total", "current_rows") - baseline_mean,
        F.sqrt(F.try_divide(sum_sq_deviations, F.col("baseline_rows") - 1)),
        F.col("lowest"),
        F.col("highest"),
    )
    return (
        sums_df.where(F.weekday("as_of") == _FRIDAY)
        .select(
            "as_of",
            "feature",
            "baseline_rows",
            "current_rows",
            shift.alias("mean_shift"),
        )
        .fillna(0, ["baseline_rows", "current_rows"])
    )


def concept_drift(labelled_df: DataFrame) -> DataFrame:
    """Compute each feature's monthly correlation with ``target``; null if either is constant."""
    values_df = unpivot_features(
        normalize_features(labelled_df, FEATURES), "date", "target", features=FEATURES
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("target") < F.max("target")
    )
    correlation = F.try_divide(
        F.covar_pop("value", "target"), F.stddev_pop("value") * F.stddev_pop("target")
    )
    return values_df.groupBy(month_start("date").alias("month_start"), "feature").agg(
        F.count("*").alias("row_count"),
        F.avg("target").alias("up_rate"),
        F.when(has_variance, correlation).alias("correlation"),
    )
