"""Aggregate scored headlines into one sentiment score per ticker and day.

News is heavily skewed towards a few tickers. It is first reduced to daily totals using map-side
aggregation, so downstream windows and joins see at most one row per ticker and day.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numeric import percent, ratio_or_zero
from tickerloom.functions.scores import SENTIMENT_CLASSES
from tickerloom.functions.series import history
from tickerloom.runtime.parallel import repartition_by_key
from tickerloom.schemas import BAR_KEY

# Adds ``label``, ``score`` and the signed ``sentiment`` to a DataFrame with a ``title`` column.
Scorer = Callable[[DataFrame], DataFrame]

TREND_DAYS = 7


class NamedScorer(NamedTuple):
    """A scorer and the name that identifies its output in a store."""

    name: str
    score: Scorer

    def __call__(self, headlines: DataFrame) -> DataFrame:
        return self.score(headlines)


def mean_sentiment() -> Column:
    """Return ``sentiment_sum`` divided by ``headlines``, or 0 if there are no headlines."""
    return ratio_or_zero(F.col("sentiment_sum"), F.col("headlines"))


def daily_sentiment(scored_news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``headlines``, ``sentiment_sum`` and the mean ``sentiment_score`` per ticker and day.

    Headlines are grouped by publication date, and neutral ones count as 0.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    totals = scored_news.groupBy("ticker", F.to_date("published").alias("date")).agg(
        F.count("*").alias("headlines"),
        F.sum("sentiment").alias("sentiment_sum"),
        *extra_aggs,
    )
    return totals.withColumn("sentiment_score", mean_sentiment())


def merge_daily_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Add any matching ``existing_totals`` to each ticker and day in ``new_totals``."""
    renamed_totals = existing_totals.select(
        *BAR_KEY,
        F.col("headlines").alias("_headlines"),
        F.col("sentiment_sum").alias("_sum"),
    )
    # Force a sort-merge join: stored totals compress so well that Spark would otherwise
    # broadcast millions of rows.
    totals = new_totals.join(
        renamed_totals.hint("merge"), list(BAR_KEY), "left"
    ).select(
        *BAR_KEY,
        (F.col("headlines") + F.zeroifnull("_headlines")).alias("headlines"),
        (F.col("sentiment_sum") + F.zeroifnull("_sum")).alias("sentiment_sum"),
    )
    return totals.withColumn("sentiment_score", mean_sentiment())


def attach_sentiment(bars: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add same-day ``headlines`` and ``sentiment_score`` to each bar, or 0 if there is no news.

    Uses a union and a per-ticker window instead of a join on ticker and date. Downstream
    indicators can then reuse the partitioning, so the bars are shuffled only once.
    """
    sentiment_cols = ("headlines", "sentiment_score")
    timeline = bars.withColumn("_is_bar", F.lit(True)).unionByName(
        daily_totals.select(*BAR_KEY, *sentiment_cols), allowMissingColumns=True
    )
    same_day_window = history().rangeBetween(Window.currentRow, Window.currentRow)
    filled_cols = {
        name: F.coalesce(F.max(name).over(same_day_window), F.lit(0))
        for name in sentiment_cols
    }
    return (
        repartition_by_key(timeline, "ticker")
        .withColumns(filled_cols)
        .where("_is_bar")
        .drop("_is_bar")
    )


def next_session_sentiment(bars: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Assign each day's news to the ticker's first bar on or after it, so weekend news is included.

    Avoids a range join by unioning bars with daily totals and applying a per-ticker window in
    descending date order. ``carried_over`` counts the headlines from earlier days.
    """
    sessions = bars.select(*BAR_KEY, F.col("date").alias("session"))
    news_days = daily_totals.select(*BAR_KEY, "headlines", "sentiment_sum")
    descending_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    timeline = sessions.unionByName(news_days, allowMissingColumns=True).withColumn(
        "session", F.min("session").over(descending_window)
    )
    carried_over = F.when(F.col("date") < F.col("session"), F.col("headlines"))
    totals = (
        timeline.where(F.col("session").isNotNull())
        .groupBy("ticker", "session")
        .agg(
            F.zeroifnull(F.sum("headlines")).alias("headlines"),
            F.zeroifnull(F.sum(carried_over)).alias("carried_over"),
            F.sum("sentiment_sum").alias("sentiment_sum"),
        )
    )
    return totals.select(
        "ticker",
        F.col("session").alias("date"),
        "headlines",
        "carried_over",
        mean_sentiment().alias("sentiment_score"),
    )


def sentiment_trend(daily_totals: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """For each day with news, average sentiment over the last ``days`` days and the prior period."""
    date_window = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    current_window = date_window.rangeBetween(1 - days, 0)
    prior_window = date_window.rangeBetween(1 - 2 * days, -days)
    total = F.sum("sentiment_sum")
    count = F.sum("headlines")
    return daily_totals.select(
        *BAR_KEY,
        count.over(current_window).alias(f"headlines_{days}"),
        F.try_divide(total.over(current_window), count.over(current_window)).alias(
            f"sentiment_{days}"
        ),
        F.try_divide(total.over(prior_window), count.over(prior_window)).alias(
            f"previous_{days}"
        ),
    )


def sentiment_coverage(feature_keys: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Count each ticker's zero-sentiment feature rows and headlines with no matching feature row."""
    flagged_keys = feature_keys.select(*BAR_KEY, F.lit(True).alias("is_feature"))
    is_feature = F.col("is_feature").isNotNull()
    has_no_news = F.col("headlines").isNull()
    counts = (
        flagged_keys.join(daily_totals, list(BAR_KEY), "full")
        .groupBy("ticker")
        .agg(
            F.count_if(is_feature).alias("feature_rows"),
            F.count_if(is_feature & (F.zeroifnull("sentiment_score") == 0)).alias(
                "zero_rows"
            ),
            F.count_if(has_no_news).alias("no_news_rows"),
            F.sum(F.when(is_feature, 0).otherwise(F.col("headlines"))).alias(
                "unused_headlines"
            ),
        )
    )
    return counts.where(F.col("feature_rows") > 0).select(
        "ticker",
        "feature_rows",
        "zero_rows",
        percent("zero_rows", "feature_rows").alias("zero_percent"),
        "no_news_rows",
        "unused_headlines",
    )


def compare_scorers(
    labeled_headlines: DataFrame, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Evaluate scorers against the ground-truth ``label``, returning one row per scorer and class.

    A title that cannot be scored is treated as a neutral prediction.
    """
    true_label = F.col("given")
    predicted_label = F.coalesce("label", F.lit("neutral"))
    class_counts = [
        F.struct(
            F.lit(name).alias("label"),
            F.count_if(true_label == name).alias("labeled_rows"),
            F.count_if(predicted_label == name).alias("predicted_rows"),
            F.count_if((true_label == name) & (predicted_label == name)).alias(
                "correct_rows"
            ),
        )
        for name in SENTIMENT_CLASSES
    ]
    titles = labeled_headlines.select("title", F.col("label").alias("given"))
    scorer_counts = (
        scorer(titles).agg(
            F.lit(name).alias("scorer"),
            F.array(*class_counts).alias("classes"),
            ratio_or_zero(
                F.count_if(true_label == predicted_label), F.count("*")
            ).alias("accuracy"),
        )
        for name, scorer in scorers.items()
    )
    class_stats = reduce(DataFrame.union, scorer_counts).select(
        "scorer", F.inline("classes"), "accuracy"
    )
    labeled, predicted, correct = (
        F.col(f"{prefix}_rows") for prefix in ("labeled", "predicted", "correct")
    )
    return class_stats.select(
        *class_stats.columns[:-1],
        ratio_or_zero(correct, predicted).alias("precision"),
        ratio_or_zero(correct, labeled).alias("recall"),
        ratio_or_zero(2 * correct, labeled + predicted).alias("f1"),
        "accuracy",
    )
