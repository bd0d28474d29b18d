"""Chronological train/test splits and the data checks run before training."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import percent
from tickerloom.operators.features import count_infinite_features
from tickerloom.operators.keys import top_n_per_key
from tickerloom.schemas import BAR_KEY, FEATURES

# Fraction of distinct dates used for training.
TRAIN_SHARE = Fraction(4, 5)
PREVIEW_ROWS = 5


def split_cutoff(df: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Return one row with the last training date, the ``train_share`` quantile of distinct dates.

    Only distinct dates are collected, so the date range bounds the array size regardless of the
    number of rows per date. ``train_share`` is a ``Fraction`` so that the index is exact.
    """
    if not 0 < train_share < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_share}."
        )
    cutoff_index = F.floor(
        F.size("dates") * train_share.numerator / train_share.denominator
    )
    dates = df.select("date").distinct()
    sorted_dates = dates.agg(F.sort_array(F.collect_list("date")).alias("dates"))
    return sorted_dates.select(
        F.get("dates", cutoff_index.cast("int")).alias("cutoff_date")
    )


def with_split(df: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Add the ``cutoff_date`` shared by all tickers and each row's ``split`` (train or test).

    ``df`` is scanned twice, so pass a stored or materialized table.
    """
    with_cutoff = df.withColumn("cutoff_date", split_cutoff(df, train_share).scalar())
    is_train = F.col("date") <= F.col("cutoff_date")
    return with_cutoff.withColumn("split", F.when(is_train, "train").otherwise("test"))


def purge_split(split_df: DataFrame) -> DataFrame:
    """Mark rows with no known outcome as unlabeled, and training rows that leak as purged.

    A training row leaks if its label depends on a close in the test period.
    """
    split = (
        F.when(F.col("actual").isNull(), "unlabeled")
        .when(F.col("date") > F.col("cutoff_date"), "test")
        .when(F.col("next_date") > F.col("cutoff_date"), "purged")
        .otherwise("train")
    )
    return split_df.select(
        *BAR_KEY, "next_date", split.alias("split"), F.col("actual").alias("target")
    )


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return split_df.where(F.col("split") == split_name)


def filter_trainable_rows(df: DataFrame) -> DataFrame:
    """Drop rows with infinite feature values, which cannot be used for training."""
    return df.where(count_infinite_features() == 0)


def class_balance(df: DataFrame) -> DataFrame:
    """Count ``up_rows`` and ``down_rows``, and compute the ``positive_weight`` to balance them."""
    counts = df.agg(
        F.count_if(F.col("target") == 1).alias("up_rows"),
        F.count_if(F.col("target") == 0).alias("down_rows"),
    )
    return counts.withColumn("positive_weight", F.try_divide("down_rows", "up_rows"))


def feature_matrix(split_df: DataFrame) -> DataFrame:
    """Return the ordered ``features`` array, ``target`` and class ``weight`` for each usable row.

    Rows with infinite feature values are dropped from the training set but kept in the test set.
    """
    balance = class_balance(filter_trainable_rows(filter_split(split_df, "train")))
    is_train = F.col("split") == "train"
    weight = F.when(
        is_train & (F.col("target") == 1), balance.select("positive_weight").scalar()
    )
    return split_df.where(~is_train | (count_infinite_features() == 0)).select(
        *BAR_KEY,
        "split",
        F.array(*FEATURES).alias("features"),
        "target",
        weight.otherwise(1.0).alias("weight"),
    )


def split_preview(split_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the last training rows and the first test rows, by date and then ticker."""
    last_train = (
        filter_split(split_df, "train")
        .orderBy(F.desc("date"), F.desc("ticker"))
        .limit(num_rows)
    )
    first_test = (
        filter_split(split_df, "test").orderBy("date", "ticker").limit(num_rows)
    )
    return top_n_per_key(
        last_train.unionByName(first_test), ["split"], ["date", "ticker"], num_rows
    )


def daily_audit_counts(features: DataFrame) -> DataFrame:
    """Aggregate feature rows into the daily counts used by ``training_set_audit``."""
    return features.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("target") == 1).alias("up_rows"),
        F.count_if(F.col("target") == 0).alias("down_rows"),
        F.sum(count_infinite_features()).alias("infinite_cells"),
        F.count_if(F.col("sentiment_score") == 0).alias("zero_sentiment_rows"),
    )


def training_set_audit(daily_counts: DataFrame) -> DataFrame:
    """Report size, dates, class balance, infinite values and sentiment per split and overall."""
    count_cols = [name for name in daily_counts.columns if name != "date"]
    totals = (
        with_split(daily_counts)
        .rollup("split")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .fillna({"split": "all"})
    )
    all_splits = daily_counts.sparkSession.tvf.explode(
        F.lit(["train", "test", "all"])
    ).toDF("split")
    split_totals = all_splits.join(totals, "split", "left").fillna(0, count_cols)
    return split_totals.select(
        "split",
        "row_count",
        "first_date",
        "last_date",
        "up_rows",
        "down_rows",
        F.try_divide("up_rows", "row_count").alias("up_share"),
        F.try_divide("down_rows", "up_rows").alias("class_weight"),
        "infinite_cells",
        "zero_sentiment_rows",
        percent("zero_sentiment_rows", "row_count").alias("zero_sentiment_percent"),
    )
