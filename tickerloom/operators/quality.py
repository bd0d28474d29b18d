"""Evaluate logged predictions against actual price movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import week_start
from tickerloom.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_total,
    metrics_from_counts,
)
from tickerloom.functions.scores import is_probability, predicted_class
from tickerloom.operators.labels import with_next_move
from tickerloom.operators.runs import run_metric

PREDICTION_KEY = ("run_id", "ticker", "feature_date")
CALIBRATION_BINS = 10


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep the first valid probability logged for each run and bar."""
    valid_predictions = prediction_log.where(is_probability(F.col("p_up")))
    return valid_predictions.groupBy(*PREDICTION_KEY).agg(
        F.min("log_id").alias("log_id"), F.min_by("p_up", "log_id").alias("p_up")
    )


def evaluate_predictions(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``predicted``, plus ``next_date``, ``actual`` and ``correct`` where available."""
    next_moves = with_next_move(bars).withColumnRenamed("date", "feature_date")
    predicted = predicted_class(F.col("p_up"))
    return predictions.join(next_moves, ["ticker", "feature_date"], "left").select(
        *predictions.columns,
        predicted.alias("predicted"),
        "next_date",
        "actual",
        (predicted == F.col("actual")).alias("correct"),
    )


def prediction_outcomes(prediction_log: DataFrame, prices: DataFrame) -> DataFrame:
    """Evaluate one prediction per run and bar, dropping bars older than the log before shuffling."""
    min_feature_date = prediction_log.agg(F.min("feature_date")).scalar()
    recent_prices = prices.where(F.col("date") >= min_feature_date)
    return evaluate_predictions(
        deduplicate_predictions(prediction_log), recent_prices
    ).drop("next_date")


def _filter_known_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("actual").isNotNull())


def classification_metrics(
    df: DataFrame, *group_cols: str, actual: str = "actual"
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each group."""
    counts = df.groupBy(*group_cols).agg(*confusion_counts(actual))
    return counts.withColumns(metrics_from_counts())


def quality_by_run(outcomes: DataFrame) -> DataFrame:
    """Compute classification metrics for each run with known outcomes."""
    return classification_metrics(_filter_known_outcomes(outcomes), "run_id")


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Count predictions for all four pairs of actual and predicted direction."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("predictions"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return outcomes.agg(*confusion_counts("actual")).select(F.inline(F.array(*cells)))


def quality_over_time(outcomes: DataFrame) -> DataFrame:
    """Compute weekly counts of evaluated and pending predictions, up rates and metrics.

    Rates and metrics are null for weeks with no known outcomes.
    """
    weekly_counts = outcomes.groupBy(
        week_start("feature_date").alias("week_start")
    ).agg(
        *confusion_counts("actual"),
        F.count_if(F.col("actual").isNull()).alias("pending"),
    )
    has_outcomes = F.col("judged") > 0
    return weekly_counts.withColumn("judged", confusion_total()).select(
        "week_start",
        "judged",
        "pending",
        F.try_divide(F.col("tp") + F.col("fn"), "judged").alias("up_rate"),
        F.try_divide(F.col("tp") + F.col("fp"), "judged").alias("predicted_up_rate"),
        *(
            F.when(has_outcomes, metric).alias(name)
            for name, metric in metrics_from_counts().items()
        ),
    )


def quality_by_ticker(outcomes: DataFrame, assets: DataFrame) -> DataFrame:
    """Compare each ticker's accuracy with its majority-class baseline."""
    correct_count = F.col("tp") + F.col("tn")
    majority_count = F.greatest(F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp"))
    ticker_metrics = classification_metrics(_filter_known_outcomes(outcomes), "ticker")
    return ticker_metrics.join(
        assets.select("ticker", "asset_class"), "ticker", "left"
    ).select(
        "ticker",
        "asset_class",
        confusion_total().alias("judged"),
        "accuracy",
        F.try_divide(majority_count, confusion_total()).alias("majority_share"),
        (correct_count > majority_count).alias("beats_majority"),
        "f1",
    )


def confidence_calibration(
    outcomes: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare the mean predicted probability with the observed up rate in each ``p_up`` bin."""
    p_up = F.col("p_up")
    bin_index = F.least(F.floor(num_bins * p_up), F.lit(num_bins - 1)).cast("int")
    bin_stats = (
        _filter_known_outcomes(outcomes)
        .groupBy(bin_index.alias("bin"))
        .agg(
            F.count("*").alias("judged"),
            F.avg(p_up).alias("mean_p_up"),
            F.avg("actual").alias("up_rate"),
            F.avg((p_up - F.col("actual")) ** 2).alias("brier"),
        )
    )
    all_bins = outcomes.sparkSession.tvf.explode(
        F.sequence(F.lit(0), F.lit(num_bins - 1))
    ).toDF("bin")
    return all_bins.join(bin_stats, "bin", "left").fillna({"judged": 0})


def model_decay(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each recorded run's holdout accuracy with its live accuracy, by model age in weeks.

    Predictions may be skewed towards one run, so they are aggregated by run and day before the join.
    """
    daily_counts = (
        _filter_known_outcomes(outcomes)
        .groupBy("run_id", "feature_date")
        .agg(F.count("*").alias("judged"), F.count_if("correct").alias("right"))
    )
    holdout_metrics = runs.select(
        "run_id", "created_at", run_metric("accuracy").alias("holdout_accuracy")
    )
    age_weeks = F.floor(F.datediff("feature_date", F.to_date("created_at")) / 7).cast(
        "int"
    )
    return (
        daily_counts.join(holdout_metrics, "run_id")
        .groupBy("run_id", age_weeks.alias("age_weeks"))
        .agg(
            F.sum("judged").alias("judged"),
            (F.sum("right") / F.sum("judged")).alias("live_accuracy"),
            F.max("holdout_accuracy").alias("holdout_accuracy"),
        )
        .withColumn("decay", F.col("holdout_accuracy") - F.col("live_accuracy"))
    )
