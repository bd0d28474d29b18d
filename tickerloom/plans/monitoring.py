"""Plans for monitoring logged predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import quality
from tickerloom.operators.backtest import backtest
from tickerloom.operators.forecasts import logged_outlooks
from tickerloom.storage.dataset import read_table, read_tables


def direction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged probabilities to the direction, confidence and date shown to users."""
    return logged_outlooks(read_table(spark, data_dir, "prediction_log"))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the actual next price move."""
    return quality.prediction_outcomes(
        *read_tables(spark, data_dir, "prediction_log", "prices")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged predictions by actual and predicted direction."""
    return quality.confusion_matrix(prediction_outcomes(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, precision, recall and F1 of each model's logged predictions."""
    return quality.quality_by_run(prediction_outcomes(spark, data_dir))


def quality_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly forecast metrics and the actual and predicted rates of up moves."""
    return quality.quality_over_time(prediction_outcomes(spark, data_dir))


def quality_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled model with the majority-class baseline for each ticker."""
    assets = read_table(spark, data_dir, "assets")
    return quality.quality_by_ticker(prediction_outcomes(spark, data_dir), assets)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of predicted probabilities against the observed rate of up moves."""
    return quality.confidence_calibration(prediction_outcomes(spark, data_dir))


def model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded model's holdout accuracy with its live accuracy as it ages."""
    runs = read_table(spark, data_dir, "training_runs")
    return quality.model_decay(prediction_outcomes(spark, data_dir), runs)


def backtest_forecasts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest the logged forecasts, reporting the return and maximum drawdown per ticker."""
    return backtest(
        *read_tables(spark, data_dir, "prediction_log", "prices", store_dir=store_dir)
    )
