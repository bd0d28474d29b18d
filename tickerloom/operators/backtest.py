"""Backtest a long-only strategy driven by the logged forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.scores import is_probability, predicted_class
from tickerloom.functions.series import history
from tickerloom.operators.labels import with_next_move
from tickerloom.schemas import BAR_KEY


def backtest(prediction_log: DataFrame, prices: DataFrame) -> DataFrame:
    """Simulate holding each ticker until the next bar whenever a bar's first forecast is up.

    Periods require a positive close at both ends. Transaction costs are ignored. ``hold_return``
    is the return from holding in every period, and ``max_drawdown`` is the strategy's largest
    peak-to-trough decline. Log returns turn the cumulative product into a cumulative sum.
    """
    valid_predictions = prediction_log.where(is_probability(F.col("p_up")))
    signals = valid_predictions.groupBy(
        "ticker", F.col("feature_date").alias("date")
    ).agg(predicted_class(F.min_by("p_up", "log_id")).alias("held"))
    recent_prices = prices.where(
        F.col("date") >= valid_predictions.agg(F.min("feature_date")).scalar()
    )
    price_moves = with_next_move(recent_prices).where("close > 0 AND next_close > 0")
    log_return = F.log(
        F.col("next_close").cast("double") / F.col("close").cast("double")
    )
    periods = (
        price_moves.join(signals, list(BAR_KEY))
        .withColumn("gain", log_return)
        .withColumn("wealth", F.sum(F.col("held") * F.col("gain")).over(history()))
        .withColumn("peak", F.greatest(F.max("wealth").over(history()), F.lit(0.0)))
    )
    return periods.groupBy("ticker").agg(
        F.count("*").alias("periods"),
        F.sum("held").alias("held_periods"),
        F.expm1(F.max_by("wealth", "date")).alias("strategy_return"),
        F.expm1(F.sum("gain")).alias("hold_return"),
        (1 - F.exp(F.min(F.col("wealth") - F.col("peak")))).alias("max_drawdown"),
    )
