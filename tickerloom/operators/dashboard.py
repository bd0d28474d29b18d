"""Build the ticker dashboard table, with one row per asset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.scores import direction_and_confidence, is_probability
from tickerloom.operators.features import get_latest_rows
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.keys import first_per_key, join_lookup
from tickerloom.operators.sentiment import TREND_DAYS, Scorer
from tickerloom.runtime.scratch import materialize


def _score_last_week_news(
    latest_bars: DataFrame, news: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score and aggregate only the headlines from the week ending on each ticker's latest bar."""
    joined_news = join_lookup(
        news, latest_bars.select("ticker", "date"), ["ticker"], "inner"
    )
    recent_news = joined_news.where(
        F.datediff("date", F.to_date("published")).between(0, TREND_DAYS - 1)
    )
    return (
        scorer(recent_news)
        .groupBy("ticker")
        .agg(F.count("*").alias("headlines_7"), F.avg("sentiment").alias("sentiment_7"))
    )


def _get_latest_outlooks(prediction_log: DataFrame) -> DataFrame:
    valid_predictions = prediction_log.where(is_probability(F.col("p_up")))
    latest_predictions = first_per_key(
        valid_predictions, ["ticker"], F.desc("feature_date"), F.desc("log_id")
    )
    return latest_predictions.withColumns(
        direction_and_confidence(F.col("p_up"))
    ).select("ticker", "direction", "confidence")


def ticker_dashboard(
    assets: DataFrame,
    prices: DataFrame,
    news: DataFrame,
    prediction_log: DataFrame,
    scorer: Scorer,
) -> DataFrame:
    """Return each asset's latest bar, indicators, trailing-week sentiment and latest forecast."""
    display_columns = (
        "ticker",
        "date",
        "close",
        "daily_return",
        "ma_ratio",
        "rsi",
        "macd",
    )
    latest_bars = materialize(
        get_latest_rows(with_indicators(prices)).select(*display_columns)
    )
    return (
        assets.select("ticker", "asset_class")
        .join(latest_bars, "ticker", "left")
        .join(_score_last_week_news(latest_bars, news, scorer), "ticker", "left")
        .join(_get_latest_outlooks(prediction_log), "ticker", "left")
        .fillna(0, ["headlines_7", "sentiment_7"])
    )
