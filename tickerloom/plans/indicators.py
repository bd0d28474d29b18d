"""Plans for computing technical indicators and labels for each stored bar."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import indicators, labels, per_ticker
from tickerloom.schemas import BAR_KEY, INDICATORS
from tickerloom.storage.dataset import read_table


def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's relative change in close and volume from the previous bar."""
    bars = indicators.with_percent_changes(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "daily_return", "volume_change")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7- and 21-bar moving averages of the close, and their ratio."""
    bars = indicators.with_moving_averages(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "ma_7", "ma_21", "ma_ratio")


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-bar rolling standard deviation of daily returns."""
    bars = indicators.with_volatility(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "volatility_7")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's gain, loss and 14-bar relative strength index (RSI)."""
    bars = indicators.with_relative_strength(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "gain", "loss", "rsi")


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs of the close with spans 12 and 26, and their difference (MACD)."""
    bars = indicators.with_macd(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "ema_12", "ema_26", "macd")


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator: the close's position in the 14-bar high-low range."""
    bars = indicators.with_stochastic(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "lowest_low", "highest_high", "stochastic")


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine technical indicators for each bar."""
    bars = indicators.with_indicators(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, *INDICATORS)


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the next bar closes higher, and flag known outcomes."""
    bars = labels.with_next_move(read_table(spark, data_dir, "prices"))
    return bars.select(*BAR_KEY, "next_date", "next_close", "target", "outcome_known")


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by its direction 1, 7 and 21 bars ahead."""
    return labels.horizon_labels(read_table(spark, data_dir, "prices"))


def apply_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recursively smoothed RSI by applying a pandas transform to each ticker."""
    prices = read_table(spark, data_dir, "prices")
    transform = per_ticker.make_smoothed_rsi_transform()
    return per_ticker.apply_per_ticker(
        prices, transform, ["close"], "smoothed_rsi double"
    )
