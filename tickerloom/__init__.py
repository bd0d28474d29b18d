"""Price indicators, news sentiment and direction forecasts for any number of tickers, on Spark."""

__version__ = "0.1.0"
