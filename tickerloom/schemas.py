"""Column names and schemas of the input tables. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 6)
VOLUME = DecimalType(28, 6)

BAR_KEY = ("ticker", "date")
HEADLINE_KEY = ("ticker", "title")

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUES = {
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "volume": VOLUME,
}
HEADLINE_VALUES = ("published", "source", "url")

# Model input features. Saved models depend on this order.
FEATURES = (
    "daily_return",
    "ma_7",
    "ma_21",
    "ma_ratio",
    "rsi",
    "volatility_7",
    "volume_change",
    "sentiment_score",
    "macd",
    "stochastic",
)
INDICATORS = tuple(name for name in FEATURES if name != "sentiment_score")

# Input columns for the indicators, and the state carried from one bar to the next.
INDICATOR_INPUTS = ("high", "low", "close", "volume")
INDICATOR_STATE = (
    "known_close",
    "known_volume",
    "ema_12",
    "ema_12_weight",
    "ema_26",
    "ema_26_weight",
)


def schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


ASSETS = schema(ticker=STRING, asset_class=STRING, search_terms=STRING)
PRICES = schema(id=LONG, ticker=STRING, date=DATE, **BAR_VALUES, created_at=TIMESTAMP)
NEWS = schema(
    id=LONG,
    ticker=STRING,
    published=TIMESTAMP,
    title=STRING,
    source=STRING,
    url=STRING,
    created_at=TIMESTAMP,
)
VENDOR_BARS = schema(
    arrival_id=LONG,
    ticker=STRING,
    date=DATE,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    volume=LONG,
    fetched_at=TIMESTAMP,
)
BAR_DOWNLOADS = schema(
    download_id=LONG, ticker=STRING, fetched_at=TIMESTAMP, body=STRING
)
NEWS_RESPONSES = schema(
    response_id=LONG, ticker=STRING, fetched_at=TIMESTAMP, body=STRING
)
WIRE_ARTICLES = schema(
    article_id=LONG,
    published=TIMESTAMP,
    lang=STRING,
    title=STRING,
    description=STRING,
    source=STRING,
    url=STRING,
)
HEADLINE_LABELS = schema(label_id=LONG, title=STRING, label=STRING, labeled_on=DATE)
SENTIMENT_LEXICON = schema(word=STRING, weight=INT)
FORECAST_REQUESTS = schema(request_id=LONG, ticker=STRING, requested_at=TIMESTAMP)
PREDICTION_LOG = schema(
    log_id=LONG,
    run_id=STRING,
    ticker=STRING,
    feature_date=DATE,
    p_up=DOUBLE,
    logged_at=TIMESTAMP,
)
TRAINING_RUNS = schema(
    run_id=STRING,
    experiment=STRING,
    params=ArrayType(schema(name=STRING, value=STRING)),
    metrics=ArrayType(schema(name=STRING, value=DOUBLE)),
    model_path=STRING,
    created_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "assets": ASSETS,
    "prices": PRICES,
    "news": NEWS,
    "vendor_bars": VENDOR_BARS,
    "bar_downloads": BAR_DOWNLOADS,
    "news_responses": NEWS_RESPONSES,
    "wire_articles": WIRE_ARTICLES,
    "headline_labels": HEADLINE_LABELS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "forecast_requests": FORECAST_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "training_runs": TRAINING_RUNS,
}
