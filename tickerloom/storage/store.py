"""Tables maintained by the batch and streaming jobs, stored under a single root location."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tickerloom import schemas
from tickerloom.functions.metrics import METRICS
from tickerloom.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DATE,
    DOUBLE,
    FEATURES,
    HEADLINE_KEY,
    INDICATOR_INPUTS,
    INDICATOR_STATE,
    INDICATORS,
    INT,
    LONG,
    PRICE,
    STRING,
    TIMESTAMP,
    schema,
)
from tickerloom.storage.table import Table, TableSpec


def _double_fields(*names: str) -> dict:
    return dict.fromkeys(names, DOUBLE)


_BAR_KEY_FIELDS = {"ticker": STRING, "date": DATE}
_PREDICTION_FIELDS = {"direction": STRING, "confidence": DOUBLE}
_DAILY_SENTIMENT_SCHEMA = schema(
    **_BAR_KEY_FIELDS, headlines=LONG, sentiment_sum=DOUBLE, sentiment_score=DOUBLE
)

# Market data and the tables derived from it by batch jobs.
PRICES = TableSpec(
    "prices", schemas.PRICES, BAR_KEY, ("id", *BAR_KEY), time_column="date"
)
NEWS = TableSpec(
    "news",
    schemas.NEWS,
    HEADLINE_KEY,
    ("id", "published", *HEADLINE_KEY),
    time_column="published",
    long_keys=True,
)
FEATURE_ROWS = TableSpec(
    "features",
    schema(
        id=LONG,
        **_BAR_KEY_FIELDS,
        **_double_fields(*FEATURES),
        target=INT,
        created_at=TIMESTAMP,
    ),
    BAR_KEY,
    ("id", *BAR_KEY),
    time_column="date",
)
RESUME_POINTS = TableSpec(
    "resume_points",
    schema(
        ticker=STRING,
        first_date=DATE,
        resume_date=DATE,
        settled_date=DATE,
        state=schema(**_double_fields(*INDICATOR_STATE)),
    ),
    ("ticker",),
    compact_after=8,
)
DOWNLOADED_BARS = TableSpec(
    "downloaded_bars",
    schema(download_id=LONG, line_no=INT, **_BAR_KEY_FIELDS, **BAR_VALUES),
    ("download_id", "line_no"),
    time_column="date",
)
HEADLINE_SCORES = TableSpec(
    "headline_scores",
    schema(title=STRING, model=STRING, label=STRING, score=DOUBLE, sentiment=DOUBLE),
    ("title", "model"),
)

# Quarantine tables for rejected records.
REJECTED_BARS = TableSpec(
    "rejected_bars",
    schema(
        **{field.name: field.dataType for field in schemas.VENDOR_BARS}, reason=STRING
    ),
    ("arrival_id",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    schema(download_id=LONG, line_no=INT, ticker=STRING, status=STRING, line=STRING),
    ("download_id", "line_no"),
)
REJECTED_ARTICLES = TableSpec(
    "rejected_articles",
    schema(response_id=LONG, position=INT, ticker=STRING, reason=STRING),
    ("response_id", "position"),
)

# Models and their forecasts.
TRAINING_RUNS = TableSpec(
    "training_runs", schemas.TRAINING_RUNS, ("run_id",), compact_after=32
)
PUBLISHED_MODEL = TableSpec(
    "published_model",
    schema(run_id=STRING, model_path=STRING, created_at=TIMESTAMP),
    ("run_id",),
)
FORECASTS = TableSpec(
    "forecasts",
    schema(
        id=LONG,
        ticker=STRING,
        feature_date=DATE,
        p_up=DOUBLE,
        **_PREDICTION_FIELDS,
        prediction_date=DATE,
        run_id=STRING,
        created_at=TIMESTAMP,
    ),
    ("ticker", "prediction_date"),
    time_column="prediction_date",
)
HORIZON_FORECASTS = TableSpec(
    "horizon_forecasts",
    schema(
        ticker=STRING,
        horizon=INT,
        feature_date=DATE,
        train_rows=LONG,
        p_up=DOUBLE,
        **_PREDICTION_FIELDS,
    ),
    ("ticker", "horizon"),
)
ANSWERS = TableSpec(
    "answers",
    schema(
        request_id=LONG,
        ticker=STRING,
        status=STRING,
        feature_date=DATE,
        **_PREDICTION_FIELDS,
        prediction_date=DATE,
    ),
    ("request_id",),
)

# Streaming output tables, each followed by any state tables it needs.
DAILY_SENTIMENT = TableSpec(
    "daily_sentiment",
    _DAILY_SENTIMENT_SCHEMA,
    BAR_KEY,
    time_column="date",
    compact_after=256,
)
WIRE_SENTIMENT = replace(DAILY_SENTIMENT, name="wire_sentiment")
WIRE_HEADLINES = TableSpec(
    "wire_headlines",
    schema(ticker=STRING, title=STRING, article_id=LONG, published=TIMESTAMP),
    HEADLINE_KEY,
    long_keys=True,
)
LIVE_INDICATORS = TableSpec(
    "live_indicators",
    schema(
        **_BAR_KEY_FIELDS,
        **_double_fields(*INDICATORS, *INDICATOR_INPUTS, *INDICATOR_STATE),
    ),
    BAR_KEY,
    time_column="date",
)
INDICATOR_TAILS = TableSpec(
    "indicator_tails",
    schema(
        **_BAR_KEY_FIELDS,
        position=INT,
        **_double_fields(*INDICATOR_INPUTS, *INDICATOR_STATE),
    ),
    ("ticker", "position"),
    compact_after=8,
)
WEEKLY_QUALITY = TableSpec(
    "weekly_quality",
    schema(
        week_start=DATE,
        judged=LONG,
        pending=LONG,
        **_double_fields("up_rate", "predicted_up_rate", *METRICS),
    ),
    ("week_start",),
    compact_after=32,
)
LIVE_OUTCOMES = TableSpec(
    "live_outcomes",
    schema(
        ticker=STRING,
        feature_date=DATE,
        run_id=STRING,
        log_id=LONG,
        p_up=DOUBLE,
        predicted=INT,
        next_date=DATE,
        actual=INT,
    ),
    ("ticker", "feature_date", "run_id"),
    time_column="feature_date",
    compact_after=256,
)
SEEN_CLOSES = TableSpec(
    "seen_closes", schema(**_BAR_KEY_FIELDS, close=PRICE), BAR_KEY, time_column="date"
)


class Store:
    """The tables and saved models under ``location``. The constructor performs no file I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.models_folder = f"{self.location}/models"
        self.checkpoints_folder = f"{self.location}/checkpoints"
        self.tables: dict[str, Table] = {}

        self.prices = self._open(PRICES)
        self.news = self._open(NEWS)
        self.features = self._open(FEATURE_ROWS)
        self.resume_points = self._open(RESUME_POINTS)
        self.downloaded_bars = self._open(DOWNLOADED_BARS)
        self.headline_scores = self._open(HEADLINE_SCORES)

        self.rejected_bars = self._open(REJECTED_BARS)
        self.rejected_lines = self._open(REJECTED_LINES)
        self.rejected_articles = self._open(REJECTED_ARTICLES)

        self.training_runs = self._open(TRAINING_RUNS)
        self.published_model = self._open(PUBLISHED_MODEL)
        self.forecasts = self._open(FORECASTS)
        self.horizon_forecasts = self._open(HORIZON_FORECASTS)
        self.answers = self._open(ANSWERS)

        self.daily_sentiment = self._open(DAILY_SENTIMENT)
        self.wire_sentiment = self._open(WIRE_SENTIMENT)
        self.wire_headlines = self._open(WIRE_HEADLINES)
        self.live_indicators = self._open(LIVE_INDICATORS)
        self.indicator_tails = self._open(INDICATOR_TAILS)
        self.weekly_quality = self._open(WEEKLY_QUALITY)
        self.live_outcomes = self._open(LIVE_OUTCOMES)
        self.seen_closes = self._open(SEEN_CLOSES)

    def _open(self, spec: TableSpec) -> Table:
        self.tables[spec.name] = Table(self.spark, f"{self.location}/{spec.name}", spec)
        return self.tables[spec.name]
