"""Plans for scoring headlines and aggregating daily sentiment."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import exceeds_scoring_limit
from tickerloom.jobs.news import score_new_titles, read_cached_scores
from tickerloom.models.headlines import HeadlineModel, filter_valid_labels
from tickerloom.models.pretrained import PretrainedScorer, make_onnx_loader
from tickerloom.operators import sentiment
from tickerloom.operators.features import complete_bars, filter_loaded_before
from tickerloom.operators.sketches import scoring_load
from tickerloom.plans.context import (
    EARLIER_LOAD,
    WORD_LIST,
    Inputs,
    load_named_scorer,
    open_store,
    default_model_path,
)
from tickerloom.runtime.scratch import make_scratch_folder
from tickerloom.schemas import BAR_KEY
from tickerloom.storage.dataset import read_table

# The headline classifier is trained on labels assigned before this date and tested on the rest.
LABEL_CUTOFF = date(2025, 1, 1)


def _headline_report(scored: DataFrame) -> DataFrame:
    is_truncated = exceeds_scoring_limit("title").alias("truncated")
    return scored.select("id", "ticker", is_truncated, "label", "score", "sentiment")


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each headline a class and a signed score using the word-list scorer."""
    inputs = Inputs(spark, data_dir, sentiment_model=WORD_LIST)
    return _headline_report(inputs.scorer()(inputs.table("news")))


def score_headlines_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each headline a class and a signed score using a pretrained ONNX language model.

    ``model_dir`` defaults to the model in the data directory.
    """
    scorer = PretrainedScorer(
        make_onnx_loader(spark, model_dir or default_model_path(data_dir))
    )
    return _headline_report(scorer(read_table(spark, data_dir, "news")))


def compare_sentiment_scorers(
    spark: SparkSession, data_dir: str, sentiment_model: str | None = None
) -> DataFrame:
    """Evaluate the word-list and pretrained scorers against the manual labels, per class."""
    models = {
        WORD_LIST: WORD_LIST,
        "pretrained": sentiment_model or default_model_path(data_dir),
    }
    scorers = {
        name: Inputs(spark, data_dir, sentiment_model=model).scorer()
        for name, model in models.items()
    }
    labels = filter_valid_labels(read_table(spark, data_dir, "headline_labels"))
    return sentiment.compare_scorers(labels, scorers)


def score_new_headlines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    earlier_load: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Score titles with no cached score and return all scores. ``run_no`` is 2 for new scores.

    Without a store, the cache is seeded by scoring the titles loaded before ``earlier_load``.
    """
    store = open_store(spark, data_dir, store_dir)
    news, (model, scorer) = store.news.read(), load_named_scorer(
        store, data_dir, sentiment_model
    )
    if store_dir is None:
        score_new_titles(store, filter_loaded_before(news, earlier_load), scorer, model)
    cached_scores = read_cached_scores(store, model).select(
        "title", "sentiment", F.lit(1).alias("run_no")
    )
    new_scores = score_new_titles(store, news, scorer, model)
    return cached_scores.union(new_scores.select("title", "sentiment", F.lit(2)))


def approx_scoring_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles to score, per month and cumulatively."""
    return scoring_load(read_table(spark, data_dir, "news"))


def daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Average the headline scores per ticker and calendar day."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    return inputs.daily_sentiment().drop("sentiment_sum")


def attach_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Join same-day sentiment to each bar, defaulting to 0 on days without news."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    bars = inputs.table("prices").select(*BAR_KEY, "close")
    return sentiment.attach_sentiment(bars, inputs.daily_sentiment())


def next_session_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Attribute each headline to its ticker's next bar, so that weekend news is not dropped."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    return sentiment.next_session_sentiment(
        inputs.table("prices"), inputs.daily_sentiment()
    )


def sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Compare each ticker's mean sentiment over the last seven days with the previous week's."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    return sentiment.sentiment_trend(inputs.daily_sentiment())


def sentiment_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Report per ticker how often the sentiment feature is 0 and how much news is unused."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    feature_keys = complete_bars(inputs.table("prices"))
    return sentiment.sentiment_coverage(feature_keys, inputs.daily_sentiment())


def _train_headline_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, label_cutoff: date
) -> str:
    model_dir = model_dir or f"{make_scratch_folder(spark, 'model')}/headlines"
    labels = read_table(spark, data_dir, "headline_labels")
    HeadlineModel.fit(labels.where(F.col("labeled_on") < label_cutoff)).save(model_dir)
    return model_dir


def train_headline_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    label_cutoff: date = LABEL_CUTOFF,
) -> DataFrame:
    """Train and save a sentiment model on labels before ``label_cutoff``, then score the rest."""
    model_dir = _train_headline_model(spark, data_dir, model_dir, label_cutoff)
    model = HeadlineModel.load(spark, model_dir)
    labels = filter_valid_labels(read_table(spark, data_dir, "headline_labels"))
    test_df = labels.where(F.col("labeled_on") >= label_cutoff).withColumnRenamed(
        "label", "given"
    )
    scored = model(test_df).select("label_id", "given", "label", "score", "sentiment")
    return scored.toDF("label_id", "label", "predicted", "score", "sentiment")


def learned_daily_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Average a headline classifier's scores per ticker and day, training one if none is given."""
    model_dir = model_dir or _train_headline_model(spark, data_dir, None, LABEL_CUTOFF)
    scored = HeadlineModel.load(spark, model_dir)(read_table(spark, data_dir, "news"))
    return sentiment.daily_sentiment(
        scored,
        F.count_if(F.col("label") == "positive").alias("positives"),
        F.count_if(F.col("label") == "negative").alias("negatives"),
    ).drop("sentiment_sum")
