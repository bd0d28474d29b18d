"""Shared plan utilities: default dates, store access and feature rows."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.features import get_current_scorer_name
from tickerloom.jobs.news import with_read_only_score_cache, with_score_cache
from tickerloom.models.direction import BoostingSettings
from tickerloom.models.headlines import HeadlineModel
from tickerloom.models.lexicon import LexiconScorer
from tickerloom.models.pretrained import (
    PretrainedScorer,
    is_onnx_export,
    make_onnx_loader,
)
from tickerloom.operators.features import feature_rows
from tickerloom.operators.sentiment import NamedScorer, Scorer, daily_sentiment
from tickerloom.runtime import files
from tickerloom.runtime.scratch import make_scratch_folder
from tickerloom.storage.dataset import find_table, read_table, table_path
from tickerloom.storage.store import Store

# Default as-of date and end time of the previous load. Plans never read the system clock, so
# their results are reproducible.
AS_OF = date(2025, 6, 27)
EARLIER_LOAD = datetime(2025, 6, 14)

# Number of trees in the published model, and in each model of a plan that compares several.
# Holdout accuracy plateaus at about 40 trees; with fewer, comparisons are mostly noise.
WEEKLY_TREES = BoostingSettings().n_estimators
STUDY_TREES = 40

WORD_LIST = "word_list"


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Open a store, initializing missing price, news and training run tables from ``data_dir``.

    Parquet files are referenced in place; other sources are copied.
    """
    store = Store(spark, store_dir or make_scratch_folder(spark, "store"))
    for table in (store.prices, store.news, store.training_runs):
        name = table.spec.name
        is_superseded = Store(spark, data_dir).tables[name].exists()
        if files.exists(spark, table_path(data_dir, name)) and not is_superseded:
            table.adopt(table_path(data_dir, name))
        else:
            table.create(find_table(spark, data_dir, name))
    return store


def default_model_path(data_dir: str) -> str:
    """Return the path of the pretrained sentiment model in the data directory."""
    return table_path(data_dir, "sentiment_model")


def load_named_scorer(
    store: Store, data_dir: str, sentiment_model: str | None = None
) -> NamedScorer:
    """Load the ONNX or trained model at ``sentiment_model``, or the lexicon for ``word_list``.

    Defaults to the scorer used to build the store's features, falling back to the lexicon.
    """
    spark = store.spark
    scorer_name = sentiment_model or get_current_scorer_name(store) or WORD_LIST
    if scorer_name.partition("@")[0] == WORD_LIST:
        scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
        return NamedScorer(f"{WORD_LIST}@{scorer.checksum()}", scorer)
    model_path = files.qualify_path(spark, scorer_name)
    if is_onnx_export(spark, model_path):
        return NamedScorer(
            model_path, PretrainedScorer(make_onnx_loader(spark, model_path))
        )
    return NamedScorer(model_path, HeadlineModel.load(spark, model_path))


def load_cached_scorer(
    store: Store, data_dir: str, sentiment_model: str | None = None
) -> NamedScorer:
    """Load a scorer for a job, caching model scores in the store.

    Lexicon scores are not cached because they are cheaper to recompute than to look up.
    """
    name, scorer = load_named_scorer(store, data_dir, sentiment_model)
    is_lexicon = isinstance(scorer, LexiconScorer)
    return NamedScorer(
        name, scorer if is_lexicon else with_score_cache(store, scorer, name)
    )


class Inputs(NamedTuple):
    """Report inputs: a data directory, a store that overrides it, and a sentiment model."""

    spark: SparkSession
    data_dir: str
    store_dir: str | None = None
    sentiment_model: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table from the store, falling back to the data directory."""
        return read_table(self.spark, self.data_dir, name, self.store_dir)

    def scorer(self) -> Scorer:
        """Load the same scorer a job would use, with read-only access to the score cache."""
        store = Store(self.spark, self.store_dir or self.data_dir)
        name, scorer = load_named_scorer(store, self.data_dir, self.sentiment_model)
        return (
            scorer
            if isinstance(scorer, LexiconScorer)
            else with_read_only_score_cache(store, scorer, name)
        )

    def daily_sentiment(self) -> DataFrame:
        """Score the news and aggregate sentiment by ticker and day."""
        return daily_sentiment(self.scorer()(self.table("news")))

    def features(self, *extra_cols: str) -> DataFrame:
        """Compute feature rows from prices and news."""
        return feature_rows(
            self.table("prices"), self.table("news"), self.scorer(), *extra_cols
        )


def is_added_since(snapshot: DataFrame) -> Column:
    """Return a predicate for rows added since ``snapshot``, using monotonically increasing IDs."""
    max_id = snapshot.agg(F.max("id")).first()[0]
    return F.lit(True) if max_id is None else F.col("id") > max_id
