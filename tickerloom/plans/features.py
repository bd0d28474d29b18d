"""Plans for the feature table and its train/test splits."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import features as feature_jobs
from tickerloom.operators import splits
from tickerloom.operators.features import (
    FEATURE_COLUMNS,
    complete_bars,
    feature_rows,
    incomplete_bars,
    get_latest_rows,
    filter_loaded_before,
    filter_loaded_since,
    filter_tickers,
    find_stale_rows,
)
from tickerloom.operators.sentiment import NamedScorer, daily_sentiment
from tickerloom.plans.context import (
    AS_OF,
    EARLIER_LOAD,
    WORD_LIST,
    Inputs,
    is_added_since,
    open_store,
    load_cached_scorer,
    default_model_path,
)
from tickerloom.runtime.parallel import repartition_by_key
from tickerloom.runtime.scratch import materialize, make_scratch_folder
from tickerloom.schemas import BAR_KEY, FEATURES
from tickerloom.storage.dataset import read_table
from tickerloom.storage.store import Store


def _features_as_of(inputs: Inputs, as_of: datetime) -> DataFrame:
    prices, news = (
        filter_loaded_before(inputs.table(name), as_of) for name in ("prices", "news")
    )
    return feature_rows(prices, news, inputs.scorer())


def _build_stale_store(inputs: Inputs, as_of: datetime) -> Store:
    """Build a scratch store with all prices and news, but features computed at ``as_of``."""
    store = Store(inputs.spark, make_scratch_folder(inputs.spark, "store"))
    source_dfs = {store.tables[name]: inputs.table(name) for name in ("prices", "news")}
    for table, df in source_dfs.items():
        table.create(
            repartition_by_key(filter_loaded_before(df, as_of), *table.spec.key)
        )
    scorer = load_cached_scorer(store, inputs.data_dir, inputs.sentiment_model)
    feature_jobs.update_features(store, scorer)
    for table, df in source_dfs.items():
        table.append(filter_loaded_since(df, as_of))
    return store


def _rebuild_features(store: Store, scorer: NamedScorer) -> None:
    features = feature_jobs.build_features(store, scorer)
    feature_jobs.refresh_features(store, features, scorer_name=scorer.name)


def _split_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    bars = complete_bars(read_table(spark, data_dir, "prices"))
    return splits.with_split(materialize(bars.select(*BAR_KEY, *columns)))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Build and store the feature table: indicators, sentiment and label per ticker and day."""
    store = open_store(spark, data_dir, store_dir)
    _rebuild_features(store, load_cached_scorer(store, data_dir, sentiment_model))
    return store.features.read().select(*FEATURE_COLUMNS)


def switch_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Rescore all headlines with another model and update the sentiment in the stored features.

    Defaults to the model in the data directory. Subsequent jobs and reports on this store use the
    new model. If the store has no features, they are first built with the word-list scorer.
    """
    store = open_store(spark, data_dir, store_dir)
    scorer = load_cached_scorer(
        store, data_dir, sentiment_model or default_model_path(data_dir)
    )
    if store.features.is_blank():
        _rebuild_features(store, load_cached_scorer(store, data_dir, WORD_LIST))
    previous_scores = store.features.read().select(*BAR_KEY, "sentiment_score")
    failed_count = F.count_if(F.col("label").isNull()).alias("failed_headlines")
    daily_scores = materialize(daily_sentiment(scorer(store.news.read()), failed_count))
    feature_jobs.replace_sentiment(store, daily_scores, scorer.name)

    count_columns = ["headlines", "failed_headlines"]
    return (
        store.features.read()
        .join(previous_scores.toDF(*BAR_KEY, "previous_score"), list(BAR_KEY))
        .join(daily_scores.select(*BAR_KEY, *count_columns), list(BAR_KEY), "left")
        .fillna(0, count_columns)
        .select(*BAR_KEY, *count_columns, "previous_score", "sentiment_score", "target")
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars excluded from the feature table, with their missing indicators."""
    return incomplete_bars(read_table(spark, data_dir, "prices"))


def latest_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Return the latest feature row and its age for the given tickers (default: all).

    Features are read from the store if one is given, and computed otherwise.
    """
    if store_dir:
        df = Store(spark, store_dir).features.read()
    else:
        df = Inputs(spark, data_dir).features()
    latest = get_latest_rows(filter_tickers(df, tickers))
    age_days = F.datediff(F.lit(today), "date")
    return latest.select(*BAR_KEY, age_days.alias("age_days"), *FEATURES)


def append_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    earlier_load: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Append new feature rows without updating existing ones. ``run_no`` is 2 for new rows.

    Without a store, a scratch store is seeded with the features as of ``earlier_load``.
    """
    store = open_store(spark, data_dir, store_dir)
    if store_dir is None:
        inputs = Inputs(spark, data_dir, sentiment_model=sentiment_model)
        feature_jobs.save_features(store, _features_as_of(inputs, earlier_load))
    store.features.create()
    run_no = F.when(is_added_since(store.features.read()), 2).otherwise(1)
    scorer = load_cached_scorer(store, data_dir, sentiment_model)
    features = feature_jobs.build_features(store, scorer)
    feature_jobs.save_features(store, features, scorer_name=scorer.name)
    return store.features.read().select(*FEATURE_COLUMNS, run_no.alias("run_no"))


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    earlier_load: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Incrementally update the stored features with new and late-arriving data, flagging new keys.

    Only affected rows are recomputed. Without a store, the data directory's history is loaded
    into a scratch store in two batches, with features saved after the first.
    """
    if store_dir:
        store = open_store(spark, data_dir, store_dir)
    else:
        store = _build_stale_store(
            Inputs(spark, data_dir, None, sentiment_model), earlier_load
        )
    store.features.create()
    is_new = is_added_since(store.features.read())
    feature_jobs.update_features(
        store, load_cached_scorer(store, data_dir, sentiment_model)
    )
    return store.features.read().select(*FEATURE_COLUMNS, is_new.alias("is_new"))


def stale_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    earlier_load: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Find stored feature rows whose label or sentiment is stale.

    A store's rows are checked against its own prices and news. Without a store, the features
    as of ``earlier_load`` are checked against the data directory.
    """
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    if store_dir is None:
        return find_stale_rows(_features_as_of(inputs, earlier_load), inputs.features())
    return find_stale_rows(Store(spark, store_dir).features.read(), inputs.features())


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature rows 80/20 by date, with one cutoff for all tickers."""
    return _split_bars(spark, data_dir, "target").select(
        *BAR_KEY, "split", "cutoff_date", "target"
    )


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by date, purging unlabeled rows and rows whose label leaks a test-set close."""
    return splits.purge_split(_split_bars(spark, data_dir, "next_date", "actual"))


def split_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows on each side of the train/test boundary."""
    preview = splits.split_preview(_split_bars(spark, data_dir, "close", "target"))
    return preview.select("split", "position", *BAR_KEY, "close", "target")


def training_set_audit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Audit each split's row count, date range, class balance, infinite values and sentiment."""
    features = Inputs(spark, data_dir, store_dir, sentiment_model).features()
    return splits.training_set_audit(materialize(splits.daily_audit_counts(features)))


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Export feature vectors, labels and weights to Parquet, partitioned by train/test split."""
    export_dir = export_dir or f"{make_scratch_folder(spark, 'export')}/matrix"
    features = materialize(
        Inputs(spark, data_dir, store_dir, sentiment_model).features()
    )
    matrix = splits.feature_matrix(splits.with_split(features))
    matrix.write.partitionBy("split").parquet(export_dir)
    return spark.read.schema(matrix.schema).parquet(export_dir).select(matrix.columns)
