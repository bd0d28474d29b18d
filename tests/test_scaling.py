"""Tests for physical plan properties that determine scalability on large, skewed tables."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_bar, day, collect_sorted_tuples
from tickerloom.jobs.features import save_features
from tickerloom.jobs.training import evaluate
from tickerloom.operators import keys
from tickerloom.operators.keys import join_lookup, prefilter_by_keys
from tickerloom.operators.sentiment import merge_daily_totals
from tickerloom.plans import drift, features, indicators, news, sentiment, serving
from tickerloom.plans.context import Inputs
from tickerloom.runtime import files, parallel, scratch
from tickerloom.runtime.parallel import repartition_small_text


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_indicators_use_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = physical_plan(indicators.technical_features(spark, small_data))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Pandas" not in plan
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "ticker",
        "date",
        "high",
        "low",
        "close",
        "volume",
    ]


def test_feature_rows_shuffle_the_bars_once(spark, small_data):
    plan = physical_plan(Inputs(spark, small_data).features())
    assert plan.count("Exchange") == 2
    assert plan.index("HashAggregate") < plan.rindex("Exchange")


def test_news_is_partially_aggregated_before_single_shuffle(spark, small_data):
    plan = physical_plan(sentiment.daily_sentiment(spark, small_data))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle


def test_latest_headlines_applies_window_group_limit_before_shuffle(spark, small_data):
    _, before_shuffle = physical_plan(news.latest_headlines(spark, small_data)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* 100, Partial", before_shuffle)


@pytest.mark.parametrize(
    "plan",
    [
        news.match_news,
        sentiment.next_session_sentiment,
        features.chronological_split,
        drift.weekly_drift_history,
        drift.drift_psi,
        serving.ticker_dashboard,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, small_data, plan):
    assert not re.search("Cartesian|NestedLoop", physical_plan(plan(spark, small_data)))


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    ids_df = spark.range(0, 150_000, numPartitions=8)
    facts_df = ids_df.select(skewed_key.alias("key"), F.xxhash64("id").alias("payload"))
    lookup_df = spark.range(-1, 5000).groupBy(F.col("id").alias("key")).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, settings):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], "left")
        totals_df = joined_df.groupBy("key").agg(
            F.sum("count").alias("matches"), F.max("payload")
        )
        assert dict(row[:2] for row in totals_df.collect())[-1] == 50_000
        assert "skew=true" in physical_plan(totals_df)


def test_read_since_prunes_earlier_year_partitions(store, table):
    store.prices.append(table("prices", [make_bar("A", -400, 1), make_bar("A", 1, 1)]))
    plan = physical_plan(store.prices.read(since=day(0)))
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ >= 2025", plan)


def test_repartition_small_text_skips_tiny_and_large_inputs(spark):
    assert "Exchange" not in physical_plan(repartition_small_text(spark.range(10)))
    assert "Exchange" not in physical_plan(repartition_small_text(spark.range(10**12)))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_dir = scratch.make_scratch_folder(spark, "step")
        assert files.exists(spark, inner_dir)
    assert not files.exists(spark, inner_dir)
    assert outer_df.count() == scratch.materialize(outer_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_feature_window_partition_count_scales_with_input_size(
    spark, small_data, monkeypatch
):
    inputs = Inputs(spark, small_data)
    num_cores = spark.sparkContext.defaultParallelism
    expected = collect_sorted_tuples(inputs.features(), "*")
    source_bytes = sum(
        parallel.estimate_source_bytes(inputs.table(name))
        for name in ("prices", "news")
    )
    for num_partitions in (2 * num_cores, 4 * num_cores):
        monkeypatch.setattr(
            parallel, "_STORED_BYTES_PER_TASK", source_bytes // num_partitions + 1
        )
        plan = physical_plan(inputs.features())
        assert re.search(rf"hashpartitioning\(ticker#\d+, {num_partitions}\)", plan)
        assert plan.count("Exchange") == 2
    assert collect_sorted_tuples(inputs.features(), "*") == expected


def test_prefilter_broadcasts_only_small_key_sets(spark):
    stored_df = spark.range(10**8)
    keys_df = spark.range(10**6)
    assert "Broadcast" in physical_plan(
        prefilter_by_keys(stored_df, keys_df.limit(1000), ["id"], 1000)
    )
    assert "Broadcast" not in physical_plan(
        prefilter_by_keys(stored_df, keys_df, ["id"], 10**6)
    )


def test_totals_above_key_limit_are_not_broadcast_despite_small_files(
    spark, store, monkeypatch
):
    daily_table = store.daily_sentiment
    for count in (1, 2):
        total_columns = dict.fromkeys(
            ("headlines", "sentiment_sum", "sentiment_score"), F.lit(count)
        )
        tickers_df = spark.range(100).select(F.col("id").cast("string").alias("ticker"))
        upserted_df = daily_table.upsert(
            tickers_df.withColumns({"date": F.lit(day(0)), **total_columns})
        )
    assert "Broadcast" in physical_plan(daily_table.read())

    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 99)
    merged_df = merge_daily_totals(daily_table.read(), upserted_df)
    assert "Broadcast" not in physical_plan(merged_df)
    assert collect_sorted_tuples(merged_df, "headlines") == [(4,)] * 100


def test_save_features_join_partition_count_scales_with_table_size(
    spark, store, small_data, monkeypatch
):
    features_df = scratch.materialize(Inputs(spark, small_data).features())
    save_features(store, features_df.where("target = 0"))
    monkeypatch.setattr(store.features, "append", lambda rows, label: rows)
    num_cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_partitions in (9 * num_cores, 12 * num_cores):
            bytes_per_task = parallel.estimate_source_bytes(store.features.read()) / (
                num_partitions - 0.5
            )
            monkeypatch.setattr(parallel, "_STORED_BYTES_PER_TASK", bytes_per_task)
            new_features_df = save_features(store, features_df)
            partition_counts = re.findall(
                r"hashpartitioning\(.*, (\d+)\)", physical_plan(new_features_df)
            )
            assert partition_counts == [str(num_partitions)] * 2
        assert collect_sorted_tuples(new_features_df, "*") == collect_sorted_tuples(
            features_df.where("target = 1"), "*"
        )


def test_evaluate_repartitions_skewed_test_set_across_all_cores(spark, monkeypatch):
    monkeypatch.setattr(parallel, "_SMALLEST_SCAN_SPLIT", 1)
    num_cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    labeled_df = spark.range(0, 400 * num_cores, 1, 4).withColumn(
        "target", F.col("id") % 2
    )

    def score(df):
        partition_sizes.extend(
            collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return df.withColumn("predicted", F.lit(1))

    metrics = evaluate(
        SimpleNamespace(score=score), labeled_df.where(F.col("id") >= 300 * num_cores)
    )
    assert (metrics["test_rows"], metrics["accuracy"]) == (100 * num_cores, 0.5)
    assert partition_sizes == [(100,)] * num_cores
