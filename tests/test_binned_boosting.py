"""Test that gradient boosting on binned features produces the same model as MLlib's GBTClassifier."""

import multiprocessing
import resource
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.builders import day
from tickerloom.models import binned_boosting, direction, mllib_trees
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    build_training_set,
)
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import FEATURES, INDICATORS

SMALL_MODEL_SETTINGS = BoostingSettings(n_estimators=4, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Build more rows than MLlib samples for split thresholds, with class imbalance and edge-case features."""
    random_features = {
        name: F.randn(seed) for seed, name in enumerate(FEATURES, start=1)
    }
    edge_case_features = {
        "rsi": F.lit(50.0),
        "sentiment_score": F.round(F.randn(20)),
        "volume_change": F.when(F.col("id") % 97 == 0, float("inf")).otherwise(
            F.randn(21)
        ),
    }
    keys = {"ticker": F.col("id").cast("string"), "date": F.lit(day(0))}
    signal = F.col("daily_return") + F.col("sentiment_score") + 2 * F.randn(0)
    df = spark.range(0, 80_000, 1, 1).withColumns(
        random_features | edge_case_features | keys
    )
    return materialize(df.withColumn("target", (signal > 0.8).cast("int")))


@pytest.fixture
def start_packing(monkeypatch):
    def force_binned_training() -> None:
        monkeypatch.setattr(direction, "_MIN_PACKED_ROWS", 1)
        monkeypatch.setattr(binned_boosting, "_MIN_ROWS_PER_TASK", 20_000)
        monkeypatch.setattr(binned_boosting, "_CHECKPOINT_TREES", 2)
        monkeypatch.setattr(
            GBTClassifier, "fit", lambda *_: pytest.fail("Rows were not packed.")
        )

    return force_binned_training


def predict_probabilities(model, df) -> np.ndarray:
    return (
        model.score(df).select("id", "p_up").toArrow().sort_by("id")["p_up"].to_numpy()
    )


def test_binned_model_matches_mllib(rows, start_packing):
    mllib_model = DirectionModel.fit(build_training_set(rows), SMALL_MODEL_SETTINGS)
    start_packing()
    binned_model = DirectionModel.fit(build_training_set(rows), SMALL_MODEL_SETTINGS)
    assert (binned_model.settings, binned_model.cut_values()) == (
        mllib_model.settings,
        mllib_model.cut_values(),
    )
    assert binned_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-8
    )
    np.testing.assert_allclose(
        predict_probabilities(binned_model, rows),
        predict_probabilities(mllib_model, rows),
        1e-9,
    )


def test_training_predictions_match_mllib_with_tied_splits_and_many_bins(
    rows, start_packing
):
    training_set = build_training_set(rows)
    variants = [(BoostingSettings(2, 4, 0.3, 7, 300), INDICATORS)]
    [mllib_model] = DirectionModel.fit_each(training_set, variants)
    start_packing()
    [binned_model] = DirectionModel.fit_each(training_set, variants)
    assert (binned_model.settings, binned_model.features) == (
        mllib_model.settings,
        mllib_model.features,
    )
    np.testing.assert_allclose(
        *(
            predict_probabilities(m, training_set.rows)
            for m in (binned_model, mllib_model)
        ),
        1e-9,
    )


def test_binned_model_is_identical_across_parallelism_and_after_reload(
    spark, rows, start_packing, monkeypatch, tmp_path
):
    start_packing()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    three_tree_model = DirectionModel.fit(
        build_training_set(rows), BoostingSettings(3, SMALL_MODEL_SETTINGS.max_depth)
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    monkeypatch.setattr(binned_boosting, "_RESULTS_PER_REDUCER", 2)
    full_model = DirectionModel.fit(
        build_training_set(rows.repartition(5, "macd")), SMALL_MODEL_SETTINGS
    )
    full_model.first_trees(3).save(str(tmp_path / "model"))
    reloaded_model = DirectionModel.load(spark, str(tmp_path / "model"))
    assert reloaded_model.settings == three_tree_model.settings
    assert np.array_equal(
        predict_probabilities(reloaded_model, rows),
        predict_probabilities(three_tree_model, rows),
    )


def test_pure_node_is_not_split(rows, start_packing):
    start_packing()
    separable_df = rows.withColumn("target", (F.col("sentiment_score") > 0).cast("int"))
    thresholds = DirectionModel.fit(
        build_training_set(separable_df), BoostingSettings(2, 3)
    ).cut_values()
    assert {name: values for name, values in thresholds.items() if values} == {
        "sentiment_score": [0.5, 0.5]
    }


def test_root_row_counts_are_computed_once_for_all_trees(
    spark, rows, start_packing, monkeypatch
):
    start_packing()
    rows_counted = spark.sparkContext.accumulator(0)
    original_count_root = binned_boosting._count_root

    def count_root_spy(shape, blocks):
        for counts in original_count_root(shape, blocks):
            rows_counted.add(int(counts[:, 0].sum()))
            yield counts

    monkeypatch.setattr(binned_boosting, "_count_root", count_root_spy)
    training_set = build_training_set(rows)
    assert (
        DirectionModel.fit(training_set, SMALL_MODEL_SETTINGS).settings
        == SMALL_MODEL_SETTINGS
    )
    assert rows_counted.value == training_set.row_count


def test_speculative_root_split_saves_jobs_and_misprediction_preserves_trees(
    rows, monkeypatch
):
    thresholds = [np.linspace(-2, 2, 9)] * 2
    binned_dataset = binned_boosting.build_binned_dataset(
        rows.select("daily_return", "sentiment_score", "target"),
        rows.count(),
        thresholds,
    )
    aggregate_spy = Mock(wraps=binned_boosting._add_up)
    monkeypatch.setattr(binned_boosting, "_add_up", aggregate_spy)

    def fit_and_count_jobs() -> tuple[list, int]:
        aggregate_spy.reset_mock()
        return (
            binned_boosting.fit_boosted_trees(
                binned_dataset, 1.5, [1.0] + [0.05] * 5, 3
            ),
            aggregate_spy.call_count,
        )

    trees, job_count = fit_and_count_jobs()
    baseline_job_count = 1 + 6 * 3
    assert job_count <= baseline_job_count - 3
    for predicted_root in ({}, {0: (1, 0, 1)}):
        monkeypatch.setattr(
            binned_boosting, "_likely_root", Mock(return_value=predicted_root)
        )
        assert fit_and_count_jobs() == (trees, baseline_job_count)


def test_task_histograms_stay_exact_beyond_float64_precision():
    block_size = 50_001
    num_blocks = 21
    residual = 2**35 - 1
    blocks = [
        (1, np.zeros((1, block_size), np.uint8), np.full(block_size, float(residual)))
    ] * num_blocks
    splits, nodes = {0: (0, 0, 1)}, [2, 1]
    [histograms] = binned_boosting._build_node_histograms(
        (1, 2), lambda _, margins: margins, splits, nodes, blocks
    )
    assert histograms[:, 0, 1, 0].tolist() == [
        0,
        block_size * num_blocks,
        block_size * num_blocks * residual,
    ]
    assert np.count_nonzero(histograms) == 2


def test_routes_rows_to_correct_leaf_with_more_than_255_leaves():
    row_ids = np.arange(512)
    bins = np.array([row_ids >> bit & 1 for bit in reversed(range(9))], np.uint8)
    splits = {
        node: ((node + 1).bit_length() - 1, 0, 2 * node + 1) for node in range(511)
    }
    leaf_values = {511 + i: float(i) for i in range(512)}
    [(_, _, margins)] = binned_boosting._update_margins(
        splits, leaf_values, [(0, bins, np.ones(512))]
    )
    assert np.array_equal(margins, row_ids + 1)


def test_split_thresholds_are_computed_in_single_pass(
    spark, rows, start_packing, monkeypatch
):
    start_packing()
    rows_read = spark.sparkContext.accumulator(0)
    original_examples = direction._examples

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    def examples_spy(*args):
        return [
            df.where(count_row.asNondeterministic()())
            for df in original_examples(*args)
        ]

    monkeypatch.setattr(direction, "_examples", examples_spy)
    training_set = build_training_set(rows)
    DirectionModel.fit(training_set, BoostingSettings(1, 1))
    assert rows_read.value == training_set.row_count


def test_split_thresholds_are_reused_across_depths_but_not_bin_counts(
    rows, start_packing, monkeypatch
):
    start_packing()
    training_set = build_training_set(rows)
    candidate_cuts_spy = Mock(wraps=mllib_trees.candidate_cuts)
    monkeypatch.setattr(mllib_trees, "candidate_cuts", candidate_cuts_spy)
    variants = (
        BoostingSettings(2, 1),
        BoostingSettings(2, 2),
        BoostingSettings(1, 1, max_bins=8),
    )
    models = DirectionModel.fit_each(
        training_set, [(settings, FEATURES) for settings in variants]
    )
    assert candidate_cuts_spy.call_count == 2
    for settings, model in zip(variants, models):
        assert (
            model.cut_values()
            == DirectionModel.fit(training_set, settings).cut_values()
        )


def page_faults_by_block(sizes: list[int]) -> list[int]:
    cumulative_faults = [resource.getrusage(resource.RUSAGE_SELF).ru_minflt]
    for size in sizes:
        buffers = [np.ones(size) for _ in range(40)]
        buffers.clear()
        cumulative_faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
    return np.diff(cumulative_faults).tolist()


def test_worker_reuses_memory_across_blocks():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        initial_faults, *later_faults = pool.apply(
            binned_boosting._run_partition_step, (page_faults_by_block, [60_000] * 9)
        )
    assert sum(later_faults) <= initial_faults
