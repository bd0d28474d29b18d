"""Tests that vectorized tree scoring matches MLlib's row-by-row probabilities."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.builders import day
from tickerloom.jobs.studies import audit_model
from tickerloom.models import tree_scoring
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    build_training_set,
)
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    noise = {name: F.randn(seed) / 10**seed for seed, name in enumerate(FEATURES)}
    keys = {"ticker": F.col("id").cast("string"), "date": F.lit(day(0))}
    target = (F.col("daily_return") + F.randn(20) > 0.3).cast("int")
    df = spark.range(0, 3000, 1, 1).withColumns(noise | keys)
    return materialize(df.withColumn("target", target))


def collect_probabilities(scored) -> np.ndarray:
    return scored.select("id", "p_up").toArrow().sort_by("id")["p_up"].to_numpy()


def forbid_row_by_row(monkeypatch) -> None:
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("Row by row.")
    )


@pytest.mark.parametrize("depth", [0, 6])
def test_batch_scoring_matches_mllib_including_thresholds_and_infinities(
    rows, depth, tmp_path, monkeypatch
):
    model = DirectionModel.fit(build_training_set(rows), BoostingSettings(3, depth))
    model.save(str(tmp_path / "model"))
    for name, thresholds in model.cut_values().items():
        edge_cases = [math.inf, -math.inf, *thresholds]
        index = F.pmod(F.hash("id", F.lit(name)), F.lit(2 * len(edge_cases)))
        rows = rows.withColumn(name, F.coalesce(F.get(F.lit(edge_cases), index), name))
    mllib_df = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    expected = collect_probabilities(
        mllib_df.withColumn("p_up", vector_to_array("probability")[1])
    )

    forbid_row_by_row(monkeypatch)
    np.testing.assert_allclose(
        collect_probabilities(model.score(rows)), expected, rtol=0, atol=1e-14
    )


def test_scoring_raises_on_null_or_nan_feature(rows):
    model = DirectionModel.fit(build_training_set(rows), BoostingSettings(1, 1))
    for missing in (None, math.nan):
        invalid = rows.withColumn(
            "rsi", F.when(F.col("id") == 5, missing).otherwise(F.col("rsi"))
        )
        with pytest.raises(PythonException, match="null or NaN"):
            model.score(invalid).collect()


def test_score_by_stage_computes_all_stages_in_one_pass(rows, monkeypatch):
    model = DirectionModel.fit(build_training_set(rows), BoostingSettings(5, 2))
    forbid_row_by_row(monkeypatch)
    staged = model.score_by_stage(rows, 2)
    assert (
        staged._jdf.queryExecution().executedPlan().toString().count("tree_margins(")
        == 1
    )
    assert staged.count() == 3 * rows.count()
    for n_trees in (2, 4, 5):
        expected = collect_probabilities(model.first_trees(n_trees).score(rows))
        assert np.array_equal(
            collect_probabilities(staged.where(F.col("trees") == n_trees)), expected
        )


def test_threshold_shared_by_splits_is_evaluated_once(monkeypatch):
    calls = []
    original_rows_above = tree_scoring._rows_above

    def spy_rows_above(bins, last_bin):
        calls.append(last_bin)
        return original_rows_above(bins, last_bin)

    monkeypatch.setattr(tree_scoring, "_rows_above", spy_rows_above)
    numbers = np.arange(3, 512)
    bins = np.array([numbers >> bit & 1 for bit in reversed(range(9))], np.uint8)
    splits = {
        node: ((node + 1).bit_length() - 1, 0, 2 * node + 1) for node in range(511)
    }
    leaves = {511 + number: float(number) for number in range(512)}
    stages = list(tree_scoring._stages(bins, [(splits, leaves)] * 3, [1, 3]))
    assert np.array_equal(stages, [numbers, 3 * numbers])
    assert len(calls) == len(bins)


@pytest.mark.parametrize("depth", [0, 1, 6])
def test_feature_ablation_matches_scoring_with_fill_value(rows, depth):
    model = DirectionModel.fit(build_training_set(rows), BoostingSettings(2, depth))
    fill_values = {
        name: values[0] if values else 0.0
        for name, values in model.cut_values().items()
    }
    scored = materialize(model.score_without_each(rows, fill_values))
    filled = {
        name: rows.withColumn(name, F.lit(value)) for name, value in fill_values.items()
    }
    for name, variant in {"": rows, **filled}.items():
        actual = scored.where(F.col("without") == name)
        assert np.array_equal(
            collect_probabilities(actual), collect_probabilities(model.score(variant))
        )


def test_audit_passes_each_test_row_to_scorer_once(spark, rows, monkeypatch):
    model = DirectionModel.fit(build_training_set(rows), BoostingSettings(1, 2))
    row_count = spark.sparkContext.accumulator(0)
    original_gathered = tree_scoring._gathered

    def spy_gathered(batches):
        for values in original_gathered(batches):
            row_count.add(values.shape[1])
            yield values

    monkeypatch.setattr(tree_scoring, "_gathered", spy_gathered)
    features = rows.withColumn(
        "date", F.when(F.col("id") < 500, day(1)).otherwise(day(0))
    )
    assert (
        audit_model(model, features, day(0)).first().test_rows == row_count.value == 500
    )
