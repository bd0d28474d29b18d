"""Tests for training, evaluating and publishing the direction classifier on a known signal."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.builders import day, collect_sorted_tuples
from tests.failures import stopping_before_commit
from tickerloom.jobs import studies
from tickerloom.jobs.training import evaluate, split_holdout, train_and_publish
from tickerloom.models import registry
from tickerloom.models.baseline import fit_logistic_regression
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    SingleClassError,
    build_training_set,
)
from tickerloom.operators.runs import experiment_runs
from tickerloom.operators.splits import split_cutoff
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import FEATURES, INDICATORS

SMALL_MODEL_SETTINGS = BoostingSettings(n_estimators=4, max_depth=3)
DAYS, TICKERS = 200, 10


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Generate rows whose target depends on return and sentiment, with a few infinite values."""
    rng = np.random.default_rng(7)
    num_rows = DAYS * TICKERS
    pdf = pd.DataFrame(rng.normal(size=(num_rows, len(FEATURES))), columns=FEATURES)
    pdf["ticker"] = [f"T{i % TICKERS}" for i in range(num_rows)]
    pdf["date"] = [day(i // TICKERS) for i in range(num_rows)]
    pdf["next_date"] = [day(i // TICKERS + 1) for i in range(num_rows)]
    signal = pdf.daily_return + 2 * pdf.sentiment_score + rng.normal(size=num_rows)
    pdf["target"] = (signal > 0.8).astype("int32")
    pdf["outcome_known"] = pdf.date < day(DAYS - 1)
    pdf["rsi"] = 50.0
    pdf.loc[::97, "volume_change"] = math.inf
    return pdf


@pytest.fixture(scope="module")
def features(spark, frame):
    return materialize(spark.createDataFrame(pa.Table.from_pandas(frame)))


@pytest.fixture(scope="module")
def holdout(features):
    return split_holdout(features)


@pytest.fixture(scope="module")
def model(holdout):
    return DirectionModel.fit(holdout.training, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def fitted_rows(frame) -> pd.DataFrame:
    return frame[(frame.date <= day(160)) & np.isfinite(frame.volume_change)]


def predict_probabilities(model, df) -> np.ndarray:
    return np.array(
        [
            p_up
            for *_, p_up in collect_sorted_tuples(
                model.score(df), "date", "ticker", "p_up"
            )
        ]
    )


@pytest.mark.parametrize(
    ("dates", "last_train_day"), [(1, 0), (5, 4), (10, 8), (35, 28)]
)
def test_cutoff_counts_distinct_dates(features, dates, last_train_day):
    skew_filter = (F.col("ticker") == "T0") | (F.col("date") == day(0))
    skewed_df = features.where(skew_filter & (F.col("date") < day(dates)))
    assert split_cutoff(skewed_df).first().cutoff_date == day(last_train_day)


def test_training_excludes_infinite_rows_and_balances_class_weights(
    holdout, fitted_rows
):
    assert holdout.cutoff_date == day(160)
    assert holdout.training.row_count == len(fitted_rows)
    weights = dict(holdout.training.rows.groupBy("target").sum("weight").collect())
    assert weights[1] == pytest.approx(weights[0]) == (fitted_rows.target == 0).sum()


def test_split_holdout_requires_non_empty_splits_and_both_classes(features):
    with pytest.raises(ValueError, match="no feature rows"):
        split_holdout(features.where("false"))
    with pytest.raises(ValueError, match="left for testing"):
        split_holdout(features.where(F.col("date") < day(5)))
    with pytest.raises(SingleClassError):
        split_holdout(features.where("target = 0"))


def test_holdout_metrics_match_predictions(model, holdout, frame):
    actual = frame[frame.date > day(160)].target.to_numpy() == 1
    predicted = predict_probabilities(model, holdout.test) > 0.5
    metrics = evaluate(model, holdout.test)
    assert metrics["test_rows"] == len(actual)
    assert metrics["tp"] == (actual & predicted).sum()
    assert metrics["precision"] == pytest.approx(actual[predicted].mean())
    assert metrics["recall"] == pytest.approx(predicted[actual].mean())
    assert metrics["accuracy"] == pytest.approx((actual == predicted).mean())
    assert metrics["accuracy"] > 0.75


def test_fit_is_independent_of_test_labels_and_row_order(features, holdout, model):
    flipped_target = F.when(F.col("date") > day(160), 1 - F.col("target")).otherwise(
        F.col("target")
    )
    perturbed_df = features.withColumn("target", flipped_target).repartition(5, "macd")
    refit_model = DirectionModel.fit(
        split_holdout(perturbed_df).training, SMALL_MODEL_SETTINGS
    )
    assert np.array_equal(
        predict_probabilities(refit_model, holdout.test),
        predict_probabilities(model, holdout.test),
    )


def test_save_and_load_preserve_predictions_and_feature_order(
    spark, model, holdout, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        DirectionModel.load(spark, path)
    model.save(path)
    reloaded = DirectionModel.load(spark, path)
    assert reloaded.settings == SMALL_MODEL_SETTINGS
    assert np.array_equal(
        predict_probabilities(reloaded, holdout.test),
        predict_probabilities(model, holdout.test),
    )
    with pytest.raises(ValueError, match="reads"):
        DirectionModel.load(spark, path, FEATURES[::-1])


def test_importances_rank_predictive_features_highest(model):
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert sorted(importances, key=importances.get)[-2:] == [
        "daily_return",
        "sentiment_score",
    ]
    assert importances["rsi"] == 0


def test_truncated_ensemble_and_boosting_curve_match_direct_fits(model, holdout, frame):
    smaller_model = DirectionModel.fit(
        holdout.training, BoostingSettings(3, SMALL_MODEL_SETTINGS.max_depth)
    )
    assert model.first_trees(3).settings == smaller_model.settings
    np.testing.assert_allclose(
        predict_probabilities(model.first_trees(3), holdout.test),
        predict_probabilities(smaller_model, holdout.test),
    )

    actual = frame[frame.date > day(160)].target.to_numpy() == 1
    curve = {
        row.trees: row
        for row in studies.boosting_curve(model, holdout, step=3).collect()
    }
    for num_trees, stage_model in {3: smaller_model, 4: model}.items():
        p_up = predict_probabilities(stage_model, holdout.test)
        log_loss = -np.log(np.where(actual, p_up, 1 - p_up)).mean()
        assert curve[num_trees].test_loss == pytest.approx(log_loss)
        assert curve[num_trees].test_accuracy == pytest.approx(
            ((p_up > 0.5) == actual).mean()
        )
        assert curve[num_trees].train_rows == holdout.training.row_count
    assert curve.keys() == {3, 4}
    assert curve[4].train_loss < curve[3].train_loss


def test_logistic_baseline_matches_newton_method_solution(holdout, fitted_rows):
    raw_pdf = fitted_rows[list(FEATURES)]
    target = fitted_rows.target.to_numpy()
    design_matrix = (
        ((raw_pdf - raw_pdf.mean()) / raw_pdf.std())
        .fillna(0)
        .assign(intercept=1.0)
        .to_numpy()
    )
    weights = np.where(target == 1, holdout.training.positive_weight, 1.0)
    weights /= weights.sum()
    l2_penalty = np.diag([0.01] * len(FEATURES) + [0])
    coefficients = np.zeros(len(FEATURES) + 1)
    for _ in range(25):
        p_up = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (weights * (p_up - target)) + l2_penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (weights * p_up * (1 - p_up)) @ design_matrix + l2_penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)

    expected = dict(zip([*FEATURES, "intercept"], coefficients))
    assert fit_logistic_regression(holdout.training) == pytest.approx(
        expected, abs=1e-4
    )


def test_failed_run_leaves_published_model_unchanged(store, features):
    with pytest.raises(FileNotFoundError):
        registry.published_model(store)
    report = train_and_publish(store, features, SMALL_MODEL_SETTINGS, run_id="first")
    with pytest.raises(SingleClassError):
        train_and_publish(store, features.where("target = 1"), SMALL_MODEL_SETTINGS)
    with stopping_before_commit("published_model"):
        train_and_publish(store, features, BoostingSettings(1, 1), run_id="second")

    run_id, published_model = registry.published_model(store)
    assert (run_id, published_model.settings) == ("first", SMALL_MODEL_SETTINGS)
    run = registry.find_run(store, "first")
    assert (run.params["n_estimators"], run.params["seed"]) == ("4", "42")
    assert run.metrics["f1"] == report["f1"]


def test_grid_search_excludes_test_rows(spark, store, features, frame):
    trials = studies.compare_settings(
        store, features, tree_counts=(1, 3), depths=(1, 3)
    ).collect()
    assert {(t.n_estimators, t.max_depth) for t in trials} == {
        (1, 1),
        (3, 1),
        (1, 3),
        (3, 3),
    }
    assert {(t.cutoff_date, t.validation_rows) for t in trials} == {
        (day(128), 32 * TICKERS)
    }
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert best_trial == min(trials, key=lambda t: (-t.f1, t.n_estimators, t.max_depth))

    runs_df = experiment_runs(store.training_runs.read())
    logged_trials = collect_sorted_tuples(runs_df, "n_estimators", "max_depth", "f1")
    assert logged_trials == sorted(
        (str(t.n_estimators), str(t.max_depth), t.f1) for t in trials
    )
    [(path,)] = collect_sorted_tuples(
        store.training_runs.read().dropna(subset="model_path"), "model_path"
    )
    saved_model = DirectionModel.load(spark, path)
    assert saved_model.settings == BoostingSettings(
        best_trial.n_estimators, best_trial.max_depth
    )
    validation_df = features.where(F.col("date").between(day(129), day(160)))
    assert evaluate(saved_model, validation_df)["f1"] == best_trial.f1


def test_walk_forward_trains_only_on_labels_known_before_fold_start(features, frame):
    fold_starts = [day(0), date(2025, 5, 1), date(2030, 1, 1)]
    no_train_fold, full_fold, no_test_fold = studies.walk_forward(
        features, fold_starts, SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        no_train_fold.train_rows,
        no_train_fold.test_rows,
        no_train_fold.tp,
        no_train_fold.f1,
    ) == (0, 900, None, None)
    assert (no_test_fold.test_rows, no_test_fold.tp, no_test_fold.f1) == (0, 0, 0)

    labeled_pdf = frame[frame.outcome_known]
    train_pdf = labeled_pdf[
        (labeled_pdf.next_date < fold_starts[1])
        & np.isfinite(labeled_pdf.volume_change)
    ]
    assert full_fold.train_rows == len(train_pdf)
    assert (
        full_fold.tp + full_fold.fn
        == full_fold.up_rows
        == labeled_pdf[labeled_pdf.date >= fold_starts[1]].target.sum()
    )
    assert full_fold.accuracy > 0.75


def test_ablation_shows_sentiment_improves_accuracy(features):
    with_sentiment, without_sentiment = studies.sentiment_ablation(
        features, SMALL_MODEL_SETTINGS
    ).collect()
    assert (with_sentiment.feature_count, without_sentiment.feature_count) == (
        len(FEATURES),
        len(INDICATORS),
    )
    assert with_sentiment.train_rows == without_sentiment.train_rows
    assert (
        with_sentiment.tp + with_sentiment.fn
        == without_sentiment.tp + without_sentiment.fn
    )
    assert with_sentiment.accuracy > without_sentiment.accuracy + 0.1


def test_fit_is_deterministic_across_core_counts(spark, monkeypatch):
    noise_cols = (
        F.randn(seed).alias(name) for seed, name in enumerate(FEATURES, start=1)
    )
    key_cols = F.col("id").cast("string").alias("ticker"), F.lit(day(0)).alias("date")
    df = spark.range(0, 110_000, 1, 1).select(*key_cols, *noise_cols)
    df = materialize(
        df.withColumn("target", (F.col("rsi") + F.randn(0) > 0).cast("int"))
    )

    def fit_and_predict(num_cores: int) -> pa.ChunkedArray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        fitted_model = DirectionModel.fit(
            build_training_set(df.repartition(num_cores)), SMALL_MODEL_SETTINGS
        )
        return (
            fitted_model.score(df)
            .select("ticker", "p_up")
            .toArrow()
            .sort_by("ticker")["p_up"]
        )

    np.testing.assert_allclose(
        fit_and_predict(2), fit_and_predict(64), rtol=0, atol=1e-12
    )


def test_audit_reports_feature_usage_and_accuracy_drop(model, features, fitted_rows):
    audit = {
        row.feature: row
        for row in studies.audit_model(model, features, day(160)).collect()
    }
    test_df = features.where(F.col("date") > day(160))
    accuracy = evaluate(model, test_df)["accuracy"]
    assert list(audit) == list(FEATURES)
    assert {row[1:5] for row in audit.values()} == {(4, 256, 390, accuracy)}
    assert sum(row.splits for row in audit.values()) == 4 * 7
    assert audit["rsi"][5:] == (0, 0, 0.0, 50.0, 0.0)

    sentiment_audit = audit["sentiment_score"]
    ablated_metrics = evaluate(
        model, test_df.withColumn("sentiment_score", F.lit(sentiment_audit.fill_value))
    )
    assert 0 < sentiment_audit.thresholds <= sentiment_audit.splits
    assert sentiment_audit.fill_value == pytest.approx(
        fitted_rows.sentiment_score.mean()
    )
    assert sentiment_audit.accuracy_drop == pytest.approx(
        accuracy - ablated_metrics["accuracy"]
    )
    assert sentiment_audit.accuracy_drop > 0.1


def test_fit_each_matches_individual_fits(holdout):
    variants = [
        (SMALL_MODEL_SETTINGS, FEATURES),
        (SMALL_MODEL_SETTINGS, INDICATORS),
        (BoostingSettings(2, 2), FEATURES),
    ]
    for actual, variant in zip(
        DirectionModel.fit_each(holdout.training, variants), variants
    ):
        expected = DirectionModel.fit(holdout.training, *variant)
        assert (actual.settings, actual.cut_values()) == (
            expected.settings,
            expected.cut_values(),
        )
