"""Evaluation and tuning experiments for the direction classifier. None publishes a model.

``features`` is scanned repeatedly, so pass a stored or materialized table.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.metrics import METRICS, log_loss
from tickerloom.functions.scores import predicted_class
from tickerloom.jobs.training import Holdout, evaluate, split_holdout, run_parameters
from tickerloom.models import registry
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    SingleClassError,
    build_training_set,
)
from tickerloom.operators.splits import (
    class_balance,
    filter_trainable_rows,
    split_cutoff,
)
from tickerloom.runtime.literals import create_literal_df
from tickerloom.runtime.parallel import run_concurrently, repartition_evenly
from tickerloom.schemas import FEATURES, INDICATORS
from tickerloom.storage.store import Store

SETTINGS_EXPERIMENT = "direction_settings"

_RESULT_SCHEMA = (
    "tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1 double"
)


def boosting_curve(model: DirectionModel, holdout: Holdout, step: int) -> DataFrame:
    """Return training loss, test loss and test accuracy after every ``step`` trees."""
    columns = [*model.features, "target"]
    train = holdout.training.rows.select(*columns, F.lit(False).alias("is_test"))
    test = holdout.test.select(*columns, F.lit(True).alias("is_test"))

    is_test = F.col("is_test")
    target = F.col("target")
    p_up = F.col("p_up")
    loss = log_loss(target, p_up)
    is_correct = (predicted_class(p_up) == target).cast("int")
    return (
        model.score_by_stage(train.unionByName(test), step)
        .groupBy("trees")
        .agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.avg(F.when(~is_test, loss)).alias("train_loss"),
            F.avg(F.when(is_test, loss)).alias("test_loss"),
            F.avg(F.when(is_test, is_correct)).alias("test_accuracy"),
        )
    )


def compare_settings(
    store: Store, features: DataFrame, tree_counts: Sequence[int], depths: Sequence[int]
) -> DataFrame:
    """Grid search tree counts and depths on a validation period split from the training set.

    The test set is never used. Each depth is fitted once, since a model with fewer trees is a
    prefix of the largest ensemble. All trials are recorded and the model with the highest F1 is
    saved, with ties broken by fewest trees, then lowest depth.
    """
    test_cutoff = split_cutoff(features).first().cutoff_date
    validation = split_holdout(features.where(F.col("date") <= F.lit(test_cutoff)))

    def run_trials(ensemble: DirectionModel) -> list[tuple[DirectionModel, dict]]:
        models = [ensemble.first_trees(count) for count in tree_counts]
        return [(model, evaluate(model, validation.test)) for model in models]

    def sort_key(trial: tuple[DirectionModel, dict]) -> tuple:
        model, results = trial
        return -results["f1"], model.settings.n_estimators, model.settings.max_depth

    variants = [
        (BoostingSettings(max(tree_counts), depth), FEATURES) for depth in depths
    ]
    fitted = DirectionModel.fit_each(validation.training, variants)
    by_depth = run_concurrently(
        store.spark, *(partial(run_trials, ensemble) for ensemble in fitted)
    )
    trials = [trial for group in by_depth for trial in group]
    best_model, _ = min(trials, key=sort_key)
    best_path = registry.new_model_path(store, SETTINGS_EXPERIMENT)
    best_model.save(best_path)

    runs, rows = [], []
    for model, results in trials:
        parameters = run_parameters(model, validation)
        metrics = {name: results[name] for name in METRICS}
        path = best_path if model is best_model else None
        run_id = registry.new_run_id()
        runs.append(
            registry.Run(run_id, SETTINGS_EXPERIMENT, parameters, metrics, path)
        )
        sizes = {
            "fit_rows": validation.training.row_count,
            "validation_rows": results["test_rows"],
        }
        rows.append({**parameters, **sizes, **metrics, "is_best": model is best_model})
    registry.record_runs(store, runs)
    return create_literal_df(
        store.spark,
        rows,
        "n_estimators int, max_depth int, cutoff_date date, fit_rows bigint, "
        "validation_rows bigint, accuracy double, f1 double, is_best boolean",
    )


def walk_forward(
    features: DataFrame, fold_starts: Sequence[date], settings: BoostingSettings
) -> DataFrame:
    """Run walk-forward validation: train before each fold start, test on the next three months.

    ``features`` must also include ``next_date`` and ``outcome_known``. To avoid look-ahead bias,
    a row is used for training only after the bar that determines its label has closed. Folds
    whose training data is missing a class have no metrics.
    """
    labeled = features.where("outcome_known")

    def run_fold(start: date) -> dict[str, object]:
        end = F.add_months(F.lit(start), 3)
        test = labeled.where((F.col("date") >= start) & (F.col("date") < end))
        up_rows, down_rows, _ = class_balance(test).first()
        fold = {
            "fold_start": start,
            "test_rows": up_rows + down_rows,
            "up_rows": up_rows,
        }
        try:
            training = build_training_set(labeled.where(F.col("next_date") < start))
        except SingleClassError as error:
            return {**fold, "train_rows": error.row_count}
        results = evaluate(DirectionModel.fit(training, settings), test)
        return {**fold, "train_rows": training.row_count, **results}

    spark = features.sparkSession
    return create_literal_df(
        spark,
        run_concurrently(spark, *(partial(run_fold, start) for start in fold_starts)),
        f"fold_start date, train_rows bigint, test_rows bigint, up_rows bigint, {_RESULT_SCHEMA}",
    )


def sentiment_ablation(features: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Fit and evaluate the model with and without the sentiment feature on the same split."""
    holdout = split_holdout(features)
    variants = {"with_sentiment": FEATURES, "without_sentiment": INDICATORS}
    configs = [(settings, names) for names in variants.values()]
    models = dict(zip(variants, DirectionModel.fit_each(holdout.training, configs)))

    def run_variant(variant: str) -> dict[str, object]:
        model = models[variant]
        metadata = {"variant": variant, "feature_count": len(model.features)}
        return {
            **metadata,
            **run_parameters(model, holdout),
            **evaluate(model, holdout.test),
        }

    spark = features.sparkSession
    return create_literal_df(
        spark,
        run_concurrently(
            spark, *(partial(run_variant, variant) for variant in variants)
        ),
        "variant string, feature_count int, n_estimators int, train_rows bigint, "
        f"test_rows bigint, {_RESULT_SCHEMA}",
    )


def audit_model(
    model: DirectionModel, features: DataFrame, cutoff_date: date
) -> DataFrame:
    """Report each feature's split counts, importance and drop in test accuracy when ablated.

    A feature is ablated by replacing its test values with its training mean, computed over the
    rows up to ``cutoff_date``.
    """
    names = model.features
    is_test = F.col("date") > cutoff_date
    means = filter_trainable_rows(features.where(~is_test)).agg(
        *(F.avg(name).alias(name) for name in names)
    )
    fill_values = means.first().asDict()

    test = repartition_evenly(features.where(is_test))
    scored = model.score_without_each(test, fill_values).groupBy("without")
    n_correct = F.count_if(F.col("predicted") == F.col("target"))
    metrics = scored.agg(
        F.count("*").alias("test_rows"), (n_correct / F.count("*")).alias("accuracy")
    )
    results = {row.without: row.asDict() for row in metrics.collect()}
    if not results:
        raise ValueError(f"No feature rows are left for testing after {cutoff_date}.")

    baseline = asdict(model.settings) | results[""]
    importances = model.importances()
    rows = [
        {
            **baseline,
            "feature": name,
            "splits": len(thresholds),
            "thresholds": len(set(thresholds)),
            "importance": importances[name],
            "fill_value": fill_values[name],
            "accuracy_drop": baseline["accuracy"] - results[name]["accuracy"],
        }
        for name, thresholds in model.cut_values().items()
    ]
    return create_literal_df(
        features.sparkSession,
        rows,
        "feature string, n_estimators int, max_bins int, test_rows bigint, accuracy double, "
        "splits bigint, thresholds int, importance double, fill_value double, accuracy_drop double",
    )
