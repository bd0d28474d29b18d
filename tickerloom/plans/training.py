"""Plans for training and evaluating the direction classifier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import studies, training
from tickerloom.models import registry
from tickerloom.models.baseline import fit_logistic_regression
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    build_training_set,
)
from tickerloom.operators import runs, splits
from tickerloom.plans.context import (
    STUDY_TREES,
    WEEKLY_TREES,
    Inputs,
    open_store,
    load_cached_scorer,
)
from tickerloom.runtime.literals import create_literal_df
from tickerloom.runtime.scratch import materialize, make_scratch_folder
from tickerloom.schemas import BAR_KEY
from tickerloom.storage.dataset import read_table
from tickerloom.storage.store import Store

CURVE_STEP = 25
TREE_COUNTS = (100, 300)
DEPTHS = (3, 6)
FOLD_STARTS = (date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1))


def _fit_with_holdout(
    inputs: Inputs, trees: int
) -> tuple[DirectionModel, training.Holdout]:
    holdout = training.split_holdout(materialize(inputs.features()))
    return DirectionModel.fit(holdout.training, BoostingSettings(trees)), holdout


def retrain_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
    trees: int = WEEKLY_TREES,
) -> DataFrame:
    """Build features, fit and evaluate the classifier, record the run and publish the model."""
    store = open_store(spark, data_dir, store_dir)
    scorer = load_cached_scorer(store, data_dir, sentiment_model)
    report = training.retrain(store, scorer, BoostingSettings(trees))
    return create_literal_df(
        spark,
        [report],
        "cutoff_date date, train_rows bigint, test_rows bigint, positive_weight double, "
        "n_estimators int, max_depth int, learning_rate double, "
        "tp bigint, fp bigint, fn bigint, tn bigint, "
        "accuracy double, precision double, recall double, f1 double",
    )


def score_test_rows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trees: int = WEEKLY_TREES,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Fit and save the classifier, then reload it and score the holdout set."""
    model_dir = model_dir or f"{make_scratch_folder(spark, 'model')}/direction"
    model, holdout = _fit_with_holdout(
        Inputs(spark, data_dir, store_dir, sentiment_model), trees
    )
    model.save(model_dir)
    scored = DirectionModel.load(spark, model_dir).score(holdout.test)
    return scored.select(*BAR_KEY, "target", "p_up", "predicted")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = WEEKLY_TREES,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Rank the ten features by importance in a store's published model or a newly trained one."""
    if store_dir:
        _, model = registry.published_model(Store(spark, store_dir))
    else:
        model, _ = _fit_with_holdout(
            Inputs(spark, data_dir, sentiment_model=sentiment_model), trees
        )
    importances = model.importances()
    ranking = sorted(importances, key=lambda feature: -importances[feature])
    rows = [
        {
            "feature": name,
            "position": position,
            "importance": value,
            "rank": ranking.index(name) + 1,
        }
        for position, (name, value) in enumerate(importances.items(), start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, position int, importance double, rank int"
    )


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    trees: int = WEEKLY_TREES,
    step: int = CURVE_STEP,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Compute train and test metrics by number of trees to detect overfitting."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    return studies.boosting_curve(*_fit_with_holdout(inputs, trees), step)


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on the same training set and return standardised coefficients."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    split_df = splits.with_split(materialize(inputs.features()))
    coefficients = fit_logistic_regression(
        build_training_set(splits.filter_split(split_df, "train"))
    )
    rows = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    return create_literal_df(spark, rows, "term string, coefficient double")


def compare_model_settings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Grid-search tree counts and depths on a validation period, and save the best model."""
    store = open_store(spark, data_dir, store_dir)
    features = materialize(
        Inputs(spark, data_dir, store_dir, sentiment_model).features()
    )
    return studies.compare_settings(store, features, tree_counts, depths)


def walk_forward_evaluation(
    spark: SparkSession,
    data_dir: str,
    fold_starts: Sequence[date] = FOLD_STARTS,
    trees: int = STUDY_TREES,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Run walk-forward validation: fit each fold on past data only and test on the next quarter."""
    inputs = Inputs(spark, data_dir, store_dir, sentiment_model)
    features = materialize(inputs.features("next_date", "outcome_known"))
    return studies.walk_forward(features, fold_starts, BoostingSettings(trees))


def sentiment_ablation(
    spark: SparkSession,
    data_dir: str,
    trees: int = STUDY_TREES,
    store_dir: str | None = None,
    sentiment_model: str | None = None,
) -> DataFrame:
    """Measure the sentiment feature's contribution by fitting with and without it."""
    features = materialize(
        Inputs(spark, data_dir, store_dir, sentiment_model).features()
    )
    return studies.sentiment_ablation(features, BoostingSettings(trees))


def experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recorded runs with their parameters and metrics, ranked by F1 per experiment."""
    return runs.experiment_runs(read_table(spark, data_dir, "training_runs"))
