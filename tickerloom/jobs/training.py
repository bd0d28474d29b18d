"""Train, evaluate, register and publish the direction classifier."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.metrics import CONFUSION_CELLS, METRICS
from tickerloom.jobs.features import build_features, save_features
from tickerloom.models import registry
from tickerloom.models.direction import (
    BoostingSettings,
    DirectionModel,
    TrainingSet,
    build_training_set,
)
from tickerloom.operators.quality import classification_metrics
from tickerloom.operators.sentiment import NamedScorer
from tickerloom.operators.splits import split_cutoff
from tickerloom.runtime.parallel import repartition_evenly
from tickerloom.runtime.scratch import materialize
from tickerloom.storage.store import Store

log = logging.getLogger(__name__)

WEEKLY_EXPERIMENT = "direction_weekly"


@dataclass(frozen=True)
class Holdout:
    """A time-based train/test split of the feature rows."""

    cutoff_date: date
    training: TrainingSet
    test: DataFrame


def split_holdout(features: DataFrame) -> Holdout:
    """Split stored or materialized features by date; raise on an empty split or missing class."""
    cutoff_date = split_cutoff(features).first().cutoff_date
    if cutoff_date is None:
        raise ValueError("There are no feature rows to train on.")
    test_df = features.where(F.col("date") > cutoff_date)
    if test_df.isEmpty():
        raise ValueError(f"No feature rows are left for testing after {cutoff_date}.")
    return Holdout(
        cutoff_date,
        build_training_set(features.where(F.col("date") <= cutoff_date)),
        test_df,
    )


def evaluate(model: DirectionModel, test_df: DataFrame) -> dict[str, float]:
    """Score labelled rows and return ``test_rows``, the confusion counts and the four metrics."""
    predictions = model.score(repartition_evenly(test_df))
    results = classification_metrics(predictions, actual="target").first().asDict()
    return {"test_rows": sum(results[cell] for cell in CONFUSION_CELLS), **results}


def run_parameters(model: DirectionModel, holdout: Holdout) -> dict[str, object]:
    """Return the effective training parameters, so that the run can be reproduced."""
    return {
        **asdict(model.settings),
        "cutoff_date": holdout.cutoff_date,
        "train_rows": holdout.training.row_count,
        "positive_weight": holdout.training.positive_weight,
    }


def train_and_publish(
    store: Store,
    features: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    run_id: str | None = None,
    experiment: str = WEEKLY_EXPERIMENT,
) -> dict[str, object]:
    """Train on the earlier feature rows, evaluate on the later ones, and publish the model.

    The saved model is reloaded and must give identical results. Publishing is the last step, so
    a failed run leaves the previous model in production. Returns the run's parameters and results.
    """
    run_id = run_id or registry.new_run_id()
    holdout = split_holdout(features)
    log.info("Run %s fits %s on %d rows", run_id, settings, holdout.training.row_count)
    model = DirectionModel.fit(holdout.training, settings)
    parameters = run_parameters(model, holdout)
    results = evaluate(model, holdout.test)

    model_path = registry.new_model_path(store, run_id)
    model.save(model_path)
    if evaluate(DirectionModel.load(store.spark, model_path), holdout.test) != results:
        raise RuntimeError(
            f"The model saved at {model_path} does not predict as it did before."
        )

    metrics = {name: results[name] for name in METRICS}
    run = registry.Run(run_id, experiment, parameters, metrics, model_path)
    registry.record_runs(store, [run])
    registry.publish_model(store, run)
    log.info("Published run %s with %s", run_id, metrics)
    return {**parameters, **results}


def retrain(
    store: Store, scorer: NamedScorer, settings: BoostingSettings = BoostingSettings()
) -> dict[str, object]:
    """Build features from the stored prices and news, save the new rows, train and publish.

    If the feature table is empty, all rows are written and training reads from the table.
    Otherwise it may contain stale rows, so the fresh features are materialized separately.
    """
    features = build_features(store, scorer)
    with store.features.pinned():
        if store.features.is_blank():
            features = save_features(store, features, scorer_name=scorer.name)
        else:
            features = materialize(features)
            save_features(store, features, scorer_name=scorer.name)
    return train_and_publish(store, features, settings)
