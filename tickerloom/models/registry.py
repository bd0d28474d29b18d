"""Model registry that tracks training runs, their metrics and the published model."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from tickerloom.models.direction import DirectionModel
from tickerloom.runtime import files
from tickerloom.runtime.literals import create_literal_df
from tickerloom.storage.store import Store


@dataclass(frozen=True)
class Run:
    """A training run. ``model_path`` is None if its model was not saved."""

    run_id: str
    experiment: str
    params: Mapping[str, object]
    metrics: Mapping[str, float]
    model_path: str | None = None


def new_run_id() -> str:
    """Generate a random ID for a run that has no natural key."""
    return uuid.uuid4().hex


def new_model_path(store: Store, name: str) -> str:
    """Return a unique model directory, so a failed save cannot corrupt an earlier model."""
    return files.qualify_path(
        store.spark, f"{store.models_folder}/{name}/{uuid.uuid4().hex[:12]}"
    )


def record_runs(store: Store, runs: Sequence[Run]) -> None:
    """Insert new runs into the training runs table, leaving existing runs unchanged."""
    rows = [
        {
            "run_id": run.run_id,
            "experiment": run.experiment,
            "params": [
                {"name": name, "value": str(value)}
                for name, value in run.params.items()
            ],
            "metrics": [
                {"name": name, "value": value} for name, value in run.metrics.items()
            ],
            "model_path": run.model_path,
        }
        for run in runs
    ]
    runs_df = create_literal_df(store.spark, rows, store.training_runs.spec.schema)
    store.training_runs.insert_new(runs_df.drop("created_at"))


def _find_run_where(store: Store, condition: Column) -> Run | None:
    if not store.training_runs.exists():
        return None
    row = (
        store.training_runs.read()
        .where(condition)
        .orderBy(F.desc("created_at"))
        .first()
    )
    if row is None:
        return None
    return Run(
        row.run_id, row.experiment, dict(row.params), dict(row.metrics), row.model_path
    )


def find_run(store: Store, run_id: str) -> Run | None:
    """Look up a run by ID. Parameter values are returned as strings."""
    return _find_run_where(store, F.col("run_id") == run_id)


def get_run_for_model(store: Store, model_path: str | None = None) -> Run:
    """Return the run that saved a model (by default the published one), or raise if not found."""
    path = (
        files.qualify_path(store.spark, model_path)
        if model_path
        else _read_published_pointer(store).model_path
    )
    run = _find_run_where(store, F.col("model_path") == path)
    if run is None:
        raise FileNotFoundError(f"No run in {store.location} saved a model at {path}.")
    return run


def is_superseded(store: Store, run: Run) -> bool:
    """Return whether the published model comes from a run recorded after ``run``."""
    if not store.published_model.exists():
        return False
    latest_run = _find_run_where(
        store, F.col("run_id").isin(run.run_id, _read_published_pointer(store).run_id)
    )
    return latest_run.run_id != run.run_id


def publish_model(store: Store, run: Run) -> None:
    """Atomically publish a run's saved model."""
    pointer = [{"run_id": run.run_id, "model_path": run.model_path}]
    pointer_df = create_literal_df(
        store.spark, pointer, "run_id string, model_path string"
    )
    store.published_model.replace(pointer_df)


def _read_published_pointer(store: Store) -> Row:
    if not store.published_model.exists():
        raise FileNotFoundError(f"No model has been published in {store.location}.")
    return store.published_model.read().first()


def published_model(store: Store) -> tuple[str, DirectionModel]:
    """Load the published model as ``(run_id, model)``, or raise if none has been published."""
    pointer = _read_published_pointer(store)
    return pointer.run_id, DirectionModel.load(store.spark, pointer.model_path)
