"""Look up recorded training runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.metrics import METRICS

PARAMETERS = ("n_estimators", "max_depth", "learning_rate")


def _get_entry_value(array_col: str, name: str) -> Column:
    """Return the value of the last array entry with the given name, or null if there is none."""
    matches = F.filter(array_col, lambda entry: entry["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def run_metric(name: str) -> Column:
    """Return a run's recorded metric, or null if it is missing or NaN."""
    return F.nanvl(_get_entry_value("metrics", name), F.lit(None))


def experiment_runs(runs: DataFrame) -> DataFrame:
    """Flatten parameters and metrics into columns, and rank runs by F1 within each experiment."""
    flattened_runs = runs.select(
        "run_id",
        "experiment",
        "created_at",
        *(_get_entry_value("params", name).alias(name) for name in PARAMETERS),
        *(run_metric(name).alias(name) for name in METRICS),
    )
    experiment_window = Window.partitionBy("experiment")
    rank = F.rank().over(experiment_window.orderBy(F.desc_nulls_last("f1")))
    recency_key = F.struct("created_at", "run_id")
    return flattened_runs.withColumns(
        {
            "f1_rank": F.when(F.col("f1").isNotNull(), rank),
            "is_latest": recency_key == F.max(recency_key).over(experiment_window),
        }
    )
