"""Serve forecast requests from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.forecasting import get_current_outlooks, store_answers
from tickerloom.runtime.scratch import materialize
from tickerloom.storage.store import Store
from tickerloom.streaming import runner


def start_answering(
    store: Store, landing: str, every: str | None = None
) -> StreamingQuery:
    """Append one row per request to the ``answers`` table, ignoring duplicate requests.

    Every ticker is scored once, when the query starts. Restart it to serve a newer model or
    newer features.
    """
    forecasts = materialize(get_current_outlooks(store))

    def process_batch(requests: DataFrame, label: str) -> None:
        store_answers(store, requests, forecasts, label)

    stream = runner.landed_files(store.spark, landing, "forecast_requests")
    return runner.start(store, "answers", [landing], stream, process_batch, every)
