"""Streaming ingestion of bars and news responses. Keys never expire, so replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.news import load_news_responses
from tickerloom.jobs.prices import merge_bars
from tickerloom.runtime.scratch import cached
from tickerloom.storage.store import Store
from tickerloom.streaming import runner


def start_price_load(
    store: Store, landing: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the first record received for each bar and quarantine rows with a null key."""

    def process_batch(bars: DataFrame, label: str) -> None:
        with cached(bars):
            merge_bars(store, bars, label)

    stream = runner.landed_files(store.spark, landing, "vendor_bars")
    return runner.start(store, "price_load", [landing], stream, process_batch, every)


def start_news_load(
    store: Store, assets: DataFrame, landing: str, every: str | None = None
) -> StreamingQuery:
    """Ingest headlines for tracked tickers, deduplicated by ticker and title.

    Failed responses and malformed articles are quarantined.
    """

    def process_batch(responses: DataFrame, label: str) -> None:
        load_news_responses(store, assets, responses, label)

    stream = runner.landed_files(store.spark, landing, "news_responses")
    return runner.start(store, "news_load", [landing], stream, process_batch, every)
