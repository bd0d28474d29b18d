"""Load raw bars from the landing zone into the prices table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.operators.keys import classify_changes
from tickerloom.operators.loading import (
    select_bars_to_load,
    keep_first_deliveries,
    keep_latest_deliveries,
)
from tickerloom.runtime.parallel import run_concurrently
from tickerloom.runtime.scratch import cached
from tickerloom.schemas import BAR_KEY, BAR_VALUES
from tickerloom.sources.bar_feeds import parse_downloads, get_bars_missing_keys
from tickerloom.storage.store import Store


def _with_quarantine(
    store: Store, raw_bars: DataFrame, label: str, write_bars: Callable[[], DataFrame]
) -> DataFrame:
    """Write valid bars while quarantining rows with no ticker or date in ``rejected_bars``."""
    written, _ = run_concurrently(
        store.spark,
        write_bars,
        lambda: store.rejected_bars.insert_new(get_bars_missing_keys(raw_bars), label),
    )
    return written


def load_prices(
    store: Store, assets: DataFrame, raw_bars: DataFrame, today: date, label: str = ""
) -> DataFrame:
    """Append and return each tracked ticker's bars from its high-water mark through today."""
    with store.prices.pinned():
        pending = select_bars_to_load(raw_bars, assets, store.prices.read(), today)
        return _with_quarantine(
            store, raw_bars, label, lambda: store.prices.append(pending, label)
        )


def merge_bars(store: Store, raw_bars: DataFrame, label: str = "") -> DataFrame:
    """Insert and return the first delivery of each new bar, regardless of ticker or date.

    This backfills gaps before the high-water mark used by ``load_prices``.
    """
    deduped = keep_first_deliveries(raw_bars)
    return _with_quarantine(
        store, raw_bars, label, lambda: store.prices.insert_new(deduped, label)
    )


def apply_revisions(store: Store, raw_bars: DataFrame, label: str = "") -> DataFrame:
    """Upsert the latest delivery of each bar and return the rows written.

    Only new or changed bars are written. A revised bar keeps its ID and gets a new load
    timestamp so downstream jobs can detect the change.
    """

    def upsert_revisions() -> DataFrame:
        with store.prices.pinned(), cached(
            keep_latest_deliveries(raw_bars)
        ) as latest_bars:
            existing = store.prices.read_near(latest_bars).drop("created_at")
            diff = classify_changes(
                latest_bars, existing, BAR_KEY, list(BAR_VALUES), "left"
            )
            return store.prices.upsert(diff.where("change != 'unchanged'"), label)

    return _with_quarantine(store, raw_bars, label, upsert_revisions)


def load_downloads(store: Store, downloads: DataFrame, label: str = "") -> None:
    """Parse price files into ``downloaded_bars``, routing invalid lines to ``rejected_lines``."""
    with cached(parse_downloads(downloads)) as lines:
        run_concurrently(
            store.spark,
            lambda: store.downloaded_bars.insert_new(
                lines.where("status = 'ok'"), label
            ),
            lambda: store.rejected_lines.insert_new(
                lines.where("status != 'ok'"), label
            ),
        )
