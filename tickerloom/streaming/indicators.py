"""Update the nine indicators incrementally as bars arrive, without recomputing the full history.

Resuming requires only the 21 stored rows before a ticker's earliest new bar. The latest 21 rows
per ticker (its tail) are kept in a small state table. The full indicator table is read only for
tickers with a late-arriving bar, starting shortly before that bar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.keys import first_per_key, top_n_per_key
from tickerloom.operators.resuming import LOOKBACK_BARS, with_resumed_indicators
from tickerloom.runtime.scratch import cached
from tickerloom.schemas import BAR_KEY, INDICATOR_INPUTS, INDICATOR_STATE
from tickerloom.storage.store import Store
from tickerloom.storage.table import Table
from tickerloom.streaming import runner
from tickerloom.streaming.lookback import read_with_lead_in

_TAIL_COLUMNS = (*BAR_KEY, *INDICATOR_INPUTS, *INDICATOR_STATE)


def _get_latest_bars(df: DataFrame) -> DataFrame:
    return top_n_per_key(df, ["ticker"], [F.desc("date")], LOOKBACK_BARS)


def _tails_to_seed_bars(tails: DataFrame) -> DataFrame:
    """Convert tails to seed bars. The oldest bar of a full tail holds the accumulated state."""
    state = F.when(F.col("position") == LOOKBACK_BARS, F.struct(*INDICATOR_STATE))
    return tails.select(*BAR_KEY, *INDICATOR_INPUTS, state.alias("state"))


def _load_history(table: Table, tails: DataFrame) -> DataFrame:
    """Return each ticker's tail, falling back to ``table`` if a late bar needs more history."""
    tail_stats = tails.groupBy("ticker", "first_new").agg(
        F.max("date").alias("last"), F.count("*").alias("bars")
    )
    late_tickers = tail_stats.where(
        (F.col("last") >= F.col("first_new")) & (F.col("bars") == LOOKBACK_BARS)
    )
    if late_tickers.isEmpty():
        return tails.drop("position")
    history = read_with_lead_in(
        table, late_tickers.select("ticker", "first_new"), LOOKBACK_BARS
    )
    usable_tails = tails.drop("position").join(late_tickers, "ticker", "left_anti")
    return usable_tails.unionByName(history.select(*_TAIL_COLUMNS, "first_new"))


def _recompute_indicators(
    history: DataFrame, bars: DataFrame, start_dates: DataFrame
) -> DataFrame:
    """Recompute indicators from each ticker's earliest new bar onward.

    Stored bars take precedence over incoming bars with the same key.
    """
    seed_bars = _tails_to_seed_bars(_get_latest_bars(history.where("date < first_new")))
    replay_bars = history.where("date >= first_new").select(*BAR_KEY, *INDICATOR_INPUTS)
    new_bars = bars.select(
        "id", *BAR_KEY, *(F.col(c).cast("double") for c in INDICATOR_INPUTS)
    )
    merged_df = seed_bars.unionByName(
        replay_bars, allowMissingColumns=True
    ).unionByName(new_bars, allowMissingColumns=True)
    deduped_df = first_per_key(
        merged_df.repartition("ticker"), BAR_KEY, F.asc_nulls_first("id")
    )
    return (
        with_resumed_indicators(deduped_df)
        .join(start_dates, "ticker")
        .where("date >= first_new")
    )


def add_bars(store: Store, bars: DataFrame, label: str) -> None:
    """Upsert indicators for new bars and recompute the rows after any late-arriving bar.

    Tails are written last, so an interrupted batch is retried from the same state.
    """
    table = store.live_indicators
    tail_table = store.indicator_tails
    tail_table.create()
    if tail_table.has_label(label):
        return
    with (
        table.pinned(),
        tail_table.pinned(),
        cached(
            bars.groupBy("ticker").agg(F.min("date").alias("first_new"))
        ) as start_dates,
        cached(tail_table.read().join(start_dates, "ticker")) as tails,
    ):
        if not table.has_label(label):
            table.upsert(
                _recompute_indicators(_load_history(table, tails), bars, start_dates),
                label,
            )
        unchanged_df = tails.where("date < first_new").select(*_TAIL_COLUMNS)
        tail_candidates = (
            table.read_label(label).select(*_TAIL_COLUMNS).union(unchanged_df)
        )
        tail_table.upsert(_get_latest_bars(tail_candidates), label)


def start_indicators(
    store: Store, landing: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``live_indicators`` table from price files in the landing directory."""

    def process_batch(bars: DataFrame, label: str) -> None:
        with cached(bars):
            add_bars(store, bars, label)

    prices = runner.landed_files(store.spark, landing, "prices")
    stream = prices.select("id", *BAR_KEY, *INDICATOR_INPUTS)
    return runner.start(store, "indicators", [landing], stream, process_batch, every)
