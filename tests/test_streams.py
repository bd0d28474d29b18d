"""Tests that streaming matches batch output with late data, duplicates and interrupted batches."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    LEXICON,
    make_asset,
    make_bar,
    make_bars,
    write_data_dir,
    day,
    make_headline,
    make_landed_bar,
    random_walk,
    collect_sorted_tuples,
    make_wire_article,
    write_rows,
)
from tests.comparison import assert_same_rows
from tests.failures import corrupt_year_partition, stopping_before_commit
from tickerloom.models.lexicon import LexiconScorer
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.quality import prediction_outcomes, quality_over_time
from tickerloom.schemas import BAR_KEY, INDICATORS
from tickerloom.streaming.indicators import add_bars
from tickerloom.streaming.ingest import start_price_load
from tickerloom.streaming.sentiment import (
    add_headlines,
    start_wire_sentiment,
)


@pytest.fixture
def scorer(table):
    return LexiconScorer(table("sentiment_lexicon", LEXICON))


def test_price_stream_keeps_first_record_per_key(store, tmp_path):
    landing_dir = tmp_path / "landing"
    first_batch = [make_landed_bar(1, "A", 0, 1.0), make_landed_bar(2, None, 0, 1.0)]
    write_rows(landing_dir / "first.parquet", "vendor_bars", first_batch)
    query = start_price_load(store, str(landing_dir), every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    second_batch = [
        *first_batch,
        make_landed_bar(3, "A", 0, 2.0),
        make_landed_bar(4, "A", -900, 3.0),
    ]
    write_rows(landing_dir / "second.parquet", "vendor_bars", second_batch)
    start_price_load(store, str(landing_dir)).awaitTermination()
    assert collect_sorted_tuples(store.prices.read(), "date", "close") == [
        (day(-900), 3),
        (day(0), 1),
    ]
    assert store.rejected_bars.read().count() == 1


def test_late_headlines_update_daily_sentiment_idempotently(store, table, scorer):
    daily_table = store.daily_sentiment
    initial_df = table(
        "news", [make_headline("A", 0, "fraud"), make_headline("A", 400, "soars")]
    )
    late_df = table(
        "news", [make_headline("A", 0, "profit"), make_headline("A", 0, "quiet")]
    )
    add_headlines(daily_table, initial_df, scorer, "0")
    add_headlines(daily_table, late_df, scorer, "1")
    add_headlines(daily_table, late_df, scorer, "1")
    assert collect_sorted_tuples(
        daily_table.read(), "date", "headlines", "sentiment_score"
    ) == [
        (day(0), 3, -0.25 / 3),
        (day(400), 1, 0.5),
    ]


def test_wire_stream_counts_titles_exactly_once_after_mid_batch_failure(
    store, table, scorer, tmp_path
):
    assets_df = table("assets", [make_asset("A", "acme")])
    landing_dir = tmp_path / "landing"

    def run_stream() -> None:
        start_wire_sentiment(
            store, assets_df, scorer, str(landing_dir)
        ).awaitTermination()

    write_rows(
        landing_dir / "first.parquet",
        "wire_articles",
        [make_wire_article(1, 0, "Acme fraud")],
    )
    run_stream()
    second_batch = [
        make_wire_article(2, 9, "Acme fraud"),
        make_wire_article(3, 0, "Acme soars"),
    ]
    write_rows(landing_dir / "second.parquet", "wire_articles", second_batch)
    with stopping_before_commit("wire_sentiment", StreamingQueryException):
        run_stream()
    run_stream()
    daily_df = store.wire_sentiment.read()
    assert collect_sorted_tuples(daily_df, "date", "headlines", "sentiment_score") == [
        (day(0), 2, 0.0)
    ]


def test_streaming_indicators_match_batch_and_rewrite_only_affected_rows(store, table):
    on_time_bars = make_bars("STEADY", random_walk(70, 1))
    late_bars = make_bars("LATE", random_walk(70, 2))
    null_bars = [
        make_bar("SILENT", offset, None, volume=None) for offset in range(5, 8005)
    ]
    gapped_bars = (
        make_bars("SILENT", random_walk(5, 3))
        + null_bars
        + make_bars("SILENT", [90, 91], start=8005)
    )
    short_bars = make_bars("SHORT", [None, 4, 5, 6])
    batches = [
        on_time_bars[:40]
        + late_bars[:30]
        + late_bars[31:60]
        + gapped_bars[:-4]
        + short_bars[1:3],
        on_time_bars[40:41] + late_bars[30:31] + gapped_bars[-4:-2] + short_bars[:1],
        on_time_bars[41:]
        + late_bars[60:]
        + gapped_bars[-2:]
        + short_bars[3:]
        + [make_bar("SHORT", 2, 999)],
    ]
    add_bars(store, table("prices", batches[0]), "0")
    with stopping_before_commit("indicator_tails"):
        add_bars(store, table("prices", batches[1]), "1")
    for label in "112":
        add_bars(store, table("prices", batches[int(label)]), label)

    columns = [*BAR_KEY, *INDICATORS]
    expected_df = with_indicators(
        table("prices", on_time_bars + late_bars + gapped_bars + short_bars)
    ).select(columns)
    assert_same_rows(store.live_indicators.read().select(columns), expected_df)
    rewrite_counts_df = store.live_indicators.read_label("1").groupBy("ticker").count()
    assert dict(rewrite_counts_df.collect()) == {
        "STEADY": 1,
        "LATE": 30,
        "SILENT": 2,
        "SHORT": 3,
    }


def test_late_bar_reads_old_partitions_only_when_lookback_requires_them(store, table):
    daily_bars = make_bars("DAILY", random_walk(150, 1), start=-40)
    sparse_bars = [
        make_bar("SPARSE", 30 * n - 800, close)
        for n, close in enumerate(random_walk(30, 2))
    ]
    add_bars(
        store,
        table(
            "prices",
            daily_bars[:140] + daily_bars[141:] + sparse_bars[:28] + sparse_bars[29:],
        ),
        "0",
    )
    add_bars(store, table("prices", sparse_bars[28:29]), "1")
    corrupt_year_partition(store.live_indicators.path, 2024)
    add_bars(store, table("prices", daily_bars[140:141]), "2")

    columns = [*BAR_KEY, *INDICATORS]
    expected_df = with_indicators(table("prices", daily_bars + sparse_bars)).where(
        f"date >= '{day(0)}'"
    )
    assert_same_rows(
        store.live_indicators.read(day(0)).select(columns), expected_df.select(columns)
    )
