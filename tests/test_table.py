"""Tests for table storage: key uniqueness, ID assignment and interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_bar,
    make_bars,
    day,
    make_headline,
    collect_sorted_tuples,
    write_rows,
)
from tests.failures import stopping_before_commit
from tickerloom.operators import keys
from tickerloom.runtime import files
from tickerloom.storage import table as tables
from tickerloom.storage.store import NEWS, PRICES
from tickerloom.storage.table import Table


@pytest.fixture
def prices(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "prices"), PRICES)


@pytest.fixture
def unstamped(table):
    return lambda rows: table("prices", rows).drop("id", "created_at")


def collect_closes(df) -> list[tuple]:
    return collect_sorted_tuples(df, "date", "close")


def list_paths(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_read_raises_on_missing_table(prices):
    with pytest.raises(FileNotFoundError):
        prices.read()


def test_read_raises_on_schema_mismatch(spark, prices):
    prices.create()
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, prices.path, NEWS).read()


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_insert_skips_existing_keys(prices, unstamped, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    prices.insert_new(unstamped(make_bars("A", [1, 2])))
    inserted_df = prices.insert_new(unstamped(make_bars("A", [8, 3], start=1)))
    assert collect_closes(inserted_df) == [(day(2), 3)]
    assert collect_closes(prices.read()) == [(day(0), 1), (day(1), 2), (day(2), 3)]


def test_insert_without_new_rows_is_noop(prices, unstamped):
    prices.insert_new(unstamped(make_bars("A", [1, 2])))
    paths_before = list_paths(prices.path)
    assert prices.insert_new(unstamped(make_bars("A", [1, 2]))).isEmpty()
    assert list_paths(prices.path) == paths_before


def test_new_rows_get_higher_ids_than_imported_history(prices, unstamped, tmp_path):
    history_path = tmp_path / "history.parquet"
    write_rows(history_path, "prices", [make_bar("A", 0, 1) | {"id": 500}])
    prices.adopt(str(history_path))
    prices.append(unstamped(make_bars("B", [1, 2])))
    prices.append(unstamped(make_bars("C", [1, 2])))
    rows = collect_sorted_tuples(prices.read(), "id", "ticker", "created_at")
    assert [ticker for _, ticker, _ in rows] == ["A", "B", "B", "C", "C"]
    assert len({row_id for row_id, _, _ in rows}) == 5
    assert all(created_at for _, _, created_at in rows)


def test_ids_are_never_reused(prices, table, unstamped):
    prices.append(table("prices", make_bars("A", [1, 2, 3])))
    prices.replace(table("prices", make_bars("A", [1])))
    assert collect_sorted_tuples(
        prices.append(unstamped(make_bars("B", [1]))), "id"
    ) == [(4,)]


def test_uncommitted_write_is_not_visible(prices, unstamped):
    prices.append(unstamped(make_bars("A", [1])))
    with stopping_before_commit("prices"):
        prices.append(unstamped(make_bars("A", [2], start=1)), "second")
    assert collect_closes(prices.read()) == [(day(0), 1)]
    assert not prices.has_label("second")

    prices.append(unstamped(make_bars("A", [2], start=1)), "second")
    assert collect_closes(prices.read()) == [(day(0), 1), (day(1), 2)]
    assert collect_closes(prices.read_label("second")) == [(day(1), 2)]


def test_insert_fails_on_concurrent_commit_during_write(
    spark, prices, unstamped, monkeypatch
):
    original_write_files = prices._write_files

    def write_after_concurrent_commit(*args) -> None:
        Table(spark, prices.path, PRICES).insert_new(unstamped(make_bars("A", [2])))
        original_write_files(*args)

    monkeypatch.setattr(prices, "_write_files", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        prices.insert_new(unstamped(make_bars("A", [1])))
    assert collect_closes(prices.read()) == [(day(0), 2)]


def test_upsert_delete_and_compaction(prices, unstamped):
    initial_df = prices.append(unstamped(make_bars("A", [1, 2, 3])))
    snapshot_df = prices.read()
    prices.upsert(unstamped(make_bars("A", [9, 0], start=1)), delete="close = 0")
    assert collect_closes(prices.read()) == [(day(0), 1), (day(1), 9)]

    prices.insert_new(unstamped(make_bars("A", [7, 7], start=1)))
    expected = [(day(0), 1), (day(1), 9), (day(2), 7)]
    assert collect_closes(prices.read()) == expected
    assert collect_closes(snapshot_df) == collect_closes(initial_df)

    ids = collect_sorted_tuples(prices.read(), "date", "id")
    superseded_dirs = prices.compact()
    assert len(superseded_dirs) == 3
    assert not any(
        directory in path
        for directory in superseded_dirs
        for path in prices.read().inputFiles()
    )
    assert collect_closes(prices.read()) == expected
    assert collect_sorted_tuples(prices.read(), "date", "id") == ids


def test_table_auto_compacts_at_batch_threshold(spark, tmp_path, unstamped):
    prices = Table(spark, str(tmp_path / "prices"), replace(PRICES, compact_after=3))
    for close in (1, 2, 3):
        prices.upsert(unstamped(make_bars("A", [close])), f"write-{close}")
    assert len(prices.read().inputFiles()) == 1
    assert collect_closes(prices.read()) == [(day(0), 3)]
    assert prices.has_label("write-3")


def test_replace_with_empty_dataframe_truncates_table(prices, unstamped):
    prices.append(unstamped(make_bars("A", [1])))
    prices.replace(unstamped([]))
    assert prices.read().isEmpty()


def test_files_are_partitioned_by_year_and_sorted_by_key(prices, unstamped):
    rows = [
        make_bar(ticker, offset, 1) for offset in (5, -3, 2, -9) for ticker in "BCA"
    ]
    prices.append(unstamped(rows))
    paths = sorted(Path(prices.path).rglob("*.parquet"))
    assert [path.parent.name for path in paths] == ["year=2024", "year=2025"]
    for path in paths:
        stored_keys = [
            (row["ticker"], row["date"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert stored_keys == sorted(stored_keys)
    assert prices.read(since=day(3)).count() == 3


def test_rejects_label_with_path_traversal(prices, unstamped):
    with pytest.raises(ValueError, match="label"):
        prices.append(unstamped(make_bars("A", [1])), "../elsewhere")


def test_insert_fails_on_concurrent_commit_after_read(
    spark, prices, unstamped, monkeypatch
):
    prices.append(unstamped(make_bars("B", [5], start=1)))
    original_read_near = prices.read_near

    def read_before_concurrent_commit(incoming_df):
        existing_df = original_read_near(incoming_df)
        Table(spark, prices.path, PRICES).insert_new(unstamped(make_bars("A", [2])))
        return existing_df

    monkeypatch.setattr(prices, "read_near", read_before_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        prices.insert_new(unstamped(make_bars("A", [1])))
    assert collect_closes(prices.read()) == [(day(0), 2), (day(1), 5)]


def test_labels_persist_after_compaction_cleanup(spark, prices, unstamped):
    prices.append(unstamped(make_bars("A", [1])), "weekly-2025-01-03")
    for i in range(6):
        prices.append(unstamped(make_bars("B", [i], start=i)), f"stream-{i}")
    superseded_dirs = prices.compact()
    assert len(superseded_dirs) == 2
    for directory in superseded_dirs:
        shutil.rmtree(directory)

    reopened = Table(spark, prices.path, PRICES)
    assert reopened.has_label("stream-5") and reopened.read().count() == 7
    assert collect_closes(reopened.read_label("weekly-2025-01-03")) == [(day(0), 1)]


def test_recent_batches_are_compacted_without_rewriting_older_files(
    prices, unstamped, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_BATCHES", 2)
    prices.create(unstamped(make_bars("A", [1, 2])).coalesce(1))
    (first_file,) = prices.read().inputFiles()
    prices.append(unstamped(make_bars("A", [3], start=2)))
    prices.append(unstamped(make_bars("A", [4], start=3)))
    prices.upsert(unstamped(make_bars("A", [0, 7], start=1)), delete="close = 0")
    prices.upsert(unstamped(make_bars("A", [8], start=2)))
    assert collect_closes(prices.read()) == [(day(0), 1), (day(2), 8), (day(3), 4)]
    assert (
        len(prices.read().inputFiles()) == 2
        and first_file in prices.read().inputFiles()
    )


def test_insert_avoids_listing_and_limits_existence_checks_after_many_commits(
    spark, prices, unstamped, monkeypatch
):
    prices.append(unstamped(make_bars("A", [1])))
    commits_dir = Path(prices.path) / "_commits"
    first_commit_json = (commits_dir / "000000001.json").read_text()
    for version in range(2, 1001):
        commit_json = first_commit_json.replace(
            '"version": 1,', f'"version": {version},'
        )
        (commits_dir / f"{version:09d}.json").write_text(commit_json)

    exists_calls, original_exists = [], files.exists
    monkeypatch.delattr(files, "glob")
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    reopened = Table(spark, prices.path, PRICES)
    assert reopened.version() == 1000 and len(exists_calls) < 40
    exists_calls.clear()
    reopened.insert_new(unstamped(make_bars("A", [1, 2])))
    assert len(exists_calls) == 2


def test_title_lookup_reads_only_partitions_with_matching_hash(store, table):
    def make_news_df(*rows):
        return table("news", [make_headline("A", *row) for row in rows]).drop(
            "id", "created_at"
        )

    store.news.insert_new(make_news_df((-400, "oldest"), (-40, "older"), (5, "recent")))
    plan = (
        store.news.read_near(make_news_df((9, "older")))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "/2024" in plan and "/2023" not in plan and "/2025" not in plan
    assert collect_sorted_tuples(
        store.news.insert_new(make_news_df((9, "older"), (9, "new"))), "title"
    ) == [("new",)]


def test_create_does_not_overwrite_legacy_table_without_commit_log(prices):
    Path(prices.path).mkdir()
    (Path(prices.path) / "_table.json").write_text("{}")
    with pytest.raises(ValueError, match="predates"):
        prices.create()
