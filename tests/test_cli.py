"""Test the command-line interface."""

import shutil
from datetime import date

import pytest

from tests.builders import (
    LEXICON,
    make_asset,
    write_data_dir,
    day,
    collect_sorted_tuples,
    make_wire_article,
    write_rows,
)
from tickerloom import cli
from tickerloom.storage.store import Store


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in cli.get_all_plans())


def test_compact_preserves_streamed_results(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("tickerloom.storage.table.LABELS_PER_JOB", 1)
    data_dir = write_data_dir(
        tmp_path / "data", assets=[make_asset("A", "acme")], sentiment_lexicon=LEXICON
    )
    store = Store(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    for i, title in enumerate(["Acme soars", "Acme meets"]):
        write_rows(
            landing_dir / f"{i}.parquet",
            "wire_articles",
            [make_wire_article(i, 0, title)],
        )
        cli.main(
            [
                "follow",
                "wire_sentiment",
                store.location,
                str(landing_dir),
                "--data-dir",
                data_dir,
            ]
        )

    cli.main(["compact", store.location, "--tables", "wire_sentiment"])
    (obsolete_batch_dir,) = capsys.readouterr().out.splitlines()
    shutil.rmtree(obsolete_batch_dir)
    assert collect_sorted_tuples(
        store.wire_sentiment.read(), "date", "sentiment_score"
    ) == [(day(0), 0.25)]
