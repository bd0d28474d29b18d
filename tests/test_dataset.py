"""Test reading input tables across file formats and data directory layouts."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import (
    make_bar,
    write_data_dir,
    day,
    make_headline,
    make_prediction,
    collect_sorted_tuples,
)
from tickerloom.models import registry
from tickerloom.operators.forecasts import to_forecasts
from tickerloom.plans.context import open_store
from tickerloom.storage.dataset import read_table

WRITER_OPTIONS = {
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@pytest.mark.parametrize("file_format", WRITER_OPTIONS)
def test_text_formats_load_into_store_unchanged(spark, table, tmp_path, file_format):
    titles = ["", ' "quoted", padded ', "two\nlines \\ é"]
    source_tables = {
        "prices": table(
            "prices", [make_bar("A", 0, 1.000001, volume=5e12), make_bar("A", 1, None)]
        ),
        "news": table("news", [make_headline("A", 0, title) for title in titles]),
    }
    for name, df in source_tables.items():
        path = str(tmp_path / f"{name}.{file_format}")
        df.write.save(path, file_format, **WRITER_OPTIONS[file_format])

    store = open_store(spark, str(tmp_path), None)
    for name, df in source_tables.items():
        assert collect_sorted_tuples(
            store.tables[name].read(), "*"
        ) == collect_sorted_tuples(df, "*")


def test_rejects_csv_with_wrong_column_order(spark, tmp_path):
    (tmp_path / "assets.csv").write_text(
        "asset_class,ticker,search_terms\nstocks,A,acme\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_table(spark, str(tmp_path), "assets").collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no assets table"):
        read_table(spark, str(tmp_path), "assets")


def test_store_in_data_dir_takes_precedence_over_input_tables(spark, table, tmp_path):
    data_dir = write_data_dir(tmp_path, prices=[make_bar("A", 0, 1)])
    open_store(spark, data_dir, data_dir).prices.append(
        table("prices", [make_bar("B", 0, 1)]).drop("id")
    )
    assert read_table(spark, data_dir, "prices").count() == 2
    assert open_store(spark, data_dir, None).prices.read().count() == 2


def test_appends_new_runs_and_forecasts_to_history(spark, table, tmp_path):
    history = {
        "training_runs": [{"run_id": "r1"}],
        "prediction_log": [make_prediction(1, "A", 0, 0.1)],
    }
    data_dir = write_data_dir(tmp_path, **history)
    store = open_store(spark, data_dir, data_dir)
    registry.record_runs(store, [registry.Run("r2", "weekly", {}, {})])
    scored_df = table("prices", [make_bar("A", 1, 1)]).withColumn("p_up", F.lit(0.9))
    store.forecasts.upsert(
        to_forecasts(scored_df, day(1)).withColumn("run_id", F.lit("r2"))
    )

    assert collect_sorted_tuples(
        read_table(spark, data_dir, "training_runs"), "run_id"
    ) == [("r1",), ("r2",)]
    log_rows = collect_sorted_tuples(
        read_table(spark, data_dir, "prediction_log"), "log_id", "run_id", "p_up"
    )
    assert log_rows == [(1, "r1", 0.1), (2, "r2", 0.9)]


def test_store_without_history_starts_empty(spark, tmp_path):
    assert open_store(spark, str(tmp_path), None).prices.read().isEmpty()
