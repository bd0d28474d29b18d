"""Compare a Spark result with the result of a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickerloom.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(table_name)
        return connection.sql(sql).to_arrow_table()


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list<{field.type.value_type}>"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    exact_columns = [
        name
        for name, dtype in _get_column_types(actual)
        if not dtype.startswith(("double", "list"))
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
