"""Read input tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.runtime import files
from tickerloom.schemas import INPUT_SCHEMAS, PREDICTION_LOG
from tickerloom.storage.store import Store

# Supported input formats, in order of preference. JSON or CSV that does not match the schema
# fails the job instead of producing nulls.
_READER_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # Preserve quoted empty strings. Unquoted empty fields are still read as null.
        "nullValue": r"\N",
    },
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the file or directory path of an input table in the given format."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def _read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    for file_format, options in _READER_OPTIONS.items():
        path = table_path(data_dir, name, file_format)
        if files.exists(spark, path):
            return spark.read.load(path, file_format, INPUT_SCHEMAS[name], **options)
    return None


def _append_forecasts_to_log(
    existing_log: DataFrame | None, forecasts: DataFrame
) -> DataFrame:
    """Append forecasts to the prediction log, offsetting their IDs by the log's maximum ID."""
    renamed_df = forecasts.withColumnsRenamed(
        {"id": "log_id", "created_at": "logged_at"}
    )
    entries = renamed_df.select(PREDICTION_LOG.names)
    if existing_log is None:
        return entries
    max_id = existing_log.agg(F.max("log_id")).first()[0] or 0
    return existing_log.union(entries.withColumn("log_id", F.col("log_id") + max_id))


def find_table(
    spark: SparkSession, data_dir: str, name: str, store_dir: str | None = None
) -> DataFrame | None:
    """Read an input table, or return None if it does not exist.

    If the store at ``store_dir`` (default: ``data_dir``) has the table, its current version takes
    precedence over the input files. Stored forecasts are appended to the prediction log.
    """
    store = Store(spark, store_dir or data_dir)
    if name in store.tables and store.tables[name].exists():
        return store.tables[name].read()
    df = _read_files(spark, data_dir, name)
    if name == "prediction_log" and store.forecasts.exists():
        return _append_forecasts_to_log(df, store.forecasts.read())
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, store_dir: str | None = None
) -> DataFrame:
    """Read an input table, raising ``FileNotFoundError`` if it does not exist."""
    df = find_table(spark, data_dir, name, store_dir)
    if df is None:
        raise FileNotFoundError(f"There is no {name} table in {data_dir}.")
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, store_dir: str | None = None
) -> list[DataFrame]:
    """Read multiple input tables, in the order given."""
    return [read_table(spark, data_dir, name, store_dir) for name in names]
