"""Small DataFrames built from driver-side values, such as settings and fitted coefficients."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
