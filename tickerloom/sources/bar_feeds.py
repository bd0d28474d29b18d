"""Parse and normalize the two price feeds: floating-point vendor bars and per-ticker CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import parse_date
from tickerloom.functions.numeric import parse_decimal
from tickerloom.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS

# Maps each table column to its name in the CSV header.
_CSV_COLUMN_NAMES = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}
# First fields of the second and third lines of a two-level header.
_EXTRA_HEADER_PREFIXES = ("Ticker", "Date")


def filter_bars_with_keys(raw_bars: DataFrame) -> DataFrame:
    """Return the bars with a non-null ticker and date."""
    return raw_bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def get_bars_missing_keys(raw_bars: DataFrame) -> DataFrame:
    """Return the distinct bars with a null ticker or date, adding a rejection ``reason``."""
    no_ticker = F.col("ticker").isNull()
    no_date = F.col("date").isNull()
    reason = F.when(no_ticker, "missing_ticker").otherwise("missing_date")
    return raw_bars.where(no_ticker | no_date).distinct().withColumn("reason", reason)


def cast_to_storage_types(raw_bars: DataFrame) -> DataFrame:
    """Cast bar values to the storage types and count failed price casts in ``lost_values``.

    Values are rounded to the column's scale. NaN, infinities and prices that overflow become null.
    Implausible values are preserved.
    """
    casts = {name: F.col(name).try_cast(dtype) for name, dtype in BAR_VALUES.items()}
    failed = [F.col(name).isNotNull() & casts[name].isNull() for name in PRICE_COLUMNS]
    return raw_bars.withColumns(
        {**casts, "lost_values": sum(flag.cast("int") for flag in failed)}
    )


def normalize_bars(raw_bars: DataFrame) -> DataFrame:
    """Drop bars with null keys, deduplicate arrivals and cast values to the storage types."""
    arrivals = (
        filter_bars_with_keys(raw_bars)
        .select("arrival_id", *BAR_KEY, *BAR_VALUES)
        .distinct()
    )
    return cast_to_storage_types(arrivals)


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse price CSV files into one row per data line, with the raw ``line`` and a ``status``.

    Line 1 is the header: the date first, then the other columns in any order. The status is
    bad_header if an OHLCV column is missing, bad_line if the field count differs from the header's,
    bad_date, or ok. The date and values are set only for ok lines, and fields that cannot be parsed
    as their decimal type become null.
    """
    header = F.split(F.get("lines", 0), ",")
    indices = {
        name: F.array_position(header, csv_name) - 1
        for name, csv_name in _CSV_COLUMN_NAMES.items()
    }
    files = (
        downloads.select("download_id", "ticker", "body")
        .distinct()
        .select("download_id", "ticker", F.split("body", r"\r?\n").alias("lines"))
        .withColumn("width", F.size(header))
        .withColumns(
            {f"{name}_at": index.cast("int") for name, index in indices.items()}
        )
    )

    first_field = F.get("cells", 0)
    lines = (
        files.select("*", F.posexplode_outer("lines").alias("index", "line"))
        .withColumn("cells", F.split("line", ","))
        .where(F.col("index") > 0)
        .where((F.col("line") != "") & ~first_field.isin(*_EXTRA_HEADER_PREFIXES))
        .withColumn("date", parse_date(first_field))
    )

    status = (
        F.when(F.least(*(f"{name}_at" for name in _CSV_COLUMN_NAMES)) < 0, "bad_header")
        .when(F.size("cells") != F.col("width"), "bad_line")
        .when(F.col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    parsed_cols = {"date": F.col("date")} | {
        name: parse_decimal(F.get("cells", f"{name}_at"), dtype)
        for name, dtype in BAR_VALUES.items()
    }
    return lines.withColumn("status", status).select(
        "download_id",
        (F.col("index") + 1).alias("line_no"),
        "ticker",
        "status",
        *(
            F.when(F.col("status") == "ok", col).alias(name)
            for name, col in parsed_cols.items()
        ),
        "line",
    )
