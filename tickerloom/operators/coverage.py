"""Data quality reports on stored history: coverage, gaps and suspect bars."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.series import lead_bars, forward_fill
from tickerloom.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS

# A close that moves by this factor overnight is more likely an unadjusted split than a real move.
JUMP_FACTOR = Decimal("1.8")


def _summarize_date_range(
    df: DataFrame, date_col: str, count_alias: str, suffix: str
) -> DataFrame:
    return df.groupBy("ticker").agg(
        F.count("*").alias(count_alias),
        F.min(date_col).alias(f"first_{suffix}"),
        F.max(date_col).alias(f"last_{suffix}"),
    )


def asset_coverage(assets: DataFrame, prices: DataFrame, news: DataFrame) -> DataFrame:
    """Return price and news row counts and date ranges for every tracked or stored ticker."""
    universe = assets.select(
        "ticker", F.lit(True).alias("tracked"), "asset_class", "search_terms"
    )
    return (
        universe.join(
            _summarize_date_range(prices, "date", "bars", "bar"), "ticker", "full"
        )
        .join(
            _summarize_date_range(news, "published", "headlines", "published"),
            "ticker",
            "full",
        )
        .fillna({"tracked": False, "bars": 0, "headlines": 0})
    )


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Number each asset class's trading sessions and add the previous and next session dates."""
    calendar_window = Window.partitionBy("asset_class").orderBy("date")
    return (
        bars.select("asset_class", "date")
        .distinct()
        .withColumns(
            {
                "session_no": F.row_number().over(calendar_window),
                "previous_session": F.lag("date").over(calendar_window),
                "next_session": F.lead("date").over(calendar_window),
            }
        )
    )


def find_missing_bars(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the date ranges in which a tracked ticker has no bars but its asset class traded.

    Only the two bars bounding each gap are joined to the calendar, which avoids a cross join of
    all tickers and dates.
    """
    bars = prices.select("ticker", "date").join(
        assets.select("ticker", "asset_class"), "ticker"
    )
    calendar = trading_calendar(bars)
    gap_starts = calendar.withColumnsRenamed(
        {"session_no": "from_no", "next_session": "gap_start"}
    )
    gap_ends = calendar.withColumnsRenamed(
        {"date": "next_bar", "session_no": "to_no", "previous_session": "gap_end"}
    )
    return (
        bars.withColumn("next_bar", lead_bars("date"))
        .where(F.datediff("next_bar", "date") > 1)
        .join(gap_starts, ["asset_class", "date"])
        .join(gap_ends, ["asset_class", "next_bar"])
        .withColumn("missing_days", F.col("to_no") - F.col("from_no") - 1)
        .where(F.col("missing_days") > 0)
        .select("ticker", "gap_start", "gap_end", "missing_days")
    )


def find_suspect_bars(
    prices: DataFrame, jump_factor: Decimal = JUMP_FACTOR
) -> DataFrame:
    """Return the bars that fail data quality checks, listing the failed checks in ``problems``.

    Vendor data is loaded as is, and one bad close distorts indicators for weeks. Price jumps
    are measured from the last positive close, so that a gap or a zero cannot mask them.
    """
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    last_close = F.col("last_close")
    checks = {
        "missing_value": F.array_contains(F.array(*map(F.isnull, BAR_VALUES)), True),
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "no_volume": F.col("volume") <= 0,
        "high_below_low": high < low,
        "close_outside_range": (high >= low) & ~close.between(low, high),
        "price_jump": (close > 0)
        & ((close >= last_close * jump_factor) | (last_close >= close * jump_factor)),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        prices.withColumn(
            "last_close", forward_fill(F.when(close > 0, close), bars_back=1)
        )
        .select(*BAR_KEY, problems.alias("problems"))
        .where(F.size("problems") > 0)
    )
