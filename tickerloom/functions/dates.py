"""Date arithmetic and strict parsing. Input values are never converted between time zones."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO timestamp as local time, ignoring any UTC offset. Return null if invalid."""
    local_time = F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}){_TIMEZONE_PATTERN}?\z", 1
    )
    return local_time.try_cast("timestamp_ntz")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def day_after(timestamp: Column | str) -> Column:
    """Return the next calendar day, whether or not it is a trading day."""
    return F.date_add(F.to_date(timestamp), 1)


def resume_date(next_date: Column, today: date, backfill_days: int) -> Column:
    """Return the load's start date: ``next_date``, or the backfill start if nothing is stored."""
    return F.coalesce(next_date, F.lit(today - timedelta(days=backfill_days)))


def utc_now() -> Column:
    """Return the query start time in UTC, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
