"""Record selection and outcome reporting for incremental loads of landed bars and headlines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import day_after, resume_date
from tickerloom.operators.keys import first_per_key, with_exists_flag, join_lookup
from tickerloom.schemas import BAR_KEY, BAR_VALUES, HEADLINE_KEY
from tickerloom.sources.bar_feeds import filter_bars_with_keys, cast_to_storage_types
from tickerloom.sources.news_replies import (
    STATUS_OK,
    STATUS_EMPTY,
    RESPONSE_LEVEL_POSITION,
)

# Lookback period for a ticker's initial load.
PRICE_BACKFILL_DAYS = 730
NEWS_BACKFILL_DAYS = 30


def get_latest_dates(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Return the latest ``date_col`` value for each ticker as ``output_col``."""
    return df.groupBy("ticker").agg(F.max(date_col).alias(output_col))


def price_cursors(assets_df: DataFrame, prices_df: DataFrame, today: date) -> DataFrame:
    """Return each tracked ticker's ``last_bar`` and the ``price_start`` of its next load."""
    start_date = resume_date(day_after("last_bar"), today, PRICE_BACKFILL_DAYS)
    latest_df = get_latest_dates(prices_df, "date", "last_bar")
    return (
        assets_df.select("ticker")
        .join(latest_df, "ticker", "left")
        .withColumn("price_start", start_date)
    )


def news_cursors(assets_df: DataFrame, news_df: DataFrame, today: date) -> DataFrame:
    """Return each tracked ticker's ``last_published`` and the ``news_resume`` of its next load.

    The next load includes the last stored date, since more articles may have appeared that day.
    """
    start_date = resume_date(F.to_date("last_published"), today, NEWS_BACKFILL_DAYS)
    latest_df = get_latest_dates(news_df, "published", "last_published")
    return (
        assets_df.select("ticker")
        .join(latest_df, "ticker", "left")
        .withColumn("news_resume", start_date)
    )


def backfill_plan(
    assets_df: DataFrame, prices_df: DataFrame, news_df: DataFrame, today: date
) -> DataFrame:
    """Return both cursors for each tracked ticker, plus a ``news_start`` based on its last bar."""
    cursors_df = price_cursors(assets_df, prices_df, today).join(
        news_cursors(assets_df, news_df, today), "ticker"
    )
    news_start = resume_date(day_after("last_bar"), today, NEWS_BACKFILL_DAYS)
    return cursors_df.withColumn("news_start", news_start).select(
        "ticker",
        "last_bar",
        "last_published",
        "price_start",
        "news_start",
        "news_resume",
    )


def _deduplicate_deliveries(landed_df: DataFrame, newest: bool) -> DataFrame:
    order_by = F.desc("arrival_id") if newest else F.asc("arrival_id")
    deduped_df = first_per_key(filter_bars_with_keys(landed_df), BAR_KEY, order_by)
    return cast_to_storage_types(deduped_df).select(*BAR_KEY, "arrival_id", *BAR_VALUES)


def keep_first_deliveries(landed_df: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the first arrival, and cast to the storage types."""
    return _deduplicate_deliveries(landed_df, newest=False)


def keep_latest_deliveries(landed_df: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the latest arrival, and cast to the storage types."""
    return _deduplicate_deliveries(landed_df, newest=True)


def combine_feeds(landed_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Merge the landed rows and parsed price files, using each feed's first delivery of a bar.

    ``feeds`` records the source: rows, files or both. For bars in both, the landed row takes
    precedence and ``close_difference`` is the file's close minus the landed close.
    """
    deduped_lines_df = first_per_key(
        lines_df.where("status = 'ok'"), BAR_KEY, "download_id", "line_no"
    )
    row_feed_df = keep_first_deliveries(landed_df).select(
        *BAR_KEY, F.struct(*BAR_VALUES).alias("row")
    )
    file_feed_df = deduped_lines_df.select(
        *BAR_KEY, F.struct(*BAR_VALUES).alias("line")
    )
    row_bar, file_bar = F.col("row"), F.col("line")
    feeds = (
        F.when(file_bar.isNull(), "rows")
        .when(row_bar.isNull(), "files")
        .otherwise("both")
    )
    merged_df = row_feed_df.join(file_feed_df, list(BAR_KEY), "full").withColumn(
        "bar", F.coalesce(row_bar, file_bar)
    )
    close_diff = (file_bar["close"] - row_bar["close"]).alias("close_difference")
    return merged_df.select(*BAR_KEY, feeds.alias("feeds"), "bar.*", close_diff)


def select_bars_to_load(
    landed_df: DataFrame, assets_df: DataFrame, prices_df: DataFrame, today: date
) -> DataFrame:
    """Return the first arrival of each tracked ticker's bars from its cursor through ``today``.

    The cursor is later than every stored bar for its ticker, so none of these keys already exists.
    """
    cursors_df = price_cursors(assets_df, prices_df, today).select(
        "ticker", "price_start"
    )
    tracked_df = keep_first_deliveries(landed_df.where(F.col("date") <= today)).join(
        cursors_df, "ticker"
    )
    return tracked_df.where(F.col("date") >= F.col("price_start")).drop("price_start")


def price_load_outcomes(
    landed_df: DataFrame, assets_df: DataFrame, prices_df: DataFrame, today: date
) -> DataFrame:
    """Return the number of ``deliveries`` and the load ``outcome`` for each arrival.

    Each bar is looked up in the stored prices once, regardless of how often it was delivered.
    """
    cursors_df = price_cursors(assets_df, prices_df, today).select(
        "ticker", "price_start"
    )
    bars_df = (
        filter_bars_with_keys(landed_df)
        .groupBy(*BAR_KEY)
        .agg(F.min("arrival_id").alias("first_arrival"))
    )
    lookup_df = with_exists_flag(bars_df, prices_df, BAR_KEY, "is_stored").join(
        cursors_df, "ticker", "left"
    )
    arrivals_df = landed_df.groupBy("arrival_id", *BAR_KEY).agg(
        F.count("*").alias("deliveries")
    )
    enriched_df = join_lookup(arrivals_df, lookup_df, BAR_KEY, "left")
    outcome = (
        F.when(F.col("ticker").isNull() | F.col("date").isNull(), "missing_key")
        .when(F.col("price_start").isNull(), "untracked")
        .when(F.col("date") > today, "future")
        .when(F.col("is_stored"), "already_stored")
        .when(F.col("date") < F.col("price_start"), "before_start")
        .when(F.col("arrival_id") > F.col("first_arrival"), "repeated")
        .otherwise("inserted")
    )
    return enriched_df.select(
        "arrival_id", *BAR_KEY, "deliveries", outcome.alias("outcome")
    )


def with_gap_flag(bars_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add ``fills_gap``, which is true if ``prices_df`` has a later bar for the same ticker."""
    joined_df = bars_df.join(
        get_latest_dates(prices_df, "date", "last_bar"), "ticker", "left"
    )
    fills_gap = F.coalesce(F.col("date") < F.col("last_bar"), F.lit(False))
    return joined_df.withColumn("fills_gap", fills_gap).drop("last_bar")


def deduplicate_headlines(articles_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return the first article received for each tracked ticker and title."""
    tracked_df = join_lookup(
        articles_df, assets_df.select("ticker"), ["ticker"], "inner"
    )
    return first_per_key(tracked_df, HEADLINE_KEY, "response_id", "position")


def select_wire_headlines_to_load(
    matches_df: DataFrame, assets_df: DataFrame, news_df: DataFrame, today: date
) -> DataFrame:
    """Return the first matched article per ticker and title, on or after the ticker's cursor."""
    cursors_df = news_cursors(assets_df, news_df, today).select("ticker", "news_resume")
    tracked_df = join_lookup(
        matches_df.where(F.col("title").isNotNull()), cursors_df, ["ticker"], "inner"
    )
    eligible_df = tracked_df.where(F.to_date("published") >= F.col("news_resume")).drop(
        "news_resume"
    )
    return first_per_key(eligible_df, HEADLINE_KEY, "article_id")


def news_load_report(
    parsed_df: DataFrame, assets_df: DataFrame, news_df: DataFrame
) -> DataFrame:
    """Count the responses and articles in a news load by ticker and outcome."""
    position = F.col("position")
    status = F.col("status")
    count_conditions = {
        "replies": position <= 0,
        "failed_replies": (position == RESPONSE_LEVEL_POSITION)
        & (status != STATUS_EMPTY),
        "articles": position >= 0,
        "rejected": (position >= 0) & (status != STATUS_OK),
    }
    title_counts_df = parsed_df.groupBy(*HEADLINE_KEY).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count_if(status == STATUS_OK).alias("copies"),
    )

    copies = F.col("copies")
    is_stored = F.col("is_stored")
    ticker_counts_df = (
        with_exists_flag(title_counts_df, news_df, HEADLINE_KEY, "is_stored")
        .groupBy("ticker")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.sum(copies).alias("accepted"),
            F.sum(F.when(is_stored, copies).otherwise(0)).alias("known"),
            F.count_if(~is_stored & (copies > 0)).alias("unseen"),
        )
    )

    num_accepted, num_stored, num_new, is_tracked = map(
        F.col, ("accepted", "known", "unseen", "tracked")
    )
    outcome_counts = {
        "already_stored": num_stored,
        "repeated": num_accepted - num_stored - num_new,
        "inserted": num_new,
    }
    return with_exists_flag(ticker_counts_df, assets_df, ["ticker"], "tracked").select(
        "ticker",
        *count_conditions,
        F.when(is_tracked, 0).otherwise(num_accepted).alias("untracked"),
        *(
            F.when(is_tracked, count).otherwise(0).alias(name)
            for name, count in outcome_counts.items()
        ),
    )
