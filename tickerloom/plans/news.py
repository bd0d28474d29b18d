"""Plans for ingesting headlines from the news API and an untagged newswire."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import news as news_jobs
from tickerloom.operators import loading
from tickerloom.operators.keys import top_n_per_key
from tickerloom.operators.matching import build_anchored_phrases, match_articles
from tickerloom.plans.context import AS_OF, is_added_since, open_store
from tickerloom.schemas import HEADLINE_KEY, HEADLINE_VALUES
from tickerloom.sources import news_replies
from tickerloom.storage.dataset import read_table, read_tables

PAGE_SIZE = 100


def _load_parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_replies.parse_responses(read_table(spark, data_dir, "news_responses"))


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the news API's JSON responses into one typed row per valid article."""
    return news_replies.filter_valid_articles(_load_parsed_replies(spark, data_dir))


def rejected_articles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine failed responses and malformed articles, and return the quarantine table."""
    quarantine = open_store(spark, data_dir, store_dir).rejected_articles
    quarantine.insert_new(
        news_replies.rejected_articles(_load_parsed_replies(spark, data_dir))
    )
    return quarantine.read()


def news_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-ticker counts of all responses and articles that a news load would process."""
    tables = read_tables(spark, data_dir, "assets", "news")
    return loading.news_load_report(_load_parsed_replies(spark, data_dir), *tables)


def ingest_news(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new headlines for each tracked ticker and return the updated news table."""
    store = open_store(spark, data_dir, store_dir)
    is_new = is_added_since(store.news.read())
    news_jobs.load_news_responses(
        store, *read_tables(spark, data_dir, "assets", "news_responses")
    )
    return store.news.read().select(
        *HEADLINE_KEY, *HEADLINE_VALUES, is_new.alias("is_new")
    )


def match_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag English wire articles with every tracked ticker whose search phrase they contain."""
    articles, assets = read_tables(spark, data_dir, "wire_articles", "assets")
    matches = match_articles(articles, build_anchored_phrases(assets))
    return matches.select("article_id", "ticker", "published", "title")


def ingest_wire_news(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = AS_OF,
) -> DataFrame:
    """Insert new wire headlines for each tracked ticker and return the inserted rows."""
    store = open_store(spark, data_dir, store_dir)
    assets, articles = read_tables(spark, data_dir, "assets", "wire_articles")
    inserted = news_jobs.load_wire(store, assets, articles, today)
    return inserted.select(*HEADLINE_KEY, "article_id", *HEADLINE_VALUES)


def latest_headlines(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``page_size`` headlines for each ticker."""
    news = read_table(spark, data_dir, "news")
    latest = top_n_per_key(news, ["ticker"], [F.desc("published"), "title"], page_size)
    return latest.select("ticker", "position", "published", "title", "source", "url")
