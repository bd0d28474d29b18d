"""Incrementally update daily sentiment from streaming headlines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.keys import first_per_key
from tickerloom.operators.matching import build_anchored_phrases, match_articles
from tickerloom.operators.sentiment import Scorer, merge_daily_totals, daily_sentiment
from tickerloom.runtime.scratch import cached
from tickerloom.schemas import HEADLINE_KEY
from tickerloom.storage.store import Store
from tickerloom.storage.table import Table
from tickerloom.streaming import runner


def add_headlines(
    daily_table: Table, headlines: DataFrame, scorer: Scorer, label: str
) -> None:
    """Score headlines and upsert daily sentiment totals by publication date.

    Late-arriving headlines are included regardless of age. Idempotent per batch label.
    """
    daily_table.create()
    if daily_table.has_label(label):
        return
    with daily_table.pinned(), cached(daily_sentiment(scorer(headlines))) as new_totals:
        daily_table.upsert(
            merge_daily_totals(daily_table.read_near(new_totals), new_totals), label
        )


def add_wire_articles(
    store: Store, articles: DataFrame, phrases: DataFrame, scorer: Scorer, label: str
) -> None:
    """Match articles to tickers, deduplicate by ticker and title, and update wire sentiment.

    Deduplication spans batches. New headlines are stored under the batch label before
    aggregation, so a retry can still read them if the batch fails between the two steps.
    """
    headlines_table = store.wire_headlines
    matches = match_articles(articles.dropna(subset=["title", "published"]), phrases)
    headlines_table.insert_new(
        first_per_key(matches, HEADLINE_KEY, "article_id"), label
    )
    add_headlines(
        store.wire_sentiment, headlines_table.read_label(label), scorer, label
    )


def start_daily_sentiment(
    store: Store, scorer: Scorer, landing: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the ``daily_sentiment`` table from landed news files."""

    def process_batch(headlines: DataFrame, label: str) -> None:
        add_headlines(store.daily_sentiment, headlines, scorer, label)

    stream = runner.landed_files(store.spark, landing, "news").select(
        *HEADLINE_KEY, "published"
    )
    return runner.start(
        store, "daily_sentiment", [landing], stream, process_batch, every
    )


def start_wire_sentiment(
    store: Store,
    assets: DataFrame,
    scorer: Scorer,
    landing: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``wire_sentiment`` from landed articles without tickers."""
    phrases = build_anchored_phrases(assets)

    def process_batch(articles: DataFrame, label: str) -> None:
        with cached(articles):
            add_wire_articles(store, articles, phrases, scorer, label)

    stream = runner.landed_files(store.spark, landing, "wire_articles")
    return runner.start(
        store, "wire_sentiment", [landing], stream, process_batch, every
    )
