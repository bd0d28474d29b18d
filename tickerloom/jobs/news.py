"""Load headlines into the news table and cache their sentiment scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.models.pretrained import PretrainedScorer
from tickerloom.operators.keys import join_lookup, filter_new_rows
from tickerloom.operators.loading import (
    select_wire_headlines_to_load,
    deduplicate_headlines,
)
from tickerloom.operators.matching import build_anchored_phrases, match_articles
from tickerloom.operators.sentiment import Scorer
from tickerloom.runtime.parallel import run_concurrently
from tickerloom.runtime.scratch import cached, materialize
from tickerloom.schemas import HEADLINE_KEY
from tickerloom.sources.news_replies import (
    filter_valid_articles,
    parse_responses,
    rejected_articles,
)
from tickerloom.storage.store import Store


def load_news_responses(
    store: Store, assets: DataFrame, responses: DataFrame, label: str = ""
) -> DataFrame:
    """Insert and return new headlines for tracked tickers from the news API responses.

    Failed responses and malformed articles are quarantined in ``rejected_articles`` without
    affecting other rows.
    """
    with cached(parse_responses(responses)) as parsed:
        headlines = deduplicate_headlines(filter_valid_articles(parsed), assets)
        inserted, _ = run_concurrently(
            store.spark,
            lambda: store.news.insert_new(headlines, label),
            lambda: store.rejected_articles.insert_new(
                rejected_articles(parsed), label
            ),
        )
        return inserted


def load_wire(
    store: Store, assets: DataFrame, articles: DataFrame, today: date, label: str = ""
) -> DataFrame:
    """Match untagged newswire articles to tracked tickers and load them incrementally.

    Each ticker resumes from the date of its latest stored news. New headlines are appended and
    returned with their source ``article_id``.
    """
    matches = match_articles(articles, build_anchored_phrases(assets))
    with store.news.pinned():
        with cached(
            select_wire_headlines_to_load(matches, assets, store.news.read(), today)
        ) as pending:
            new_rows = materialize(
                filter_new_rows(pending, store.news.read_near(pending), HEADLINE_KEY)
            )
        store.news.append(new_rows, label)
    return new_rows


def read_cached_scores(store: Store, model_name: str) -> DataFrame:
    """Return the cached titles and scores for ``model_name``."""
    store.headline_scores.create()
    return (
        store.headline_scores.read().where(F.col("model") == model_name).drop("model")
    )


def _score_uncached_titles(
    news: DataFrame, scores: DataFrame, scorer: Scorer
) -> DataFrame:
    score = scorer.score_distinct if isinstance(scorer, PretrainedScorer) else scorer
    scored = score(filter_new_rows(news.select("title").distinct(), scores, ["title"]))
    return scored.where(F.col("label").isNotNull())


def _with_scores(headlines: DataFrame, scores: DataFrame) -> DataFrame:
    return join_lookup(headlines, scores, ["title"], "left").fillna({"sentiment": 0.0})


def score_new_titles(
    store: Store, news: DataFrame, scorer: Scorer, model_name: str
) -> DataFrame:
    """Score distinct titles not yet cached for ``model_name``; store and return the results.

    Titles that fail to score are not cached, so the next run retries them.
    """
    with store.headline_scores.pinned():
        scored = _score_uncached_titles(
            news, read_cached_scores(store, model_name), scorer
        )
        return store.headline_scores.append(
            scored.withColumn("model", F.lit(model_name))
        )


def with_score_cache(store: Store, scorer: Scorer, model_name: str) -> Scorer:
    """Wrap an expensive scorer in a persistent cache so each title is scored once across runs."""

    def score(headlines: DataFrame) -> DataFrame:
        score_new_titles(store, headlines, scorer, model_name)
        return _with_scores(headlines, read_cached_scores(store, model_name))

    return score


def with_read_only_score_cache(store: Store, scorer: Scorer, model_name: str) -> Scorer:
    """Wrap an expensive scorer so reports can reuse cached scores without writing to the store."""

    def score(headlines: DataFrame) -> DataFrame:
        scores = read_cached_scores(store, model_name)
        return _with_scores(
            headlines,
            scores.unionByName(_score_uncached_titles(headlines, scores, scorer)),
        )

    return scorer if store.headline_scores.is_blank() else score
