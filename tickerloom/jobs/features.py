"""Maintain the features table and track which scorer produced its sentiment values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.features import feature_rows, is_complete
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.keys import classify_changes, join_lookup, filter_new_rows
from tickerloom.operators.labels import with_next_move
from tickerloom.operators.resuming import (
    plan_restarts,
    resume_points,
    with_resumed_indicators,
)
from tickerloom.operators.sentiment import (
    NamedScorer,
    Scorer,
    attach_sentiment,
    daily_sentiment,
)
from tickerloom.runtime.parallel import repartition_by_key
from tickerloom.runtime.scratch import materialize, scratch_scope
from tickerloom.schemas import BAR_KEY, FEATURES, INDICATOR_STATE, INDICATORS
from tickerloom.storage.store import Store

_PRICE_DERIVED_COLUMNS = (*BAR_KEY, *INDICATORS, "target")


def _scorer_metadata(scorer_name: str | None) -> dict:
    return {"scorer": scorer_name}


def get_current_scorer_name(store: Store) -> str | None:
    """Return the name of the scorer used to build the stored features."""
    return store.features.note().get("scorer")


def build_features(store: Store, scorer: Scorer) -> DataFrame:
    """Compute feature rows from the stored prices and news."""
    return feature_rows(store.prices.read(), store.news.read(), scorer)


def save_features(
    store: Store, incoming: DataFrame, label: str = "", scorer_name: str | None = None
) -> DataFrame:
    """Insert and return the feature rows with new keys. Existing rows are never updated."""
    with store.features.pinned():
        if store.features.is_blank():
            return store.features.replace(
                incoming, label, _scorer_metadata(scorer_name)
            )
        existing = repartition_by_key(store.features.read(), *BAR_KEY)
        return store.features.append(
            filter_new_rows(incoming, existing, BAR_KEY), label
        )


def refresh_features(
    store: Store, incoming: DataFrame, label: str = "", scorer_name: str | None = None
) -> DataFrame:
    """Sync the features table to ``incoming`` and return the inserted or updated rows.

    Late-arriving bars and news can change existing rows or make them incomplete. Only the
    changes are written, in a single commit, and updated rows keep their ID.
    """
    with store.features.pinned():
        if store.features.is_blank():
            return store.features.replace(
                incoming, label, _scorer_metadata(scorer_name)
            )
        return _upsert_changes(
            store, incoming, store.features.read(), label, scorer_name
        )


def update_features(store: Store, scorer: NamedScorer, label: str = "") -> DataFrame:
    """Incrementally update features from changed bars and news, and return the rows written.

    Indicators are recomputed from shortly before each ticker's earliest changed bar, and only
    headlines on affected days are scored. A full rebuild happens on the first run, when the
    scorer changes, or after the prices or news table is overwritten. Resume points are committed
    last, so an interrupted update restarts from the same checkpoints.
    """
    checkpoints = store.resume_points
    with store.prices.pinned(), store.news.pinned(), store.features.pinned(), checkpoints.pinned():
        versions = {"prices": store.prices.version(), "news": store.news.version()}
        bars = store.prices.changed_since(checkpoints.note().get("prices"))
        news = store.news.changed_since(checkpoints.note().get("news"))
        if (
            bars is None
            or news is None
            or get_current_scorer_name(store) != scorer.name
        ):
            written = refresh_features(
                store, build_features(store, scorer), label, scorer.name
            )
            price_history = repartition_by_key(store.prices.read(), "ticker")
            checkpoints.replace(
                resume_points(with_indicators(price_history)), note=versions
            )
            return written

        with scratch_scope(store.spark):
            restarts = materialize(plan_restarts(bars, checkpoints.read()))
            indicators = materialize(_recompute_indicators(store, restarts))
            written = _upsert_affected_days(
                store, scorer, indicators, bars, news, label
            )
            updates = resume_points(indicators).drop("first_date")
            updates = restarts.select("ticker", "first_date").join(
                updates, "ticker", "left"
            )
            checkpoints.upsert(updates, note=versions)
        return written


def replace_sentiment(
    store: Store, daily_scores: DataFrame, scorer_name: str
) -> DataFrame:
    """Apply another scorer's daily sentiment to all rows in one commit; return the changed rows."""
    with store.features.pinned():
        existing = store.features.read()
        df = existing.drop("created_at").withColumnRenamed(
            "sentiment_score", "previous"
        )
        changed = attach_sentiment(df, daily_scores).where(
            "abs(sentiment_score - previous) > 1e-12"
        )
        return store.features.upsert(changed, note=_scorer_metadata(scorer_name))


def _recompute_indicators(store: Store, restarts: DataFrame) -> DataFrame:
    """Recompute indicators from each restart point. Tickers with saved state skip older years."""

    def read_bars(group: DataFrame) -> DataFrame:
        start_date = group.agg(F.min("read_from")).first()[0]
        return store.prices.read_near(group, ("ticker",), start_date).join(
            group, "ticker"
        )

    groups = restarts.where("state IS NOT NULL"), restarts.where("state IS NULL")
    bars = reduce(DataFrame.union, map(read_bars, groups)).where("date >= read_from")
    bars = bars.withColumn(
        "state", F.when(F.col("date") == F.col("read_from"), F.col("state"))
    )
    # The bar before the first new one is also affected, because its label depends on the next bar.
    affected = F.coalesce(F.col("next_date") >= F.col("first_new"), F.lit(True)).alias(
        "affected"
    )
    indicators = with_resumed_indicators(
        with_next_move(repartition_by_key(bars, "ticker"))
    )
    return indicators.select(*_PRICE_DERIVED_COLUMNS, *INDICATOR_STATE, affected)


def _upsert_affected_days(
    store: Store,
    scorer: NamedScorer,
    indicators: DataFrame,
    changed_bars: DataFrame,
    changed_news: DataFrame,
    label: str,
) -> DataFrame:
    recomputed = indicators.where("affected")
    bar_keys = recomputed.select(*BAR_KEY).union(changed_bars.select(*BAR_KEY))
    news_date = F.to_date("published").alias("date")
    keys = materialize(
        bar_keys.union(changed_news.select("ticker", news_date)).distinct()
    )
    existing = materialize(
        store.features.read_near(keys).join(keys, list(BAR_KEY), "left_semi")
    )

    start_date = keys.agg(F.min("date")).first()[0]
    recent_news = store.news.read_near(keys, ("ticker",), start_date).select(
        "*", news_date
    )
    headlines = join_lookup(recent_news, keys, BAR_KEY, "left_semi").drop("date")
    df = recomputed.where(is_complete()).select(*_PRICE_DERIVED_COLUMNS)
    df = df.union(
        filter_new_rows(existing, bar_keys, BAR_KEY).select(*_PRICE_DERIVED_COLUMNS)
    )
    incoming = attach_sentiment(df, daily_sentiment(scorer(headlines)))
    return _upsert_changes(store, incoming, existing, label, scorer.name)


def _upsert_changes(
    store: Store,
    incoming: DataFrame,
    existing: DataFrame,
    label: str,
    scorer_name: str | None,
) -> DataFrame:
    value_cols = [*FEATURES, "target"]
    diff = classify_changes(
        incoming, existing.drop("created_at"), BAR_KEY, value_cols, "full"
    )
    changes = diff.where("change != 'unchanged'")
    return store.features.upsert(
        changes, label, "change = 'deleted'", _scorer_metadata(scorer_name)
    )
