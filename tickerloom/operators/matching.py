"""Match untagged articles to tickers by search phrase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import tokenize
from tickerloom.operators.keys import first_per_key, join_lookup
from tickerloom.runtime.scratch import materialize


def build_anchored_phrases(assets_df: DataFrame) -> DataFrame:
    """Return each asset's ``phrase`` as a set of words, with its least common ``word`` as anchor.

    The result is materialized so that Spark knows at planning time whether it is small enough
    to broadcast, and so that a stream can reuse it across micro-batches.
    """
    phrase = F.sort_array(F.array_distinct(tokenize("search_terms")))
    phrase_words_df = assets_df.select(
        "ticker", phrase.alias("phrase"), F.explode(phrase).alias("word")
    )
    word_counts_df = phrase_words_df.groupBy("word").agg(F.count("*").alias("uses"))
    joined_df = join_lookup(phrase_words_df, word_counts_df, ["word"], "inner")
    return materialize(
        first_per_key(joined_df, ["ticker"], "uses", "word").drop("uses")
    )


def _build_word_index(phrases_df: DataFrame) -> DataFrame:
    """Build an index of all phrase words. Anchor words have one row per ``phrase`` they anchor."""
    words_df = phrases_df.select(
        "phrase", F.col("word").alias("anchor"), F.explode("phrase")
    )
    anchored_phrase = F.when(F.col("col") == F.col("anchor"), F.col("phrase")).alias(
        "phrase"
    )
    index_df = words_df.select(F.col("col").alias("word"), anchored_phrase).distinct()
    return index_df.withColumn("searched", F.lit(True))


def match_articles(
    articles_df: DataFrame, phrases_df: DataFrame, language: str = "en"
) -> DataFrame:
    """Match each distinct article in ``language`` to the tickers whose full phrase it contains.

    ``phrases_df`` comes from ``build_anchored_phrases``. Words may appear in any order, in the
    title or description. The anchor acts as a blocking key: an article is checked only against
    phrases whose anchor it contains, so a common word like "stock" generates no candidate pairs.
    A phrase shared by many tickers is checked once. Each text is read and tokenized only once,
    because the article's metadata is carried on the row of its first word.
    """
    deduped_df = first_per_key(
        articles_df.where(F.col("lang") == language), ["article_id"], "article_id"
    )
    text = F.concat_ws(" ", "title", "description")
    tokenized_df = deduped_df.withColumn("words", F.array_distinct(tokenize(text)))

    # A non-outer explode would make Spark tokenize each text again to filter out empty arrays.
    article = F.struct("published", "title", "source", "url").alias("article")
    words_df = tokenized_df.select(
        "article_id", article, F.posexplode_outer("words").alias("place", "word")
    )
    words_df = words_df.withColumn(
        "article", F.when(F.col("place") == 0, F.col("article"))
    )
    candidates_df = (
        join_lookup(words_df, _build_word_index(phrases_df), ["word"], "left")
        .where("searched OR place = 0")
        .groupBy("article_id")
        .agg(
            F.first("article", ignorenulls=True).alias("article"),
            F.collect_set("word").alias("words"),
            F.collect_list("phrase").alias("candidates"),
        )
    )
    matched_phrases = F.filter(
        "candidates", lambda phrase: F.size(F.array_except(phrase, "words")) == 0
    )
    matches_df = candidates_df.select(
        "article_id", "article.*", F.explode(matched_phrases).alias("phrase")
    )
    tagged_df = join_lookup(
        matches_df, phrases_df.select("phrase", "ticker"), ["phrase"], "inner"
    )
    return tagged_df.select(
        "article_id", "ticker", "published", "title", "source", "url"
    )
