"""Lexicon-based sentiment scoring that needs no training and runs inside the JVM."""

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import truncate_for_scoring, tokenize
from tickerloom.operators.keys import join_lookup
from tickerloom.runtime.parallel import repartition_small_text

# Absolute net weight at which a headline's score saturates at 1.
FULL_STRENGTH = 8
MAX_INLINE_WORDS = 1000


class LexiconScorer:
    """Score headlines by summing the weights of their words.

    A lexicon of up to ``inline_limit`` words is inlined in the query, so scoring needs no
    shuffle and supports streaming. A larger lexicon is joined as a lookup table.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self._lexicon = lexicon.select("word", "weight")
        entries = self._lexicon.take(inline_limit + 1)
        self._weights = dict(entries) if len(entries) <= inline_limit else None

    def __call__(self, headlines: DataFrame) -> DataFrame:
        """Add ``label``, ``score`` and the signed ``sentiment`` of each ``title``."""
        weighted_df = (
            self._join(headlines) if self._weights is None else self._look_up(headlines)
        )
        net_weight = F.col("_net")
        sentiment = F.greatest(
            F.least(net_weight / FULL_STRENGTH, F.lit(1.0)), F.lit(-1.0)
        )
        label = (
            F.when(net_weight > 0, "positive")
            .when(net_weight < 0, "negative")
            .otherwise("neutral")
        )
        score_columns = {
            "label": label,
            "score": F.abs(sentiment),
            "sentiment": sentiment,
        }
        return weighted_df.withColumns(score_columns).drop("_net")

    def checksum(self) -> str:
        """Return a hash of the words and weights, used to detect lexicon changes."""
        if self._weights is None:
            return self._lexicon.agg(
                F.hex(F.bit_xor(F.xxhash64("word", "weight")))
            ).first()[0]
        return hashlib.sha256(
            json.dumps(self._weights, sort_keys=True).encode()
        ).hexdigest()[:16]

    def _look_up(self, headlines: DataFrame) -> DataFrame:
        """Sum inlined weights, checking a hash set first because map lookups are linear scans."""
        weights = F.from_json(F.lit(json.dumps(self._weights)), "map<string, int>")

        def add_weight(acc: Column, word: Column) -> Column:
            return acc + F.when(word.isin(*self._weights), weights[word]).otherwise(0)

        net_weight = F.aggregate(
            tokenize(truncate_for_scoring("title")), F.lit(0).cast("long"), add_weight
        )
        return repartition_small_text(headlines).withColumn("_net", net_weight)

    def _join(self, headlines: DataFrame) -> DataFrame:
        titles = headlines.select("title").distinct()
        title_words = titles.withColumn(
            "word", F.explode(tokenize(truncate_for_scoring("title")))
        )
        matched_words = title_words.join(self._lexicon, "word")
        net_weights = matched_words.groupBy("title").agg(F.sum("weight").alias("_net"))
        return join_lookup(headlines, net_weights, ["title"], "left").fillna(
            {"_net": 0}
        )
