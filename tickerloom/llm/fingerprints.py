"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): more common terms are
uninformative, and rarer ones are mostly noise. A signature is the hash of a document's sorted,
distinct lexicon terms. Changing one term changes the signature, so additional signatures are
computed over random subsets of the lexicon, which an edit may leave unaffected. Smaller subsets
are more robust to large edits and long texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.expressions import let, terms
from tickerloom.llm.tables import fits_broadcast, skew_aware_join, checkpoint_to_storage
from tickerloom.runtime.parallel import repartition_small_text

# (bits, num_subsets) pairs, where each subset samples 1 / 2^bits of the lexicon.
SUBSETS = ((1, 2), (3, 6), (5, 12), (7, 16), (9, 8), (11, 4))

# With fewer lexicon terms than this, unrelated documents would collide on their first signature.
MIN_TERMS = 5

_EMPTY_SIGNATURE = "-"


def _term_hashes(seed: int) -> Column:
    """Hash each distinct term to 64 bits, which also determine the subsets it belongs to."""
    hashes = F.transform(
        terms(F.col("text")), lambda term: F.xxhash64(F.lit(seed), term)
    )
    return F.array_distinct(hashes)


def _subset_signatures(
    hashes: Column, shift: int, bits: int, num_subsets: int
) -> Column:
    def get_subset_id(term_hash: Column) -> Column:
        return F.shiftright(term_hash, shift).bitwiseAND((1 << bits) - 1)

    def hash_subset(subset: Column) -> Column:
        return F.when(F.size(subset) > 0, F.hex(F.xxhash64(subset))).otherwise(
            _EMPTY_SIGNATURE
        )

    def group_by_subset(sampled: Column) -> Column:
        subset_ids = F.lit(list(range(num_subsets)))
        return F.transform(
            subset_ids, lambda i: F.filter(sampled, lambda h: get_subset_id(h) == i)
        )

    return F.transform(
        let(
            F.filter(hashes, lambda h: get_subset_id(h) < num_subsets), group_by_subset
        ),
        hash_subset,
    )


class Lexicon:
    """The corpus terms whose IDF, ln(documents / documents with the term), is in a given range.

    Its size is at most e^max_idf times the mean terms per document, regardless of corpus size.
    Every row counts as a document, including duplicates and rows with null text.
    """

    def __init__(
        self, docs: DataFrame, min_idf: float = 1.5, max_idf: float = 8.5, seed: int = 0
    ):
        doc_terms = repartition_small_text(docs).select(
            F.explode(_term_hashes(seed)).alias("code")
        )
        idf = F.log(F.lit(docs.count()) / F.col("count"))
        lexicon_terms = (
            doc_terms.groupBy("code").count().where(idf.between(min_idf, max_idf))
        )
        self.terms = checkpoint_to_storage(
            lexicon_terms.select("code", F.lit(True).alias("listed"))
        )
        self._seed = seed

    def fingerprints(
        self, texts: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Give ``keys`` and ``fingerprint`` for every row; other columns are ignored.

        A fingerprint is the signatures joined by colons, the whole lexicon's first, with a dash
        for a subset of which the text has no term. Where the text has under ``MIN_TERMS`` lexicon
        terms, the first signature covers all its terms. A null text counts as empty, a long one is
        read whole, and equal texts get equal fingerprints. Repeated rows and null keys come back
        as given, and an empty table gives no rows.
        """
        key_aliases = [f"key{i}" for i in range(len(keys))]
        hashed = texts.select(*keys, F.sort_array(_term_hashes(self._seed))).toDF(
            *key_aliases, "codes"
        )
        hashed = hashed.withColumn("all_terms", F.xxhash64("codes"))
        doc_terms = hashed.select(
            *key_aliases,
            "all_terms",
            F.posexplode_outer("codes").alias("place", "code"),
        )
        is_first_term = F.coalesce("place", F.lit(0)) == 0
        if fits_broadcast(self.terms):
            joined = doc_terms.join(F.broadcast(self.terms), "code", "left")
        else:
            joined = skew_aware_join(doc_terms, self.terms, "code", key_aliases, "left")
        matched_terms = (
            joined.where(F.col("listed") | is_first_term)
            .groupBy(*key_aliases, "all_terms")
            .agg(
                F.collect_list(F.when(F.col("listed"), F.col("code"))).alias("codes"),
                F.count_if(is_first_term).cast("int").alias("rows"),
            )
        )

        def build_fingerprint(hashes: Column) -> Column:
            full_signature = F.when(F.size(hashes) >= MIN_TERMS, F.xxhash64(hashes))
            signatures = [F.hex(full_signature.otherwise(F.col("all_terms")))]
            shift = 0
            for bits, num_subsets in SUBSETS:
                signatures.append(_subset_signatures(hashes, shift, bits, num_subsets))
                shift += bits
            return F.lower(F.concat_ws(":", *signatures))

        fingerprint = let(F.sort_array(F.array_distinct("codes")), build_fingerprint)
        row_fingerprint = F.explode(F.array_repeat(fingerprint, F.col("rows")))
        return matched_terms.select(*key_aliases, row_fingerprint).toDF(
            *keys, "fingerprint"
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""

    def compare_signatures(a: Column, b: Column) -> Column:
        return F.when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b)

    match_flags = F.array_compact(
        F.zip_with(F.split(left, ":"), F.split(right, ":"), compare_signatures)
    )
    return let(
        match_flags, lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags)
    )
