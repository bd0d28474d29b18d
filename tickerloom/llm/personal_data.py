"""Detect PII and the quasi-identifiers that could disclose it (Sanchez and Batet, 2016).

Protected entities are email and IP addresses, card and phone numbers, and caller-supplied names.
A masked entity can still be re-identified from a term that co-occurs with it in other documents
and rarely appears otherwise. A term's disclosure risk is its pointwise mutual information with the
entity divided by the entity's information content, both estimated from corpus document frequencies.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.expressions import TERM_PATTERN, let, redact, terms
from tickerloom.llm.tables import (
    to_keyed_texts,
    skew_aware_join,
    checkpoint_to_storage,
    get_shuffle_partitions,
)
from tickerloom.runtime.parallel import repartition_small_text

# Regex for each entity kind. The lookbehinds and possessive quantifiers do not affect the matches;
# they keep matching linear and prevent stack overflows on very long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string, replacement: string>>"
# Tolerance so that rounding error does not prune a term exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """Additional names to protect, and the thresholds for redacting related terms.

    A term and an entity co-occur if they appear in the same text, at any distance. They must
    co-occur in at least ``min_documents`` documents, since linkage requires a second document. A
    term whose disclosure risk exceeds ``max_disclosure`` is generalised to its first
    ``stem_length`` characters, or removed if that stem also exceeds the threshold.
    """

    names: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_documents: int = 2
    stem_length: int = 4

    def patterns(self) -> dict[str, str]:
        """Return the regex for each entity kind. Names match whole terms, case-insensitively."""
        names = "|".join(
            re.escape(name) for name in sorted(self.names, reverse=True) if name
        )
        name_patterns = {
            "name": rf"(?iu:(?<![\p{{L}}\p{{N}}])(?:{names})(?![\p{{L}}\p{{N}}]))"
        }
        return ENTITY_PATTERNS | (name_patterns if names else {})

    def stem(self, term: Column) -> Column:
        """Generalise a term to its first ``stem_length`` characters followed by ``*``."""
        return F.concat(F.substring(term, 1, self.stem_length), F.lit("*"))


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_entity(kind: Column, value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    digits = _extract_digits(value)
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(octet_pattern)),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _filter_docs_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return distinct documents with an entity and their ``copies``. Only these are shuffled."""

    def contains_entity(kind: str, pattern: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.exists(matches, lambda value: _is_valid_entity(F.lit(kind), value))

    has_entity = reduce(
        operator.or_, (contains_entity(*entry) for entry in policy.patterns().items())
    )
    prefilter = F.lit(bool(policy.names)) | F.col("text").rlike("[0-9@]")
    pii_docs = texts.where(prefilter & has_entity).repartition(
        get_shuffle_partitions(texts), "doc"
    )
    return pii_docs.groupBy("doc", "text").agg(F.count("*").alias("copies"))


def _find_pattern_matches(
    pii_docs: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Return valid leftmost non-overlapping matches per pattern, with running-sum offsets."""

    def split_text(rank: int, kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
            "gap"
        )
        values = F.regexp_extract_all("text", F.lit(pattern), 0).alias("value")
        pairs = F.when(F.col("text").rlike(pattern), F.arrays_zip(gaps, values))
        return F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), pairs.alias("found")
        )

    kinds = F.inline(
        F.array(*(split_text(n, *entry) for n, entry in enumerate(patterns.items())))
    )
    matches = pii_docs.select("doc", "copies", kinds)
    matches = matches.select("doc", "copies", "rank", "kind", F.posexplode("found"))
    value = F.col("col.value")
    match_window = Window.partitionBy("doc", "rank").orderBy("pos")
    end = F.sum(F.col("col.gap") + F.length(value)).over(match_window)
    with_offsets = matches.where(value.isNotNull()).withColumns(
        {"value": value, "end": end}
    )
    valid = with_offsets.where(_is_valid_entity(F.col("kind"), F.col("value"))).drop(
        "pos", "col"
    )
    return valid.withColumn("start", F.col("end") - F.length("value"))


def _extract_entities(pii_docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per match. ``entity`` is a hash of the kind and the normalised value."""
    kind, value = F.col("kind"), F.col("value")
    normalised = F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        F.lower(value)
    )
    matches = _find_pattern_matches(pii_docs, policy.patterns())
    return matches.withColumn("entity", F.xxhash64(kind, normalised)).drop("value")


def _extract_terms(
    pii_docs: DataFrame, doc_keys: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each term of the selected documents with its hash (``own``) and ``stem`` hash."""
    texts = pii_docs.join(
        doc_keys.select("doc").distinct(), "doc", "left_semi"
    ).repartition("doc")
    matches = _find_pattern_matches(texts, {"term": TERM_PATTERN}).withColumn(
        "term", F.lower("value")
    )
    term_hash = F.xxhash64("term")
    stem_hash = F.xxhash64(policy.stem(F.col("term")))
    return matches.withColumns({"own": term_hash, "stem": stem_hash}).drop(
        "rank", "kind", "value"
    )


def _find_frequent_entities(entities: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per document and entity, for entities that meet ``min_documents``.

    Entities found in exactly the same documents are merged, since the same terms disclose them.
    This avoids a cross product of addresses and terms for inputs like a duplicated address book.
    """
    doc_entities = entities.select("entity", "doc", "copies").distinct()
    doc_freqs = doc_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("doc")).alias("held_by"),
    )
    doc_freqs = checkpoint_to_storage(
        doc_freqs.where(F.col("with_entity") >= policy.min_documents)
    )
    return (
        skew_aware_join(entities, doc_freqs, "entity", ["doc"])
        .groupBy("doc", F.col("held_by").alias("entity"), "with_entity")
        .agg(
            F.min("end").alias("entity_first_end"),
            F.max("start").alias("entity_last_start"),
        )
    )


def _candidates(
    docs: DataFrame,
    pii_docs: DataFrame,
    frequent_entities: DataFrame,
    num_docs: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return one row per document and ``pair`` of an entity and a form (hashed term or stem).

    With n co-occurrences, disclosure risk is at most ln(num_docs / with_form) / ln(num_docs / n).
    Pairs are pruned only by this upper bound or by ``min_documents``.
    """

    def may_exceed_threshold(max_cooccurrences: Column) -> Column:
        min_information = (
            policy.max_disclosure * F.log(num_docs / max_cooccurrences) - _EPSILON
        )
        return F.log(num_docs / F.col("with_form")) >= min_information

    def hash_terms_and_stems(doc_terms: Column) -> Column:
        stem_hashes = F.transform(doc_terms, lambda term: F.xxhash64(policy.stem(term)))
        return F.array_union(
            F.transform(doc_terms, lambda term: F.xxhash64(term)), stem_hashes
        )

    forms = checkpoint_to_storage(
        _extract_terms(pii_docs, frequent_entities, policy)
        .withColumn("form", F.explode(F.array("own", "stem")))
        .groupBy("doc", "copies", "form")
        .agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
    )
    frequent_forms = forms.groupBy("form").agg(F.sum("copies").alias("in_holders"))
    frequent_forms = frequent_forms.where(F.col("in_holders") >= policy.min_documents)
    corpus_forms = repartition_small_text(docs).select(
        F.explode(let(terms(F.col("text")), hash_terms_and_stems)).alias("form")
    )
    doc_freqs = corpus_forms.groupBy("form").agg(F.count("*").alias("with_form"))
    doc_freqs = checkpoint_to_storage(
        doc_freqs.join(frequent_forms, "form").where(
            may_exceed_threshold(F.col("in_holders"))
        )
    )

    # A term that appears only inside the entity's own match does not count as a co-occurrence.
    is_disjoint = F.expr(
        "first_end <= entity_last_start OR entity_first_end <= last_start"
    )
    pair = F.struct("entity", "form").alias("pair")
    return (
        skew_aware_join(forms, doc_freqs, "form", ["doc"])
        .join(frequent_entities, "doc")
        .where(may_exceed_threshold(F.least("in_holders", "with_entity")))
        .select(
            "doc",
            "copies",
            pair,
            "with_entity",
            "with_form",
            is_disjoint.alias("apart"),
        )
    )


def _find_revealing_terms(
    candidates: DataFrame, num_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each document's term and stem hashes above ``max_disclosure`` for an entity in it."""
    pairs = candidates.where("apart").groupBy("pair", "with_entity", "with_form")
    counts = pairs.agg(F.sum("copies").alias("together"))
    counts = counts.where(F.col("together") >= policy.min_documents)

    information_content = F.log(num_docs / F.col("with_entity"))
    mutual_information = information_content + F.log(
        F.col("together") / F.col("with_form")
    )
    disclosure = F.try_divide(mutual_information, information_content)
    risky_pairs = checkpoint_to_storage(
        counts.where(disclosure > policy.max_disclosure).select("pair")
    )
    return (
        skew_aware_join(candidates, risky_pairs, "pair", ["doc"])
        .select("doc", "pair.form")
        .distinct()
    )


def _drop_entity_overlaps(term_spans: DataFrame, entities: DataFrame) -> DataFrame:
    """Drop terms that overlap an entity, using a running maximum of entity end offsets."""
    spans = term_spans.unionByName(
        entities.select("doc", "start", "end"), allowMissingColumns=True
    )
    is_entity = F.col("term").isNull()
    position = F.when(is_entity, F.col("start")).otherwise(F.col("end"))
    doc_window = Window.partitionBy("doc").orderBy(position, is_entity)
    max_entity_end = F.max(F.when(is_entity, F.col("end")).otherwise(0)).over(
        doc_window
    )
    spans = spans.withColumn("masked_to", max_entity_end)
    return spans.where(~is_entity & (F.col("masked_to") <= F.col("start"))).drop(
        "masked_to"
    )


def _term_spans(
    docs: DataFrame, pii_docs: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    num_docs = docs.count()
    frequent_entities = checkpoint_to_storage(_find_frequent_entities(entities, policy))
    candidates = checkpoint_to_storage(
        _candidates(docs, pii_docs, frequent_entities, num_docs, policy)
    )
    risky_forms = checkpoint_to_storage(
        _find_revealing_terms(candidates, num_docs, policy)
    )
    stems = risky_forms.select(
        "doc", F.col("form").alias("stem"), F.lit(True).alias("stem_risky")
    )
    risky_terms = (
        _extract_terms(pii_docs, risky_forms, policy)
        .join(risky_forms.withColumnRenamed("form", "own"), ["doc", "own"])
        .join(stems, ["doc", "stem"], "left")
    )
    can_generalise = F.col("stem_risky").isNull() & (
        F.length("term") > policy.stem_length
    )
    return _drop_entity_overlaps(risky_terms, entities).withColumns(
        {
            "rank": F.lit(len(policy.patterns())),
            "kind": F.when(can_generalise, "generalised").otherwise("removed"),
            "replacement": F.when(can_generalise, policy.stem(F.col("term"))).otherwise(
                ""
            ),
        }
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Mask the protected entities, and generalise or remove the terms that disclose them.

    Returns one row per input row: ``doc_id``, ``spans`` (sorted by start, then by kind rank) and
    the sanitised ``text``. Null text is treated as empty, text without entities is unchanged, and
    long text is scanned in full. Duplicate rows count as separate documents. Empty input returns
    no rows, and other columns are ignored.
    """
    texts = to_keyed_texts(docs)
    pii_docs = checkpoint_to_storage(_filter_docs_with_entities(texts, policy))
    entities = checkpoint_to_storage(_extract_entities(pii_docs, policy))

    entity_spans = entities.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    span = F.struct("start", "rank", "end", "kind", "replacement").alias("span")
    term_spans = _term_spans(docs, pii_docs, entities, policy)
    spans = entity_spans.select("doc", span).union(term_spans.select("doc", span))
    doc_spans = checkpoint_to_storage(
        spans.groupBy("doc").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    redacted_text = redact(F.col("text"), F.col("spans")).alias("text")
    return texts.join(doc_spans, "doc", "left").select(
        "doc_id", spans_or_empty, redacted_text
    )
