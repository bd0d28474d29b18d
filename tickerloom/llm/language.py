"""Bayesian language identification from text content and source metadata.

A language's posterior is proportional to the product of three terms: the likelihood of the text's
byte trigrams, the likelihood of the language declared in the markup, and a per-host prior. The
prior is estimated from the host's other texts and smoothed hierarchically: towards the domain's
other hosts, then the other domains under the same top-level domain (TLD), then the whole corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.expressions import let
from tickerloom.llm.tables import (
    DOC_KEY_TYPE,
    wrap_rows_in_struct,
    doc_key,
    doc_id_from_key,
    skew_aware_join,
    checkpoint_to_storage,
)
from tickerloom.runtime.parallel import repartition_small_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Selected country-code TLDs, grouped by their primary language.
SUFFIX_LANGUAGES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_UNSEEN_SHARE = 0.01
_EXPECTED_TRUST = 0.9
_LETTER_LOOKUP = np.array(
    [
        code if code > 127 else ord(chr(code).lower()) * chr(code).isalpha()
        for code in range(256)
    ],
    np.uint32,
)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_BOILERPLATE_PATTERN = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"


def _parse_language_code(tag: Column) -> Column:
    """Extract the language code from a tag such as ``en-GB``; null if missing or undetermined."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte. All other bytes map to the same separator."""
    data, offsets = arrays.as_byte_buffer(texts)
    letters = _LETTER_LOOKUP[np.insert(data, offsets, 0)]
    hashes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        0x9E3779B1
    )
    starts = np.flatnonzero(letters[1:-1])
    trigrams = (hashes[starts] >> (32 - _TRIGRAM_BITS)).astype(np.intp)
    return trigrams, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in arrays.split_batches(batches):
        for language in batch["language"].unique().to_pylist():
            trigrams, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            totals[language] += np.bincount(trigrams, minlength=_NUM_TRIGRAM_BUCKETS)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": language * _NUM_TRIGRAM_BUCKETS + buckets,
                "count": counts[buckets],
            }
        )


@dataclass(frozen=True)
class TextModel:
    """Per-language log odds of each hashed trigram, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "TextModel":
        """Train on the trigram counts of texts with a ``lang``, for up to ``MAX_LANGUAGES``."""
        code = _parse_language_code(F.col("lang"))
        codes = docs.select(code).dropna().distinct().take(MAX_LANGUAGES + 1)
        if len(codes) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        languages = sorted(row[0] for row in codes)

        language_idx = (
            F.array_position(F.lit(languages).cast("array<string>"), code) - 1
        )
        labelled = (
            repartition_small_text(docs)
            .select(language_idx.alias("language"), "text")
            .dropna()
        )
        cells = labelled.mapInArrow(_count_trigrams, "cell long, count long").groupBy(
            "cell"
        )
        cells = cells.agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros((len(languages), _NUM_TRIGRAM_BUCKETS), np.float32)
        counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        odds = (
            counts
            * _NUM_TRIGRAM_BUCKETS
            / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        # Each byte appears in three trigrams, so weight a trigram as one third of an observation.
        return cls(
            tuple(languages), np.log((1 - _UNSEEN_SHARE) * odds + _UNSEEN_SHARE) / 3
        )

    @property
    def classes(self) -> list[str]:
        """The class labels: the model's languages, followed by ``UNDETERMINED``."""
        return [*self.languages, UNDETERMINED]


def _read(
    batches: Iterator[pa.RecordBatch], log_odds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``scores`` (per-class log odds) and ``legible`` (has any letters)."""
    for batch in arrays.split_batches(batches):
        trigrams, offsets = _hash_trigrams(batch["text"])
        language_scores = [
            arrays.row_sums(weights[trigrams], offsets) for weights in log_odds
        ]
        scores = pa.array(
            list(np.column_stack((*language_scores, np.zeros(len(batch)))))
        )
        scored = batch.drop_columns("text").append_column("scores", scores)
        yield scored.append_column("legible", pa.array(np.diff(offsets) > 0))


def _vector_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def _normalise_vector(vector: Column) -> Column:
    return let(
        vector,
        lambda v: let(
            _vector_sum(v), lambda total: F.transform(v, lambda x: x / total)
        ),
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalise_vector(let(logits, shifted_exp))


def _smooth_votes(
    votes_col: str, child_votes: Column | str, parent_prior: Column, strength: float
) -> Column:
    """Smooth a level's votes towards its parent prior, excluding those the child level counts."""
    other_votes = F.zip_with(
        votes_col,
        child_votes,
        lambda total, child: F.greatest(total - child, F.lit(0.0)),
    )
    return _normalise_vector(
        F.zip_with(
            other_votes, parent_prior, lambda count, prob: count + strength * prob
        )
    )


def _host_priors(evidence: DataFrame, classes: list[str], strength: float) -> DataFrame:
    """Return each host's ``host_votes`` and its prior ``inherited`` from domain, TLD and corpus."""

    def sum_elementwise(col_name: str, alias: str) -> Column:
        return F.array(*(F.sum(F.col(col_name)[i]) for i in range(len(classes)))).alias(
            alias
        )

    hosts = evidence.groupBy("host").agg(sum_elementwise("vote", "host_votes"))
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    suffix = F.regexp_extract("host", r"\.([^.]+)$", 1)
    hosts = checkpoint_to_storage(
        hosts.withColumns({"domain": domain, "suffix": suffix})
    )
    votes = [
        1 + (n or 0.0)
        for n in hosts.agg(sum_elementwise("host_votes", "votes")).first()[0]
    ]
    corpus_prior = {name: count / sum(votes) for name, count in zip(classes, votes)}

    level_votes = hosts
    for level in ("domain", "suffix"):
        totals = checkpoint_to_storage(
            hosts.groupBy(level).agg(sum_elementwise("host_votes", f"{level}_votes"))
        )
        level_votes = skew_aware_join(level_votes, totals, level, ["host"])
    tld_matches = (
        F.col("suffix").isin(*SUFFIX_LANGUAGES.get(name, ())) for name in classes
    )
    prior = F.array(
        *(
            is_match.cast("double") + prob
            for is_match, prob in zip(tld_matches, corpus_prior.values())
        )
    )
    prior = _smooth_votes(
        "suffix_votes", "domain_votes", _normalise_vector(prior), strength
    )
    prior = _smooth_votes("domain_votes", "host_votes", prior, strength)
    return level_votes.select("host", "host_votes", prior.alias("inherited"))


def identify_languages(
    texts: DataFrame, model: TextModel, strength: float = 10.0
) -> DataFrame:
    """Return ``doc``, ``language``, ``confidence``, ``text_language``, ``declared`` and ``host``.

    ``texts`` comes from ``extract_page_texts`` or ``extract_document_texts``. Each input row yields
    one output row and one vote towards the priors. ``strength`` is the weight of a parent level, as
    a pseudo-count of texts. The reliability of declared languages is estimated from how often they
    agree with the text. A text that matches no language is ``und``, as is a null or letterless text
    with no declared language. Texts are never truncated. Rows without a host are grouped as one
    host, ties resolve to the first language code, and empty input produces empty output.
    """
    classes = F.lit(model.classes)
    schema = f"doc {DOC_KEY_TYPE}, declared string, host string, scores array<double>, legible boolean"
    score_batches = partial(_read, log_odds=model.log_odds)
    scored = texts.select("doc", "declared", "host", "text").mapInArrow(
        score_batches, schema
    )
    vote = F.transform(
        _softmax(F.col("scores")), lambda p: p * F.col("legible").cast("double")
    )
    declared_position = F.array_position(classes, F.col("declared")).cast("int")
    declared_idx = F.pmod(declared_position - 1, len(model.classes))
    evidence = checkpoint_to_storage(
        scored.withColumns({"vote": vote, "claim": declared_idx})
    )

    declarations = evidence.where("legible AND claim IS NOT NULL")
    agreement, num_declared = declarations.agg(
        F.sum(F.get("vote", "claim")), F.count("*")
    ).first()
    reliability = ((agreement or 0.0) + strength * _EXPECTED_TRUST) / (
        num_declared + strength
    )
    mislabel_prob = (1 - reliability) / max(len(model.languages), 1)

    def log_posterior(class_prior: Column, class_idx: Column) -> Column:
        declared_likelihood = F.when(
            F.col("claim") == class_idx, reliability
        ).otherwise(mislabel_prob)
        return (
            F.log(class_prior) + F.log(declared_likelihood) + F.get("scores", class_idx)
        )

    def argmax_class(col_name: str) -> Column:
        return F.element_at(
            classes, F.array_position(col_name, F.array_max(col_name)).cast("int")
        )

    priors = checkpoint_to_storage(_host_priors(evidence, model.classes, strength))
    prior = _smooth_votes("host_votes", "vote", F.col("inherited"), strength)
    joined = skew_aware_join(evidence, priors, "host", ["doc"])
    joined = joined.withColumn("posterior", _softmax(F.transform(prior, log_posterior)))
    has_evidence = F.col("legible") | F.col("claim").isNotNull()
    return joined.select(
        "doc",
        F.when(has_evidence, argmax_class("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(has_evidence, F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        F.when(F.col("legible"), argmax_class("scores"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        "declared",
        "host",
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the text, declared language and host from ``page_id``, ``html`` and ``url``."""
    declared = (
        _parse_language_code(F.regexp_extract("html", pattern, 1))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    host = F.rtrim(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("."))
    return repartition_small_text(pages).select(
        doc_key("page_id", "html").alias("doc"),
        F.coalesce(*declared).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
    )


def extract_document_texts(docs: DataFrame) -> DataFrame:
    """Extract document texts, with ``lang`` as the declared language and ``source`` as the host."""
    return repartition_small_text(docs).select(
        doc_key().alias("doc"),
        _parse_language_code(F.col("lang")).alias("declared"),
        F.coalesce(F.lower("source"), F.lit("")).alias("host"),
        "text",
    )


def identify_page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Identify the language of every page, keyed by ``page_id``. Other columns are ignored."""
    predictions = identify_languages(extract_page_texts(pages), model)
    return predictions.select(
        doc_id_from_key(F.col("doc")).alias("page_id"), *predictions.columns[1:]
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents in ``languages`` (default: the model's) and set ``lang`` to the prediction.

    Documents without letters are dropped regardless of their declared language. Rows with the same
    id and text are kept together and share their highest-confidence accepted prediction. All other
    columns pass through.
    """
    is_target_language = F.col("language").isin(
        *(model.languages if languages is None else languages)
    )
    predictions = identify_languages(extract_document_texts(docs), model)
    accepted = predictions.where(
        is_target_language & (F.col("confidence") >= min_confidence)
    ).groupBy("doc")
    top_language = F.max(F.struct("confidence", "language"))["language"].alias(
        "language"
    )
    docs_with_letters = wrap_rows_in_struct(docs.where(F.col("text").rlike(r"\p{L}")))
    filtered_docs = docs_with_letters.join(
        checkpoint_to_storage(accepted.agg(top_language)), "doc"
    )
    relabelled = F.col("row").withField("lang", F.col("language"))
    return filtered_docs.select(relabelled.alias("row")).select("row.*")
