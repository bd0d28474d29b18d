"""Detect and mask credentials using regex patterns and the names they are assigned to.

A literal's score is the sensitivity of its assignment target (see ``assignments``) multiplied by
its plausibility as a real secret. Each document is scanned independently, requiring no shuffle.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.assignments import find_sensitive_literals
from tickerloom.llm.blocks import arrow_schema
from tickerloom.llm.expressions import redact
from tickerloom.runtime.parallel import repartition_small_text

# Maps each secret kind to its regex and the minimum length of the last capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Placeholder values that are not real secrets.
PLACEHOLDER_PATTERN = (
    r"(?i)^(true|false|null|none|undefined|required|optional|string|change_?me|redacted|todo"
    r"|[x*.#_-]+|<.*>|\[.*\]|\{\{.*\}\}|(your|example|dummy|sample)[_ -].*)$"
)
MASK = "[SECRET]"

_CANDIDATES_SCHEMA = (
    "shaped array<struct<start: bigint, rank: int, end: bigint, kind: string>>, "
    "literals array<struct<start: bigint, end: bigint, value: string, quoted: boolean, "
    "name: string, target: string, sensitivity: double>>"
)


def _read(text: str) -> dict:
    has_assignment = "=" in text or ":" in text
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        if has_assignment or kind != "assign"
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    has_syntax = has_assignment or "<-" in text or "</" in text or "#define" in text
    return {
        "shaped": matches,
        "literals": list(find_sensitive_literals(text)) if has_syntax else [],
    }


def _find_secret_candidates(text: Column) -> Column:
    arrow_type = pa.struct(arrow_schema(_CANDIDATES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_read(value.as_py() or "") for value in texts], arrow_type)

    return F.arrow_udf(scan_batch, _CANDIDATES_SCHEMA)(text)


def _score_plausibility(literal: Column) -> Column:
    """Score a value from 0 to 1. Unquoted lowercase words, as after a colon in prose, score low."""
    value = literal["value"]
    features = (
        (0.3, literal["quoted"]),
        (0.3, value.rlike("[0-9]")),
        (0.2, value.rlike("[a-z][A-Z]|[!#$%*+/@^~][A-Za-z0-9]")),
        (0.2, F.length(value) >= 16),
        (-0.3, value.rlike(r"\s")),
    )
    score = 0.3 + sum(weight * feature.cast("double") for weight, feature in features)
    is_implausible = (F.length(value) < 4) | value.rlike(PLACEHOLDER_PATTERN)
    return F.when(is_implausible, 0.0).otherwise(F.least(F.round(score, 6), F.lit(1.0)))


def secret_spans(text: Column, min_score: float = 0.5) -> Column:
    """Return the secret spans in a text, sorted by start, then by kind rank.

    Each span has ``start``, ``end``, ``kind`` and ``score``. Spans of kind ``literal`` also have
    the name of their assignment ``target``.
    """
    candidates = _find_secret_candidates(text)

    def build_span(
        match: Column, rank: Column, kind: Column, target: Column, score: Column
    ) -> Column:
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
        }
        fields |= {"target": target, "score": score, "replacement": F.lit(MASK)}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def match_to_span(match: Column) -> Column:
        return build_span(
            match, match["rank"], match["kind"], F.lit(None).cast("string"), F.lit(1.0)
        )

    def literal_to_span(literal: Column) -> Column:
        score = literal["sensitivity"] * _score_plausibility(literal)
        return build_span(
            literal,
            F.lit(len(SECRET_PATTERNS)),
            F.lit("literal"),
            literal["target"],
            score,
        )

    literal_spans = F.filter(
        F.transform(candidates["literals"], literal_to_span),
        lambda s: s["score"] >= min_score,
    )
    return F.sort_array(
        F.concat(F.transform(candidates["shaped"], match_to_span), literal_spans)
    )


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each row independently and return ``doc_id``, ``spans`` and the masked ``text``.

    Null or empty text is unchanged and has no spans; long text is scanned in full. Duplicate rows
    and null ids are preserved. Empty input returns no rows. Other columns are ignored.
    """
    spans = secret_spans(F.col("text"), min_score).alias("spans")
    scanned = repartition_small_text(docs).select("doc_id", spans, "text")
    return scanned.withColumn("text", redact(F.col("text"), F.col("spans")))


def mask_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask the secrets in ``text``, keeping every row and all other columns."""
    spans = secret_spans(F.col("text"), min_score).alias("spans")
    scanned = repartition_small_text(docs).select(F.struct("*").alias("row"), spans)
    masked_row = F.col("row").withField(
        "text", redact(F.col("row.text"), F.col("spans"))
    )
    return scanned.select(masked_row.alias("row")).select("row.*")
