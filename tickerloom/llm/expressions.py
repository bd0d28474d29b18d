"""Column expressions for texts and text spans.

Span arrays are sorted by ``start``. Offsets are in code points, and ``end`` is exclusive.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FIXED_WIDTH_ENCODING = "UTF-32"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def terms(text: Column) -> Column:
    """Extract lower-cased alphanumeric tokens; a null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans merge and use the first one's.

    The text is sliced in a fixed-width encoding, so offset lookups take constant time.
    """

    def replace_spans(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), segment), _FIXED_WIDTH_ENCODING
            )

        def build_segment(span: Column, prev_end: Column) -> Column:
            redacted = F.concat(
                slice_text(prev_end, span["start"]), span["replacement"]
            )
            tail = slice_text(prev_end, F.octet_length(encoded) / 4)
            return F.when(span.isNull(), tail).when(span["start"] >= prev_end, redacted)

        # There is a gap before the n-th start if and only if the (n-1)-th sorted end precedes it.
        prev_ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
        return F.array_join(F.zip_with(spans, prev_ends, build_segment), "")

    return F.when(
        F.size(spans) > 0, let(F.encode(text, _FIXED_WIDTH_ENCODING), replace_spans)
    ).otherwise(text)
