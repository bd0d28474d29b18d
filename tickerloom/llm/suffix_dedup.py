"""Remove duplicate byte sequences using a distributed merge sort of the corpus's suffixes.

The suffix array is sparse: it holds only suffixes that start at an anchor (see ``passages``), each
truncated at the end of its last window. Every window contains an anchor at the same offset in all
its occurrences, so no duplicate is missed. Tasks sort their suffixes and shuffle them as front-coded
runs. Each shard merges its runs with a loser tree, which also produces the longest common prefix
(LCP) array.
"""

from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.passages import (
    REPEATS_SCHEMA,
    SPANS_TYPE,
    TextUnits,
    kept_ranges,
    with_repeated_spans,
)
from tickerloom.llm.suffix_runs import front_code, merge_runs
from tickerloom.llm.tables import to_keyed_texts

_SORT_BYTES = 16 << 20

# ``before`` is the part of a passage that precedes its suffix, with the bytes reversed.
_SORTED_RUN_SCHEMA = (
    "shard long, shared array<long>, rest array<binary>, before array<binary>, "
    "copies array<long>, digest array<binary>"
)


def _byte_units(texts: pa.Array) -> TextUnits:
    data, offsets = arrays.as_byte_buffer(texts)
    text_bytes = data.tobytes()
    return TextUnits(data, offsets, lambda start, end: text_bytes[start:end])


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("shard", "content", "pivot", "copies", "digest")
    for batch in arrays.split_batches(batches, "content", _SORT_BYTES):
        entries = sorted(
            (shard, content[pivot:], content[:pivot][::-1], copies, digest)
            for shard, content, pivot, copies, digest in zip(
                *(batch[c].to_pylist() for c in columns)
            )
        )
        runs = []
        for shard, run in groupby(entries, itemgetter(0)):
            _, suffixes, reversed_prefixes, copies, digest = zip(*run)
            lcps, tails = zip(*front_code(suffixes))
            encoded_run = {"shard": shard, "shared": lcps, "rest": tails}
            runs.append(
                encoded_run
                | {"before": reversed_prefixes, "copies": copies, "digest": digest}
            )
        yield pa.RecordBatch.from_pylist(runs)


def _restore_order(sort_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[sort_indices] = values
    return restored


def _merge_shard(runs: pa.Table, window: int) -> pa.Table:
    """Merge a shard's sorted runs and find each passage's duplicate windows from the LCP arrays.

    A window that starts ``lookback`` bytes before a suffix is a duplicate if another suffix matches
    on its first ``window - lookback`` bytes and on the preceding ``lookback`` bytes. Each condition
    selects a contiguous range, of the sorted suffixes and sorted reversed prefixes respectively.
    """
    run_offsets = arrays.lengths_to_offsets(
        pc.list_value_length(runs["shared"]).to_numpy()
    ).tolist()
    encoded_runs = map(
        zip,
        runs["shared"].to_pylist(),
        runs["rest"].to_pylist(),
        map(count, run_offsets),
    )
    suffix_lcps, suffix_array = np.array(list(merge_runs(list(encoded_runs)))).T

    flattened = {
        name: pc.list_flatten(runs[name])
        for name in runs.column_names
        if name != "shard"
    }
    reversed_prefixes = flattened["before"].to_pylist()
    prefix_order = sorted(
        range(len(reversed_prefixes)), key=reversed_prefixes.__getitem__
    )
    prefix_lcps = np.array(
        [lcp for lcp, _ in front_code(reversed_prefixes[i] for i in prefix_order)]
    )
    prefix_rank = _restore_order(
        np.array(prefix_order), np.arange(len(reversed_prefixes))
    )
    suffix_rank = _restore_order(suffix_array, np.arange(len(reversed_prefixes)))

    pivot = pc.binary_length(flattened["before"]).to_numpy()
    copies = flattened["copies"].to_numpy()
    suffix_lengths = (
        flattened["shared"].to_numpy() + pc.binary_length(flattened["rest"]).to_numpy()
    )
    starts, ends = np.zeros((2, len(reversed_prefixes)), np.int64)
    for lookback in range(pivot.max() + 1):
        candidates = np.flatnonzero(
            (pivot >= lookback) & (suffix_lengths >= window - lookback)
        )
        suffix_groups = np.cumsum(suffix_lcps < window - lookback)[
            suffix_rank[candidates]
        ]
        prefix_groups = np.cumsum(prefix_lcps < lookback)[prefix_rank[candidates]]
        _, window_groups = np.unique(
            suffix_groups << 32 | prefix_groups, return_inverse=True
        )
        duplicates = candidates[
            np.bincount(window_groups, copies[candidates])[window_groups] > 1
        ]
        starts[duplicates] = pivot[duplicates] - lookback
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return pa.table(
        {"digest": flattened["digest"], "first": starts, "end": ends}
    ).filter(ends > 0)


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        deduped_texts = [
            b"".join(text[span] for span in kept_ranges(removed_spans, len(text)))
            for text, removed_spans in zip(
                batch["text"].to_pylist(), batch["removed"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": batch["removed"],
                "kept": deduped_texts,
            }
        )


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Matches never cross document boundaries. All occurrences are removed, including those that
    overlap, repeat within a document or come from duplicate rows. Null text is treated as empty,
    text shorter than the window is unchanged, and long text is not truncated. Empty input returns
    no rows.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, end
    exclusive) and ``kept``, which is binary because a span may split a multibyte character. Other
    columns are ignored.
    """

    def find_repeats(passages_df: DataFrame) -> DataFrame:
        shards = passages_df.mapInArrow(_build_sorted_runs, _SORTED_RUN_SCHEMA).groupBy(
            "shard"
        )
        return shards.applyInArrow(
            lambda runs: _merge_shard(runs, window), REPEATS_SCHEMA
        )

    annotated_df = with_repeated_spans(
        to_keyed_texts(docs), _byte_units, window, find_repeats
    )
    annotated_df = annotated_df.select(
        "doc_id", F.col("text").cast("binary").alias("text"), "removed"
    )
    return annotated_df.mapInArrow(
        _remove_byte_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )
