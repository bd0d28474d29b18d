"""Shard a corpus by content so that all duplicates of a text window are in the same shard.

A window's anchor is its minimizer, the n-gram with the smallest hash, so identical windows have
identical anchors. Consecutive windows that share an anchor form a passage, which is routed to that
anchor's shard. A per-shard index then covers every duplicate without cross-shard lookups. Passages
whose anchor occurs only once in the corpus cannot contain a duplicate and are skipped.

Anchors in boilerplate are hot keys that would skew their shard, so their windows are counted
individually. Frequent windows stay in the anchor's shard, where duplicates are aggregated into one
row. The rest are partitioned by their own hash. These hashes only determine where text is compared.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.blocks import Blocks, BlockKeyCounts
from tickerloom.llm.tables import DOC_KEY_TYPE, skew_aware_join, checkpoint_to_storage

CROWDED_ANCHOR = 1024
SHARD_BYTES = 4 << 20

# Per-shard output: each row marks units ``first:end`` of the passage with this digest as repeated.
REPEATS_SCHEMA = "digest binary, first long, end long"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_OCCURRENCES_SCHEMA = f"doc {DOC_KEY_TYPE}, start long, digest binary, route long, pivot long, copies long, content binary"


class TextUnits(NamedTuple):
    """A batch of texts encoded as word or byte ids, with a function to decode a range."""

    symbols: np.ndarray
    offsets: np.ndarray
    spell: Callable[[int, int], bytes]


class _Runs(NamedTuple):
    """Runs of consecutive windows: start offset, window count, anchor offset and routing hash."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    route: np.ndarray

    def where(self, selector: np.ndarray) -> "_Runs":
        return _Runs(*(column[selector] for column in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchored_runs(units: TextUnits, window: int) -> _Runs:
    ngram_size = max(window // 4, 1)
    hashes = arrays.ngram_hashes(units.symbols, ngram_size)
    sort_keys = hashes & ~arrays.LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    starts, _ = arrays.ngram_starts(units.offsets, window)
    anchors = _sliding_minimum(sort_keys, window - ngram_size + 1).astype(np.uint32)[
        starts
    ]
    run_starts = arrays.run_starts(anchors)
    anchors = anchors[run_starts].astype(np.int64)
    return _Runs(
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        anchors,
        hashes[anchors],
    )


def _window_hashes(units: TextUnits, runs: _Runs, window: int) -> np.ndarray:
    lengths = runs.windows + window - 1
    hashes = arrays.ngram_hashes(
        units.symbols[arrays.concat_ranges(runs.first, lengths)], window
    )
    return hashes[arrays.ngram_starts(arrays.lengths_to_offsets(lengths), window)[0]]


class _PassageExtractor(NamedTuple):
    """Three passes over a batch: count anchors, count hot anchors' windows, extract passages."""

    units_of: Callable[[pa.Array], TextUnits]
    window: int
    crowd: int

    def anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        return _anchored_runs(self.units_of(batch["text"]), self.window).route

    def crowded_windows(
        self, batch: pa.RecordBatch, anchor_counts: BlockKeyCounts
    ) -> np.ndarray:
        units = self.units_of(batch["text"])
        runs = _anchored_runs(units, self.window)
        return _window_hashes(
            units, runs.where(anchor_counts.of(runs.route) > self.crowd), self.window
        )

    def occurrences(
        self,
        batch: pa.RecordBatch,
        anchor_counts: BlockKeyCounts,
        windows: BlockKeyCounts,
    ) -> dict:
        units = self.units_of(batch["text"])
        runs = _anchored_runs(units, self.window)
        frequencies = anchor_counts.of(runs.route)
        regular_runs = runs.where((frequencies > 1) & (frequencies <= self.crowd))
        hot_runs = self._thin(
            units, runs.where(frequencies > self.crowd), anchor_counts, windows
        )
        runs = _Runs(*map(np.concatenate, zip(regular_runs, hot_runs)))

        # Store a passage's text and count only on its first occurrence in the batch.
        digests = []
        contents = [None] * len(runs.first)
        first_seen = {}
        copies = np.zeros(len(contents), np.int64)
        ends = runs.first + runs.windows + self.window - 1
        for idx, bounds in enumerate(zip(runs.first.tolist(), ends.tolist())):
            content = units.spell(*bounds)
            digests.append(hashlib.sha256(content).digest()[:16])
            first_idx = first_seen.setdefault(digests[-1], idx)
            contents[first_idx] = content
            copies[first_idx] += 1
        row_indices = np.searchsorted(units.offsets, runs.first, side="right") - 1
        return {
            "doc": batch["doc"].take(row_indices),
            "start": runs.first - units.offsets[row_indices],
            "digest": digests,
            "route": runs.route.view(np.int64),
            "pivot": runs.anchor - runs.first,
            "copies": copies,
            "content": contents,
        }

    def _thin(
        self,
        units: TextUnits,
        runs: _Runs,
        anchor_counts: BlockKeyCounts,
        windows: BlockKeyCounts,
    ) -> _Runs:
        hashes = _window_hashes(units, runs, self.window)
        copies = windows.of(hashes)
        is_frequent = copies * self.crowd >= np.repeat(
            anchor_counts.of(runs.route), runs.windows
        )
        repeats = _Runs(
            arrays.concat_ranges(runs.first, runs.windows),
            np.ones(len(hashes), np.int64),
            np.repeat(runs.anchor, runs.windows),
            np.where(is_frequent, np.repeat(runs.route, runs.windows), hashes),
        ).where(copies > 1)
        count = len(repeats.first)
        run_starts = arrays.run_starts(
            repeats.first - np.arange(count), repeats.anchor, repeats.route
        )
        return repeats.where(run_starts)._replace(
            windows=np.diff(run_starts, append=count)
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    runs = spans.withColumn("opens", is_new_run).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    runs = runs.groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    removed = F.sort_array(F.collect_list(F.struct("start", "end")))
    return runs.groupBy("doc").agg(removed.alias("removed"))


def with_repeated_spans(
    texts: DataFrame,
    tokenizer: Callable[[pa.Array], TextUnits],
    window: int,
    find_repeats: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``removed`` column to keyed texts, listing the spans covered by repeated windows.

    ``find_repeats`` receives the distinct passages as ``shard``, ``digest``, ``content``, ``pivot``
    (the anchor's offset) and ``copies``, and returns rows matching ``REPEATS_SCHEMA``.
    """
    if window < 1:
        raise ValueError("A window must be at least one unit long.")
    blocks = Blocks.deal(texts, twice_is_enough=True)
    extractor = _PassageExtractor(tokenizer, window, CROWDED_ANCHOR)
    anchor_counts = blocks.count_keys(extractor.anchors)
    window_counts = blocks.count_keys(extractor.crowded_windows, anchor_counts)
    occurrences = checkpoint_to_storage(
        blocks.map(
            extractor.occurrences, _OCCURRENCES_SCHEMA, anchor_counts, window_counts
        )
    )

    passages = occurrences.where("copies > 0")
    total_bytes = passages.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shard = F.pmod(F.xxhash64("route"), num_shards).alias("shard")
    grouped = passages.groupBy(shard, "digest", "pivot", "content")
    repeats = checkpoint_to_storage(
        find_repeats(grouped.agg(F.sum("copies").alias("copies")))
    )

    positions = occurrences.select("digest", "doc", "start")
    spans = skew_aware_join(positions, repeats, "digest", ["doc", "start"]).select(
        "doc",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("end")).alias("end"),
    )
    annotated = texts.join(checkpoint_to_storage(_merge_spans(spans)), "doc", "left")
    return annotated.withColumn(
        "removed", F.coalesce("removed", F.array().cast(SPANS_TYPE))
    )


def kept_ranges(removed: list[dict], length: int) -> Iterator[slice]:
    """Return the slices of a sequence that are not covered by the removed spans."""
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), length]
    return map(slice, starts, ends)
