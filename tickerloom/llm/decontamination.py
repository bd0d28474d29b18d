"""Detect benchmark items in documents using size-partitioned MinHash (after Zhu et al., 2016).

A short item and a long document have a low Jaccard similarity even if one contains the other.
Items are therefore partitioned by size, and for each partition a document is sketched in windows
no larger than that partition's items. If the document contains a fraction t of an item's shingles,
contiguous or not, each hash function makes the item collide with some window with probability at
least t/2. This determines the number of hash functions needed for a given miss rate. Every
candidate is verified by exact shingle comparison.

Text is tokenized on ASCII whitespace and punctuation, with A-Z lower-cased.
"""

import math
import string
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.tables import (
    DOC_KEY_TYPE,
    join_findings,
    wrap_rows_in_struct,
    to_keyed_texts,
    checkpoint_to_storage,
)
from tickerloom.runtime.parallel import repartition_small_text

# Benchmark items are indexed and sent to tasks in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 8 << 20

_MAX_WINDOW = 64
_MIN_COLLISIONS = 2
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def _normalise_texts(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.as_byte_buffer(texts)
    return arrays.pack_rows(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8), offsets
    )


def _shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    starts, offsets = arrays.ngram_starts(offsets, width)
    return (arrays.ngram_hashes(words, width)[starts] >> 32).astype(np.uint32), offsets


def _draw_hash_multipliers(percent: int, miss_rate: float) -> np.ndarray:
    """Draw enough odd multipliers that a match collides twice with probability >= 1 - miss_rate."""
    collision_prob = percent / 200
    num_hashes = next(
        n
        for n in count(2)
        if (1 - collision_prob) ** (n - 1) * (1 + (n - 1) * collision_prob) <= miss_rate
    )
    return (
        np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32) | 1
    )


class _MinHashPartition:
    """A MinHash index of items with the same shingle width and at least ``window`` shingles."""

    def __init__(
        self,
        texts: pa.Array,
        item_indices: np.ndarray,
        width: int,
        window: int,
        multipliers: np.ndarray,
    ):
        self.width = width
        self._window = window
        self._functions = multipliers
        words = arrays.split_words(texts.take(item_indices).view(pa.string()))
        shingles, offsets = _shingle_hashes(words.hashes(), words.offsets, width)
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        keys = (np.arange(len(multipliers))[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(item_indices, len(multipliers))[order]
        # Nearly all window hashes match no item; this prefilter rejects them without a search.
        self._maybe = np.zeros(1 << min(len(keys).bit_length() + 7, 24), bool)
        self._maybe[minhashes.ravel() & (len(self._maybe) - 1)] = True

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``row << 32 | item`` for each pair that collides under enough hash functions."""
        window_counts = -(-np.diff(offsets) // self._window)
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[row_indices] + self._window * arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        shingle_indices = starts + np.arange(self._window)[:, None]
        window_shingles = shingles[
            np.minimum(shingle_indices, offsets[row_indices + 1] - 1)
        ]

        collisions = []
        for hash_index, multiplier in enumerate(self._functions):
            minhashes = (window_shingles * multiplier).min(axis=0)
            prefilter_hits = np.flatnonzero(
                self._maybe[minhashes & (len(self._maybe) - 1)]
            )
            probes = np.unique(
                row_indices[prefilter_hits] << 32 | minhashes[prefilter_hits]
            )
            keys = hash_index << 32 | probes & 0xFFFFFFFF
            left, right = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            item_indices = self._items[arrays.concat_ranges(left, right - left)]
            collisions.append(
                np.repeat(probes >> 32 << 32, right - left) | item_indices
            )
        pairs, collision_counts = np.unique(
            np.concatenate(collisions), return_counts=True
        )
        return pairs[collision_counts >= _MIN_COLLISIONS]


class _ItemIndex:
    """An index of one block of items, partitioned by shingle count in powers of two."""

    def __init__(self, items: pa.Table, width: int, multipliers: np.ndarray):
        self._ids = items["item_id"].combine_chunks()
        self._texts = _normalise_texts(items["text"].combine_chunks())
        items_by_partition = {}
        for item, text in enumerate(self._texts.to_pylist()):
            if num_shingles := len(arrays.word_shingles(text, width)):
                window = min(1 << (num_shingles.bit_length() - 1), _MAX_WINDOW)
                items_by_partition.setdefault(
                    (min(width, len(text.split())), window), []
                ).append(item)
        self._partitions = [
            _MinHashPartition(
                self._texts,
                np.array(item_indices, np.int32),
                *partition_key,
                multipliers,
            )
            for partition_key, item_indices in items_by_partition.items()
        ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate (document, item) pairs with the item's total and shared shingle counts."""
        cached_shingles = lru_cache(8)(arrays.word_shingles)
        for batch in arrays.split_batches(batches):
            texts = _normalise_texts(batch["text"])
            words = arrays.split_words(texts.view(pa.string()))
            cached_hashes = lru_cache(
                partial(_shingle_hashes, words.hashes(), words.offsets)
            )
            candidates = sorted(
                (*divmod(pair, 1 << 32), partition.width)
                for partition in self._partitions
                for pair in partition.candidates(
                    *cached_hashes(partition.width)
                ).tolist()
            )
            overlaps = []
            for row, item, width in candidates:
                item_shingles = arrays.word_shingles(self._texts[item].as_py(), width)
                shared_shingles = item_shingles & cached_shingles(
                    texts[row].as_py(), width
                )
                overlaps.append((row, item, len(item_shingles), len(shared_shingles)))
            row_indices, item_indices, num_shingles, num_shared = (
                np.array(overlaps, np.int64).reshape(-1, 4).T
            )
            doc_columns = {
                name: batch[name].take(row_indices) for name in ("doc", "doc_id")
            }
            item_columns = {
                "item_id": self._ids.take(item_indices),
                "n_shingles": num_shingles,
                "n_shared": num_shared,
            }
            yield pa.record_batch(doc_columns | item_columns)


def _find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    percent: int,
    miss_rate: float,
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "Shingles need a word, percent is from 1 to 100, miss_rate within 0 to 1."
        )
    items = (
        benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / ITEM_BLOCK_BYTES)
    multipliers = _draw_hash_multipliers(percent, miss_rate)
    texts = to_keyed_texts(repartition_small_text(docs))
    item_id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc {DOC_KEY_TYPE}, doc_id long, item_id {item_id_type}, n_shingles long, n_shared long"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        overlaps = texts.mapInArrow(
            _ItemIndex(block_items, shingle_words, multipliers).search, schema
        )
        return checkpoint_to_storage(
            overlaps.where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find documents that contain at least ``percent`` of a benchmark item's distinct shingles.

    Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``.
    There are no false positives, and each true match is missed with probability at most
    ``miss_rate``. An item shorter than one shingle must occur in full. Null texts, blank texts and
    empty tables produce no matches, and long texts are not truncated. Duplicate document rows are
    each reported, while duplicate items are reported once. Other columns are ignored.
    """
    matches = _find_contained_items(
        docs, benchmark, shingle_words, percent, miss_rate
    ).drop("doc")
    return matches.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    matches = _find_contained_items(docs, benchmark, shingle_words, percent, miss_rate)
    return join_findings(
        wrap_rows_in_struct(docs), matches.select("doc"), "left_anti"
    ).select("row.*")
