"""Vectorised helpers for batches of texts: slicing, tokenization and n-gram hashing.

A ragged array is a flat array plus ``offsets``: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)

# Odd multipliers: 2^64 divided by the golden ratio, and a SplitMix64 finaliser constant.
_HASH_BASE = 0x9E3779B97F4A7C15
HASH_MULTIPLIER = 0xBF58476D1CE4E5B9


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded against a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(lengths)[:-1] // (size or SLICE_BYTES))
        for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, num_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row's elements; an empty row sums to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def as_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into a single binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_rows`` into values and offsets."""
    data, offsets = as_byte_buffer(
        rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace; a null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of each n-gram of ``width`` symbols, in linear time for any width."""
    num_ngrams = len(symbols) - width + 1
    if num_ngrams <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(symbols)))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    hashes = prefix_sums[width:] - prefix_sums[:num_ngrams]
    # Divide each sum by its starting power, modulo 2^64, to make it independent of position.
    hashes *= powers[num_ngrams - 1 :: -1]
    hashes *= np.uint64(pow(_HASH_BASE, -num_ngrams, 1 << 64))
    hashes ^= hashes >> 32
    hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes


def ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of n-grams that fit within one row, and their per-row offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def word_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return unhashed shingles for exact matching. Fewer than ``width`` words form one shingle."""
    words = text.split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))
