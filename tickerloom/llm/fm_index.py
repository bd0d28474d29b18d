"""FM-index over a single shard, with batched search across many sequences.

The Burrows-Wheeler transform is stored in a level-wise wavelet tree, at about log2(alphabet) bits
per symbol; neither the text nor the suffix array is retained. Matching statistics follow Ohlebusch,
Gog and Kuegel (2010): extend a match to the left by backward search and, on failure, fall back to
the parent interval in the longest common prefix (LCP) array.
"""

import numpy as np

from tickerloom.llm.arrays import lengths_to_offsets


class WaveletTree:
    """Wavelet tree for rank queries. Each level is a bit vector that partitions zeros from ones."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = ((symbols >> level) & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        low_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for level, (words, ones_before, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & low_masks[positions & 63]
            )
            positions = np.where(
                (symbols >> level) & 1, num_zeros + ones, positions - ones
            )
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and each suffix's LCP with its predecessor.

    ``text`` must end in a zero. Each zero is a unique separator that matches no other zero.
    The LCP array has an extra trailing 0.
    """
    size = len(text)
    separators = np.flatnonzero(text == 0)
    keys = text + len(separators)
    keys[separators] = np.arange(len(separators))
    suffix_array = np.argsort(keys)
    ranks_by_level = []
    while not (key_changed := np.diff(keys[suffix_array]) != 0).all():
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = lengths_to_offsets(key_changed)
        keys = ranks.astype(np.int64) * size + np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(ranks)
        suffix_array = suffix_array[np.argsort(keys[suffix_array], kind="stable")]

    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(lcp: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if the element is zero."""
    pending = np.flatnonzero(lcp)
    pointers = np.zeros(len(lcp), np.int32)
    pointers[pending] = pending - 1
    while len(pending):
        pending = pending[lcp[pointers[pending]] >= lcp[pending]]
        pointers[pending] = pointers[pointers[pending]]
    return pointers


class FMIndex:
    """FM-index over sequences of positive symbols. Those flagged ``is_duplicated`` count twice."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray
    ):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, self._overlaps = _build_suffix_and_lcp_arrays(text)
        frequencies = np.bincount(text)
        self._size = len(text)
        self._first_row = lengths_to_offsets(frequencies)
        self._transform = WaveletTree(text[suffix_array - 1], len(frequencies))
        self._doubled = np.append(
            np.repeat(is_duplicated, np.diff(offsets) + 1)[suffix_array], False
        )
        self._opens = _previous_smaller(self._overlaps)
        self._closes = self._size - _previous_smaller(self._overlaps[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return, per start position, the length of the longest match indexed at least twice.

        An indexed sequence always matches itself once, so requiring two hits excludes self-matches.
        """
        longest = np.zeros(len(symbols), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        bounds = np.tile([[0], [self._size]], len(pos))
        match_len = np.zeros(len(pos), np.int64)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            bounds = bounds[:, active]
            match_len = match_len[active]
            symbol = symbols[pos]
            next_bounds = self._first_row[symbol] + self._transform.rank(symbol, bounds)
            hits = next_bounds[1] - next_bounds[0]
            can_extend = (hits > 1) | ((hits == 1) & self._doubled[next_bounds[0]])
            should_advance = can_extend | (match_len == 0)

            lcp_idx = np.where(
                self._overlaps[bounds[0]] >= self._overlaps[bounds[1]],
                bounds[0],
                bounds[1],
            )
            bounds = np.where(
                can_extend, next_bounds, [self._opens[lcp_idx], self._closes[lcp_idx]]
            )
            match_len = np.where(can_extend, match_len + 1, self._overlaps[lcp_idx])
            longest[pos] = match_len
            pos = pos - should_advance
        return longest
