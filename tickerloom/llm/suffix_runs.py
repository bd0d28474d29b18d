"""Front coding and k-way merging for sorted runs of byte strings.

The merge uses the longest common prefix (LCP) loser tree of Bingmann, Eberle and Sanders (2017),
which avoids comparing prefixes that are already known to match.
"""

from collections.abc import Iterable, Iterator, Sequence


def common_prefix_length(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known_lcp`` bytes already match."""
    end = min(len(left), len(right))
    if known_lcp == end or left[known_lcp] != right[known_lcp]:
        return known_lcp
    diff_bits = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(sorted_strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as its LCP length with the previous string, plus the remaining bytes."""
    previous = b""
    for string in sorted_strings:
        lcp = common_prefix_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, object]]],
) -> Iterator[tuple[int, object]]:
    """Merge front-coded runs of (lcp, tail, label), yielding (lcp, label) in sorted string order.

    Each run's head tracks its LCP length with the string it last lost to. When two heads lost to
    the same string, the one with the longer LCP sorts first. Bytes are compared only when the LCP
    lengths are equal, starting after the common prefix.
    """
    readers = [iter(run) for run in runs]
    num_runs = len(readers)
    heads = [b""] * num_runs
    lcps = [0] * num_runs
    labels = [None] * num_runs

    def advance(run: int) -> None:
        lcps[run], tail, labels[run] = next(readers[run], (-1, None, None))
        heads[run] = None if tail is None else heads[run][: lcps[run]] + tail

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        if lcps[left] != lcps[right] or heads[left] is None:
            return (left, right) if lcps[left] > lcps[right] else (right, left)
        lcp = common_prefix_length(heads[left], heads[right], lcps[left])
        if heads[right][lcp : lcp + 1] < heads[left][lcp : lcp + 1]:
            left, right = right, left
        lcps[right] = lcp
        return left, right

    for run in range(num_runs):
        advance(run)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield lcps[winner], labels[winner]
        advance(winner)
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
