"""Test word- and byte-level substring deduplication against brute-force n-gram counting."""

import hashlib
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import passages, queries, suffix_runs
from tickerloom.llm.arrays import lengths_to_offsets
from tickerloom.llm.fm_index import FMIndex
from tickerloom.llm.substring_dedup import remove_repeated_words
from tickerloom.llm.suffix_dedup import remove_repeated_bytes


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(as_bytes(text).split())


def brute_force_dedup(rows, tokenize, window_size):
    """Yield each row's ID, token count, removed spans and retained tokens (words or bytes)."""
    sequences = [tokenize(text) for _, text in rows]
    ngram_counts = Counter(
        seq[i : i + window_size]
        for seq in sequences
        for i in range(len(seq) - window_size + 1)
    )
    for (doc_id, _), tokens in zip(rows, sequences):
        keep_mask = [True] * len(tokens)
        for i in range(len(tokens) - window_size + 1):
            if ngram_counts[tokens[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = [False] * window_size
        runs = [
            list(run)
            for is_kept, run in groupby(range(len(tokens)), keep_mask.__getitem__)
            if not is_kept
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(tokens), spans, list(compress(tokens, keep_mask))


def make_repetitive_rows():
    """Build rows of roughly window-sized passages in varied contexts, near-duplicates and periodic text."""
    passage = make_random_text(0, 30).split()
    texts = [
        f"{make_random_text(n, n % 11, 4)} {' '.join(passage[n % 3 : 5 + n % 19])}\n{make_random_text(-n, n % 7, 4)}"
        for n in range(1, 120)
    ]
    texts += [apply_random_edits(make_random_text(500, 150), n, 6) for n in range(4)]
    texts += [make_random_text(600 + n, 200, vocabulary=2) for n in range(4)]
    texts += [
        "a" * 500,
        "ab " * 90,
        f"{make_random_text(700, 20)} then {make_random_text(700, 20)}",
    ]
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.fixture(params=["quiet", "crowded"])
def crowding(request, monkeypatch):
    if request.param == "crowded":
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(passages, "CROWDED_ANCHOR", 4)


def test_word_dedup_matches_brute_force(documents, crowding):
    rows = make_repetitive_rows()
    result = remove_repeated_words(
        with_conflicting_columns(documents(rows)), 9
    ).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(map(tuple, r.removed)), r.text.encode())
        for r in result
    ]
    expected = [
        (*row[:3], b" ".join(row[3])) for row in brute_force_dedup(rows, as_words, 9)
    ]
    assert Counter(actual) == Counter(expected)


def test_byte_dedup_matches_brute_force(documents, crowding):
    rows = make_repetitive_rows()
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(rows)), 40
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    expected = [
        (*row[:3], bytes(row[3])) for row in brute_force_dedup(rows, as_bytes, 40)
    ]
    assert Counter(actual) == Counter(expected)


def test_word_report_matches_brute_force_on_sample_data(spark, small_data):
    expected = [
        (
            doc_id,
            n,
            n - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, n, _, retained_words in brute_force_dedup(
            read_table_rows(small_data), as_words, 35
        )
    ]
    assert sorted(queries.repeated_word_runs(spark, small_data).collect()) == sorted(
        expected
    )


def test_byte_report_matches_brute_force_on_sample_data(spark, small_data):
    expected = [
        (
            doc_id,
            n,
            n - len(retained_bytes),
            len(spans),
            hashlib.sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, n, spans, retained_bytes in brute_force_dedup(
            read_table_rows(small_data), as_bytes, 400
        )
    ]
    assert sorted(queries.repeated_byte_runs(spark, small_data).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(documents, remove):
    assert remove(documents([])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=20), st.booleans()), min_size=1
    )
)
def test_matching_statistics_equal_longest_match_excluding_self(entries):
    texts, duplicate_flags = zip(*entries)
    suffixes = [
        t[i:]
        for t, is_duplicated in entries
        for i in range(len(t))
        for _ in range(1 + is_duplicated)
    ]
    expected = [
        sorted(len(commonprefix([text[i:], suffix])) for suffix in [*suffixes, ""])[-2]
        for text in texts
        for i in range(len(text))
    ]
    symbols = np.array([ord(letter) - 96 for letter in "".join(texts)])
    offsets = lengths_to_offsets([len(text) for text in texts])
    index = FMIndex(symbols, offsets, np.array(duplicate_flags))
    assert index.matching_statistics(symbols, offsets).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=7
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    encoded_runs = [
        [(*code, s) for code, s in zip(suffix_runs.front_code(run), run)]
        for run in runs
    ]
    sorted_strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert list(suffix_runs.merge_runs(encoded_runs)) == list(
        zip(lcp_lengths, sorted_strings)
    )
