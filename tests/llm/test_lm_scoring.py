"""Test the hidden Markov model against brute-force path enumeration and on held-out documents."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import lm_scoring, markov, queries
from tickerloom.llm.arrays import lengths_to_offsets
from tickerloom.llm.lm_scoring import LanguageModel
from tickerloom.llm.markov import HiddenMarkovModel


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokens(text)]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), round(score, 5)


def extract_base_scores(rows):
    return [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5))
        for r in rows
    ]


@pytest.mark.parametrize("piece", [1, 2, 4, 100])
def test_forward_backward_matches_sum_over_all_state_paths(monkeypatch, piece):
    monkeypatch.setattr(markov, "PIECE_SYMBOLS", piece)
    dirichlet = np.random.default_rng(0).dirichlet
    hmm = HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 1, 2], [3], [1, 1, 0, 3, 2, 2], [2, 0, 1]]
    likelihoods, counts = [], np.zeros((4 + 3 + 1, 3))
    for sequence in sequences:
        path_probabilities = {
            path: hmm.initial[path[0]]
            * math.prod(hmm.transitions[transition] for transition in pairwise(path))
            * hmm.emissions[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            indices = [
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (7, path[0]),
            ]
            for index in indices:
                counts[index] += probability / likelihoods[-1]

    batch = np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )
    assert hmm.log10_likelihoods(*batch) == pytest.approx(
        np.log10(likelihoods), abs=1e-12
    )
    assert hmm.expected_counts(*batch) == pytest.approx(counts, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    rows = read_table_rows(small_data)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = queries.language_model_scores(spark, small_data).collect()
    assert sorted(extract_base_scores(result)) == sorted(
        unigram_scores(train_rows, rows)
    )
    assert {row.doc_id for row in result if not row.held_out} == dict(train_rows).keys()
    held_out = [row for row in result if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15


def test_model_learns_word_order(documents):
    alternating_df = documents([(n, "a b " * 50) for n in range(100)])
    model = LanguageModel.train(alternating_df, states=3, iterations=15, stickiness=0)
    scores_df = model.score(documents([(0, "a b " * 10), (1, "a " * 10 + "b " * 10)]))
    alternating_row, reordered_row = sorted(scores_df.collect())
    assert alternating_row.base_score == pytest.approx(reordered_row.base_score)
    assert alternating_row.score > reordered_row.score + 5


def test_scores_edge_case_rows_and_rare_tokens(documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CARRIED_TOKENS", 50)
    rows = [
        (n, make_random_text(n, 50, 400)) for n in range(40)
    ] + make_edge_case_rows()
    model = LanguageModel.train(
        with_conflicting_columns(documents(rows[10:])), 3, 1, common_tokens=20
    )
    result = model.score(with_conflicting_columns(documents(rows))).collect()
    assert Counter(extract_base_scores(result)) == Counter(
        unigram_scores(rows[10:], rows)
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_model_trained_on_empty_input_has_empty_vocabulary(documents):
    model = LanguageModel.train(documents([]), iterations=1)
    assert model.score(documents([])).collect() == []
    assert extract_base_scores(model.score(documents([(1, "a b")])).collect()) == [
        (1, 3, 0, 0, 0.0)
    ]
