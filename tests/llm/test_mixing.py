"""Test token budget allocation against hand-computed values, and sampling to those budgets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.mixing import CorpusMix, MixConfig

# Number of ten-token documents per (language, source). A source's first letter is its domain.
CORPUS_DISTRIBUTION = {
    ("en", "w1"): 200,
    ("en", "w2"): 5,
    ("de", "w1"): 30,
    ("en", "b1"): 100,
    (None, "b1"): 4,
}


@pytest.fixture(scope="module")
def corpus(documents):
    leaves = [leaf for leaf, count in CORPUS_DISTRIBUTION.items() for _ in range(count)]
    return documents(
        [(n, make_random_text(n, 10), *leaf) for n, leaf in enumerate(leaves)]
    )


def make_mix(docs_df, **settings):
    return CorpusMix(docs_df, F.substring("source", 1, 1), MixConfig(**settings))


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        # w2 is capped at 100 of its 225 tokens; only its sibling absorbs the shortfall.
        ({"tokens": 1200}, [350, 100, 450, 220, 80]),
        # German is capped at 600 of its 1,500; English gets the rest and the domain ratio stays 3:1.
        ({"tokens": 4000}, [2300, 100, 600, 920, 80]),
        # Budget is reallocated to the second domain only once the first is exhausted.
        ({"tokens": 6500}, [4000, 100, 600, 1720, 80]),
        ({"tokens": 10**12, "sources": {"w2": 0}}, [4000, 0, 600, 2000, 80]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(corpus, settings, expected):
    budgets = make_mix(corpus, domains={"w": 3}, **settings).budgets().collect()
    assert {(r.language, r.source): r.budget for r in budgets} == dict(
        zip(CORPUS_DISTRIBUTION, expected)
    )


def test_larger_budget_samples_superset_for_same_seed(corpus, no_broadcasts):
    def sample_documents(docs_df, **settings):
        return {
            (row.doc_id, row.epoch)
            for row in make_mix(docs_df, **settings).rows().collect()
        }

    small_sample = sample_documents(corpus, tokens=1000)
    assert small_sample < sample_documents(corpus.repartition(5), tokens=2000)
    assert small_sample != sample_documents(corpus, tokens=1000, seed=1)


def test_each_leaf_exceeds_budget_by_less_than_one_document(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data)
    budgets = (
        CorpusMix(docs_df, queries.domain_by_length(), queries.TRAINING_MIX_CONFIG)
        .budgets()
        .collect()
    )
    assert sum(leaf.budget for leaf in budgets) == sum(
        leaf.available for leaf in budgets
    )

    sampled_df = queries.training_mix(spark, medium_data)
    rows = sampled_df.withColumn("domain", queries.domain_by_length()).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for leaf in budgets:
        leaf_rows = [
            row for row in rows if (row.domain, row.lang, row.source) == leaf[:3]
        ]
        token_counts = [len(row.text.split()) for row in leaf_rows]
        assert leaf.budget <= sum(token_counts) < leaf.budget + max(token_counts)
        if any(row.epoch for row in leaf_rows):
            assert sum(row.epoch == 0 for row in leaf_rows) == leaf.documents


def test_full_epoch_includes_all_edge_case_rows_with_tokens(documents):
    docs_df = with_conflicting_columns(documents(make_edge_case_rows()))
    sampled_df = make_mix(docs_df).rows()
    assert sampled_df.columns == docs_df.columns
    expected = [(*row, 0) for row in make_edge_case_rows() if (row[1] or "").split()]
    assert Counter(
        (r.doc_id, r.text, r.epoch) for r in sampled_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(documents):
    assert make_mix(documents([]), tokens=100).rows().collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(languages={"en": -1})
