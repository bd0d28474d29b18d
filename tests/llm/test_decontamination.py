"""Test the containment search against a brute-force check of every document-item pair."""

import re
import string
from collections import Counter

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import decontamination, queries
from tickerloom.llm.decontamination import drop_contaminated, find_contamination


def tokenize(text):
    return (
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        .encode()
        .lower()
        .split()
    )


def make_shingles(tokens, width):
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def brute_force_contamination(rows, items):
    widths = {
        item: min(5, len(tokenize(item[1]))) for item in items if tokenize(item[1])
    }
    item_shingles = {
        item: make_shingles(tokenize(item[1]), width) for item, width in widths.items()
    }
    for doc_id, text in rows:
        doc_shingles = {
            width: make_shingles(tokenize(text), width)
            for width in set(widths.values())
        }
        for item, width in widths.items():
            overlap = len(item_shingles[item] & doc_shingles[width])
            if 100 * overlap >= 80 * len(item_shingles[item]):
                yield doc_id, item[0], len(item_shingles[item]), overlap


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_finds_injected_items_without_false_positives(
    spark, documents, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    items = [(f"q{n}", make_random_text(1000 + n, 2 + n * n // 8)) for n in range(40)]
    texts = []
    for n, (_, item) in enumerate(items):
        midpoint = len(item) // 2
        texts += [
            f"{make_random_text(n, 30 * n)} ({item.upper()}) {make_random_text(-n, 500)}",
            item,
        ]
        texts += [f"{item[midpoint:]} {make_random_text(n, 900)} {item[:midpoint]}"]
        texts += [apply_random_edits(f"{item} x y", n, 1 + n // 9)]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    items += [
        items[9],
        (None, make_random_text(908, 30)),
        ("null", None),
        ("blank", " ? "),
    ]

    docs = documents(rows)
    benchmark_df = make_benchmark(spark, items)
    matches_df = find_contamination(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark_df)
    )
    expected = Counter(brute_force_contamination(rows, items))
    assert Counter(row[:4] for row in matches_df.collect()) == expected
    assert 80 < len(expected) < 160


def test_leaks_match_brute_force_on_sample_data(spark, medium_data):
    expected = sorted(
        brute_force_contamination(
            read_table_rows(medium_data), read_table_rows(medium_data, "benchmark")
        )
    )
    actual = queries.benchmark_leaks(spark, medium_data).collect()
    assert sorted(row[:4] for row in actual) == expected != []


def test_drops_only_contaminated_row_for_duplicate_id(spark, documents):
    docs = with_conflicting_columns(documents(make_edge_case_rows()))
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [("q", make_random_text(906, 20))])
    )
    assert clean_df.columns == docs.columns
    expected = [
        row for row in make_edge_case_rows() if row != (906, make_random_text(906, 60))
    ]
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_empty_documents_or_benchmark_yield_no_leaks(spark, documents):
    assert (
        find_contamination(
            documents([]), make_benchmark(spark, [("q", "a b")])
        ).collect()
        == []
    )
    assert (
        find_contamination(documents([(1, "a b")]), make_benchmark(spark, [])).collect()
        == []
    )
