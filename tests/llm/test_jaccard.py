"""Test the Jaccard join and its connected components against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import jaccard, queries
from tickerloom.llm.components import connected_components
from tickerloom.llm.jaccard import JaccardJoin


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(b" ".join(words[i : i + width]) for i in starts)


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_components(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_id_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_id_by_label[label] = min(min_id_by_label.get(label, doc_id), doc_id)
    return Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_rows():
    """Build near duplicates around the threshold, a chain of edits, and low-vocabulary texts."""
    texts = [
        apply_random_edits(make_random_text(n % 3, 70), n, n % 7) for n in range(90)
    ]
    chain_text = make_random_text(50, 120)
    texts += [
        chain_text := apply_random_edits(chain_text, 100 + n, 2) for n in range(25)
    ]
    texts += [make_random_text(200 + n, 3 + n % 30, vocabulary=2) for n in range(60)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_on_sample_data(spark, small_data):
    result = queries.near_duplicate_components(spark, small_data).collect()
    assert Counter(map(tuple, result)) == brute_force_components(
        read_table_rows(small_data), 4, 85
    )


def test_components_match_brute_force_on_near_duplicates_and_edge_cases(
    documents, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 4)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    join = JaccardJoin(with_conflicting_columns(documents(rows)), 4, 80)
    assert Counter(map(tuple, join.components().collect())) == brute_force_components(
        rows, 4, 80
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_pairs_and_classes_cover_all_matches(documents, no_broadcasts, width, percent):
    rows = make_near_duplicate_rows()
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(make_shingles(text, width), doc_id)
    expected = [
        (class_ids[a], class_ids[b], len(a & b), len(a | b))
        for a, b in combinations(class_ids, 2)
        if meets_jaccard_threshold(a, b, percent)
    ]
    join = JaccardJoin(documents(rows), width, percent)
    assert sorted(row[:4] for row in join.pairs().collect()) == sorted(expected)
    assert {row.doc_id: row.class_id for row in join.classes().collect()} == {
        doc_id: class_ids[make_shingles(text, width)] for doc_id, text in rows
    }


def test_near_duplicate_cluster_needs_at_most_two_comparisons_per_document(
    documents, monkeypatch
):
    pair_counts = []
    original_links = JaccardJoin._links

    def spy_on_links(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_links", spy_on_links)
    rows = [(n, f"{make_random_text(1, 100)} tail{n}") for n in range(400)]
    words = make_random_text(1, 100).split()
    rows += [
        (400 + n, " ".join(words[:n] + words[n + 25 :])) for n in range(0, 100, 25)
    ]
    components = JaccardJoin(documents(rows)).components().collect()
    assert {row.component_id for row in components} == {0, 400, 425, 450, 475}
    assert sum(pair_counts) <= 2 * len(rows)


def test_survivors_preserves_columns_and_removes_duplicates(documents):
    text = make_random_text(1, 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (7, "other words"),
        (7, "other words"),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(rows))
    deduplicated_df = JaccardJoin(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7, 8]


def test_empty_input_yields_no_components(documents):
    assert JaccardJoin(documents([])).components().collect() == []


def test_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (50, 51), (60, 60)], "left int, right int"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | {51: 50}
