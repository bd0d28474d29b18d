"""Test block-based operators on skewed data dominated by one heavily duplicated row."""

from collections import Counter

import pytest

from tests.llm.corpora import make_skewed_rows
from tickerloom.llm.jaccard import JaccardJoin
from tickerloom.llm.lm_scoring import LanguageModel
from tickerloom.llm.substring_dedup import remove_repeated_words
from tickerloom.llm.suffix_dedup import remove_repeated_bytes
from tickerloom.llm.tables import checkpoint_to_storage

TEXTS = dict(make_skewed_rows())


@pytest.fixture(scope="module")
def flooded(documents):
    return checkpoint_to_storage(documents(make_skewed_rows()))


def count_rows(df, *columns):
    return Counter(map(tuple, df.selectExpr("doc_id", *columns).collect()))


def test_assigns_component_to_every_duplicate(flooded):
    actual = count_rows(JaccardJoin(flooded).components(), "component_id")
    assert actual == {(4, 3): 600, (3, 3): 1, (5, 5): 1, (6, 6): 1}


def test_removes_repeated_words_from_every_duplicate(flooded):
    actual = count_rows(remove_repeated_words(flooded), "text")
    assert actual == {(4, ""): 600, (3, "more"): 1, (5, TEXTS[5]): 1, (6, ""): 1}


def test_removes_repeated_bytes_from_every_duplicate(flooded):
    actual = count_rows(
        remove_repeated_bytes(flooded.where("doc_id != 3")), "string(kept)"
    )
    assert actual == {(4, ""): 600, (5, TEXTS[5]): 1, (6, ""): 1}


def test_duplicates_do_not_affect_scores(flooded, documents):
    distinct_df = documents(TEXTS.items())
    model = LanguageModel.train(distinct_df, states=2, iterations=1)
    baseline = count_rows(model.score(distinct_df), "round(score, 6)")
    actual = count_rows(model.score(flooded), "round(score, 6)")
    assert actual == {row: 600 if row[0] == 4 else 1 for row in baseline}
