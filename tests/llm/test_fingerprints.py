"""Test I-Match fingerprints: the lexicon's IDF range and which texts share signatures."""

import math
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tickerloom.llm.fingerprints import MIN_TERMS, Lexicon, fingerprint_similarity


def extract_terms(text):
    return frozenset(re.findall(r"(?:[^\W_]|́)+", (text or "").lower()))


def test_fingerprints_match_iff_lexicon_terms_match(documents):
    texts = [f"the {make_random_text(n, 40, 300)} of" for n in range(60)]
    texts += [
        " ".join(reversed(texts[0].split())),
        texts[1].upper(),
        f"{texts[2]} typo, the!",
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    docs = with_conflicting_columns(documents(rows))
    doc_frequency = Counter(term for _, text in rows for term in extract_terms(text))
    lexicon_terms = {
        term for term, n in doc_frequency.items() if 1 <= math.log(len(rows) / n) <= 4
    }

    lexicon = Lexicon(docs, min_idf=1, max_idf=4)
    assert lexicon.terms.count() == len(lexicon_terms)
    fingerprints = lexicon.fingerprints(docs, ["doc_id", "text"]).collect()
    assert Counter(row[:2] for row in fingerprints) == Counter(rows)

    def get_signature_terms(text):
        matched_terms = extract_terms(text) & lexicon_terms
        return matched_terms if len(matched_terms) >= MIN_TERMS else extract_terms(text)

    for left, right in combinations(fingerprints, 2):
        same_terms = get_signature_terms(left.text) == get_signature_terms(right.text)
        assert (left.fingerprint == right.fingerprint) == same_terms
    fingerprint_by_id = {row.doc_id: row.fingerprint for row in fingerprints}
    assert [fingerprint_by_id[n] for n in (0, 1, 2)] == [
        fingerprint_by_id[n] for n in (60, 61, 62)
    ]


def test_similarity_decreases_with_more_edits(spark, documents, no_broadcasts):
    text = make_random_text(0, 400)
    rows = list(
        enumerate(
            [
                text,
                text,
                apply_random_edits(text, 1, 8),
                apply_random_edits(text, 2, 150),
                make_random_text(1, 400),
            ]
        )
    )
    docs = documents(rows)
    fingerprints = dict(Lexicon(docs, min_idf=0).fingerprints(docs).collect())
    scores = (
        fingerprint_similarity(F.lit(fingerprints[0]), F.lit(fingerprints[n]))
        for n in range(1, 5)
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        spark.range(1).select(*scores).first()
    )
    assert 1 == identical > lightly_edited > heavily_edited > unrelated
    assert unrelated < 0.05


def test_empty_input_yields_no_fingerprints(documents):
    assert Lexicon(documents([])).fingerprints(documents([])).collect() == []
