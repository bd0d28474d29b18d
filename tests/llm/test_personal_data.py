"""Test redaction of PII and quasi-identifiers. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.personal_data import RedactionPolicy, sanitise


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_pii_spans_match_reference_regexes(documents):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "007",
        "256",
        ".",
        ".",
        "1.2.",
        " ",
        "-",
        "+",
        "(",
        "@",
        "a",
        "b.c",
        "_",
    ]
    fragments += ["🙂", "4111 1111", "11111111"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "+4111111111119 1.2.3.4@5.6.7.8", "0000255.1.1.1.2.2.2.2"]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    result = sanitise(with_conflicting_columns(documents(rows))).collect()
    actual = [
        (
            row.doc_id,
            tuple(
                (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_RULES
            ),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_generalises_or_removes_quasi_identifiers(documents, no_broadcasts):
    padding = make_random_text(1, 60, vocabulary=5)
    rows = [
        (0, f"🙂 The Quixotic harpist is ann@example.org today. {padding} zither"),
        (1, f"Write to the quixotic harpist at ANN@example.org once. {padding} zither"),
        (2, "Ask the lonely Bo Example about 10.0.0.1"),
        (3, None),
        *(
            (n, f"Write to the harp shop, which is open today at noon. {padding}")
            for n in range(4, 60)
        ),
    ]
    redacted_df = sanitise(documents(rows), RedactionPolicy(names=["bo example"]))
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert texts == dict(rows) | {
        0: f"🙂 The  harp* is [EMAIL] today. {padding} ",
        1: f"Write to the  harp* at [EMAIL] once. {padding} ",
        2: "Ask the lonely [NAME] about [IP]",
        3: "",
    }


def test_redacts_quasi_identifiers_throughout_documents_with_pii(documents):
    padding = make_random_text(1, 2000, vocabulary=5)
    rows = [
        (
            0,
            f"Quixotic {padding} quixotic ann@example.org {padding} QUIXOTIC quixotic@example.com",
        ),
        (1, f"quixotic ann@example.org {padding} Ann"),
        *[(2, f"harpist {padding} oboe+1 555 010 0199 {padding} harpist")] * 2,
        *((n, f"harp {make_random_text(1, 60, vocabulary=5)}") for n in range(3, 60)),
    ]
    texts = {row.doc_id: row.text for row in sanitise(documents(rows)).collect()}
    assert texts == dict(rows) | {
        0: f" {padding}  [EMAIL] {padding}  [EMAIL]",
        1: f" [EMAIL] {padding} Ann",
        2: f"harp* {padding} [PHONE] {padding} harp*",
    }


def test_removes_all_names_from_duplicated_address_book(documents):
    address_book = ",".join(f"name{n} u{n}@example.org" for n in range(5000))
    texts = [
        row.text
        for row in sanitise(
            documents([(0, address_book), (1, address_book), (2, "x")])
        ).collect()
    ]
    assert Counter(texts) == {",".join([" [EMAIL]"] * 5000): 2, "x": 1}


def test_handles_very_long_tokens_and_email_lists(documents):
    emails = " ".join(f"u{n}@example.org" for n in range(5000))
    rows = [
        (0, "7" * 200_000),
        (1, "a" * 200_000 + " @"),
        (2, "a@b" + ".c" * 50_000),
        (3, emails),
    ]
    texts = {row.doc_id: row.text for row in sanitise(documents(rows)).collect()}
    assert texts == dict(rows) | {2: "[EMAIL]", 3: " ".join(["[EMAIL]"] * 5000)}


def test_pii_report_matches_reference_on_sample_data(spark, small_data):
    texts = dict(read_table_rows(small_data))
    report = queries.personal_data_spans(spark, small_data).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_empty_input_returns_no_rows(documents):
    assert sanitise(documents([])).collect() == []
