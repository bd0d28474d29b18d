"""Test secret detection and masking. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.assignments import find_sensitive_literals
from tickerloom.llm.secret_scan import mask_secrets, scan_secrets

REFERENCE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('a = "fake1"\nb = a\ndb_password = b + "fake2"', {"fake1", "fake2"}),
        ('a = "old"\na = "fake1"\nclientSecret := a', {"fake1"}),
        ('def f():\n    passphrase: str = LATER\nLATER = r"fake1"', {"fake1"}),
        ("export BASE=fake1\nAUTH_TOKEN=${BASE}\nHOME=/home/someone", {"fake1"}),
        ('{"user": "ann", "private-key": "fake \\" 1"}', {'fake \\" 1'}),
        ("db:\n  pass: fake1\n  host: somewhere", {"fake1"}),
        ("$c['api_key'] => 'fake1' . 'fake2';", {"fake1", "fake2"}),
        ("<db><Password>fake1</Password><name>x</name></db>", {"fake1"}),
        ('#define SIGNING_KEY "fake1"', {"fake1"}),
        ('dial("Server=s;Pwd=fake1;") --access-token=ZmFrZQ==', {"fake1", "ZmFrZQ=="}),
        ('k = "fake1"\nh = {"Authorization": f"Bearer {k}"}', {"fake1", "Bearer {k}"}),
        ("secret = other\nother = secret", set()),
        (
            'password = read("x")\npassword == "y"\npassword_label = "z"\ntokenizer = "bpe"',
            set(),
        ),
    ],
)
def test_finds_literals_propagated_to_sensitive_identifiers(source, expected):
    assert {
        source[literal.start : literal.end]
        for literal in find_sensitive_literals(source)
    } == expected


def test_resolves_long_assignment_chain():
    assignments = "".join(f"v{n + 1} = v{n}\n" for n in range(20_000))
    (literal,) = find_sensitive_literals(
        f'v0 = "fake1"\n{assignments}secret = v20000\n' + "a=" * 50_000
    )
    assert (literal.name, literal.target) == ("v0", "secret")


def test_secret_spans_match_reference_regexes(documents):
    rng = random.Random(0)
    fragments = ["Token", "api_KEY", "ſecret", "=", ":", " ", '"', "ab12"]
    fragments += ["0" * 11, "AKIA", "X" * 9, "🙂"]
    rows = [
        (n, "".join(rng.choices(fragments, k=50))) for n in range(400)
    ] + make_edge_case_rows()
    result = scan_secrets(with_conflicting_columns(documents(rows))).collect()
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


def test_masking_preserves_prose_and_placeholders(documents):
    expected_by_input = {
        '🙂 x = "fake-pw-1"\npassword = x': '🙂 x = "[SECRET]"\npassword = x',
        f'token = "{"0f" * 20}" end': '[SECRET]" end',
    }
    unchanged_texts = [
        "The secret: be kind.",
        'pwd = "<your password>"',
        'key = "name"',
        "",
        None,
    ]
    expected_by_input |= dict(zip(unchanged_texts, unchanged_texts))
    docs_df = with_conflicting_columns(documents(enumerate(expected_by_input)))
    masked_df = mask_secrets(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in sorted(masked_df.collect())] == list(
        expected_by_input.values()
    )


def test_masks_standalone_arrow_assignment(documents):
    # The password is synthetic.
    (row,) = mask_secrets(documents([(0, 'db_password <- "fake-pw-1"')])).collect()
    assert row.text == 'db_password <- "[SECRET]"'


def test_secret_report_matches_reference_on_sample_data(spark, medium_data):
    texts = dict(read_table_rows(medium_data))
    report = queries.secret_spans(spark, medium_data).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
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
    assert scan_secrets(documents([])).collect() == []
