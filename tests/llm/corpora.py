"""Synthetic texts for testing the corpus operators."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "block",
        "salt",
        "digest",
        "size",
        "label",
        "removed",
        "spans",
        "start",
    ),
    *(
        "term",
        "fingerprint",
        "language",
        "host",
        "domain",
        "epoch",
        "n_tokens",
        "score",
        "a.b",
    ),
)


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert up to ``num_edits`` words."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{seed}x{edit_index}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blanks, duplicate rows and ids, unusual characters and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "ONE"),
        (905, make_random_text(905, 60)),
        (905, make_random_text(905, 60)),
        (906, make_random_text(906, 60)),
        (906, make_random_text(907, 60)),
        (None, make_random_text(908, 60)),
        (None, None),
        (-5, "Ünï cödé 🙂 \x00 é́ " * 12),
        (-6, "a\x1cb\x85c\xa0d\u2003e f"),
        (909, make_random_text(909, 40_000, vocabulary=10**6)),
    ]


def make_skewed_rows() -> list[tuple]:
    """Build enough copies of one row to fill several blocks, plus a near duplicate and other rows."""
    text = make_random_text(0, 60).replace(" ", " " * 200)
    return [(4, text)] * 600 + [
        (3, f"{text} more"),
        (5, make_random_text(5, 60)),
        (6, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))
