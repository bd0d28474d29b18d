"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA
from tickerloom.llm import arrays, tables
from tickerloom.runtime.literals import create_literal_df


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents DataFrame from tuples of doc_id, text and optionally lang and source."""

    def make_documents_df(rows):
        records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
        for record in records:
            record["n_chars"] = None if record["text"] is None else len(record["text"])
        return create_literal_df(spark, records, DOCUMENTS_SCHEMA)

    return make_documents_df


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and lower the hot-key threshold to a few rows."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(tables, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(tables, "ROWS_PER_SALT", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Reduce the slice size so that small batches are split the way large ones are."""
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4096)
