"""Test corpus-wide counts and salted joins on code paths used only for very large inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_edge_case_rows, make_random_text
from tickerloom.llm import arrays, blocks
from tickerloom.llm.tables import to_keyed_texts, skew_aware_join, checkpoint_to_storage


@pytest.mark.parametrize("fan_in", [blocks.FAN_IN, 3])
def test_each_block_receives_global_key_counts(documents, monkeypatch, fan_in):
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    rows = [
        (n, f"common {make_random_text(n, 40, 3000)}") for n in range(200)
    ] + make_edge_case_rows()[:-1]

    def hash_words(batch):
        return arrays.split_words(batch["text"]).hashes()

    def with_counts(batch, counts):
        words = arrays.split_words(batch["text"])
        return {
            "word": words.vocabulary.take(words.codes),
            "total": counts.of(words.hashes()),
        }

    doc_blocks = blocks.Blocks.deal(to_keyed_texts(documents(rows)), block_bytes=3000)
    counts_df = doc_blocks.map(
        with_counts, "word string, total long", doc_blocks.count_keys(hash_words)
    )
    expected = Counter(
        word.decode() for _, text in rows for word in (text or "").encode().split()
    )
    assert doc_blocks.count > 9
    assert set(map(tuple, counts_df.collect())) == set(expected.items())


def test_heavily_duplicated_rows_are_spread_across_blocks_without_loss(documents):
    rows = [(n, make_random_text(n, 40)) for n in range(300)] + [
        (5, make_random_text(5, 40))
    ]
    rows += [(7, make_random_text(7, 40))] * 150 + [(None, None)] * 301
    partitioned_rows = blocks.Blocks.deal(
        to_keyed_texts(documents(rows)), block_bytes=3000
    ).rows.collect()
    assert Counter(
        (row.doc_id, row.text or None) for row in partitioned_rows
    ) == Counter(rows)
    for doc_id, max_per_block in ((7, 10), (None, 100)):
        assert (
            max(
                Counter(
                    row.block for row in partitioned_rows if row.doc_id == doc_id
                ).values()
            )
            <= max_per_block
        )


def test_hot_key_is_spread_across_partitions_without_loss(spark, no_broadcasts):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id"))
    )
    lookup_df = checkpoint_to_storage(
        spark.range(2500).selectExpr("id AS key", "-id AS value")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_aware_join(skewed_df, lookup_df, "key", ["id"], "left")
        result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(row.id for row in result) == list(range(3000))
    assert all(row.value == (-row.key if row.key < 2500 else None) for row in result)
    assert max(Counter(row.task for row in result).values()) < 1200
