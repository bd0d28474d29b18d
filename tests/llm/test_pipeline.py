"""Test the corpus pipeline end to end on sample documents, with cases injected for each stage."""

import shutil

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tickerloom.llm.tables import checkpoint_to_storage


def test_each_stage_affects_only_targeted_rows(spark, documents, small_data):
    sample_rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    vocabulary = " ".join(
        row["text"] for row in sample_rows if row["lang"] == "en"
    ).split()
    vocabulary = [word for word in vocabulary if word.isalpha()]
    clean_texts = [" ".join(vocabulary[n::150]) for n in range(30)]
    benchmark_text = read_table_rows(small_data, "benchmark")[0][1]
    # The credential is synthetic.
    texts = [
        *clean_texts[:28],
        f"{clean_texts[28]} {benchmark_text}",
        f'{clean_texts[29]} pwd = "fake-pw-1"',
    ]
    texts += [
        None,
        "",
        "123 456",
        clean_texts[0],
        f"{clean_texts[1]} the",
        " ".join(vocabulary[::-1]),
    ]
    rows = [
        (n, text, "en" if n % 5 else None, f"s{n % 3}") for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(documents([*rows, rows[2]]))

    dropped_ids_by_stage = {
        "language_id": [30, 31, 32],
        "near_duplicates": [2, 33, 34],
        "decontamination": [28],
    }
    expected_ids = sorted([*range(len(rows)), 2])
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, small_data))
        for doc_id in dropped_ids_by_stage.get(name, ()):
            expected_ids.remove(doc_id)
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids, name
        assert docs_df.dtypes == expected_dtypes

    expected_texts = dict(enumerate(texts)) | {
        29: f'{clean_texts[29]} pwd = "[SECRET]"'
    }
    for row in docs_df.collect():
        assert (row.text, row.lang, row.n_chars) == (
            expected_texts[row.doc_id],
            "en",
            len(row.text),
        )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, small_data).collect()
    assert {row.doc_id for row in mixed_rows} <= set(expected_ids)
    assert {row.epoch for row in mixed_rows} == {0, 1}


def test_pipeline_handles_empty_corpus(spark, documents, small_data, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{small_data}/benchmark.parquet", tmp_path)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*documents([]).columns, "epoch"]
    assert mixed_df.collect() == []
