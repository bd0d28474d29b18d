"""Build a training mix from raw documents in five stages, materializing each stage's output.

Every stage handles nulls in any column, duplicate rows, extra columns and empty input. All but
the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.jaccard import JaccardJoin
from tickerloom.llm.language import TextModel, filter_by_language
from tickerloom.llm.mixing import CorpusMix
from tickerloom.llm.queries import (
    TRAINING_MIX_CONFIG,
    domain_by_length,
    read_corpus_table,
)
from tickerloom.llm.secret_scan import mask_secrets
from tickerloom.runtime.scratch import make_scratch_folder, scratch_scope
from tickerloom.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a language found among the labels, and fill in or correct ``lang``.

    Drops texts that are null, empty or have no letters. If no row is labeled, all rows are kept.
    """
    model = TextModel.train(docs)
    return filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Duplicate rows are reduced to one. Texts with no words match nothing and are kept.
    """
    return JaccardJoin(docs, shingle_words=5, percent=80).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's five-word shingles; keep null texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows by the training mix weights, once per ``epoch``, excluding texts with no words."""
    return CorpusMix(docs, domain_by_length(), TRAINING_MIX_CONFIG).rows()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging Parquet output in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = f"{make_scratch_folder(spark, name)}/documents"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and write the mix as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
