"""Queries that run each corpus operator on a table in a data directory and summarise the result."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.jaccard import JaccardJoin
from tickerloom.llm.language import TextModel, identify_page_languages
from tickerloom.llm.lm_scoring import LanguageModel
from tickerloom.llm.mixing import CorpusMix, MixConfig
from tickerloom.llm.personal_data import ENTITY_PATTERNS, sanitise
from tickerloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tickerloom.llm.substring_dedup import remove_repeated_words
from tickerloom.llm.suffix_dedup import remove_repeated_bytes
from tickerloom.storage.dataset import table_path

# Match the corpus token count, upsample low-resource languages and weight all sources equally.
TRAINING_MIX_CONFIG = MixConfig(
    domains={"snippet": 1, "article": 12, "long_form": 7},
    languages={"en": 3},
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def domain_by_length() -> Column:
    """Classify text as snippet, article or long-form by size, for corpora with no domain column."""
    num_bytes = F.octet_length("text")
    return (
        F.when(num_bytes < 500, "snippet")
        .when(num_bytes < 8000, "article")
        .otherwise("long_form")
    )


def _removed_length() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "removed", zero, lambda total, span: total + span["end"] - span["start"]
    )


def _span_report(doc_spans: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Count and hash the spans of the base kinds, and format all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII and quasi-identifier spans in each document."""
    return _span_report(sanitise(read_corpus_table(spark, data_dir)), ENTITY_PATTERNS)


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents."""
    model = TextModel.train(read_corpus_table(spark, data_dir))
    return identify_page_languages(read_corpus_table(spark, data_dir, "pages"), model)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), shingle_words=4, percent=85
    ).components()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document."""
    return _span_report(
        scan_secrets(read_corpus_table(spark, data_dir)), SECRET_PATTERNS
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicate sequences of at least 35 words."""
    return remove_repeated_words(read_corpus_table(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the training mix weights, repeating some for a second epoch."""
    return CorpusMix(
        read_corpus_table(spark, data_dir), domain_by_length(), TRAINING_MIX_CONFIG
    ).rows()


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicate substrings of at least 400 bytes."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score them all."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = LanguageModel.train(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark)
