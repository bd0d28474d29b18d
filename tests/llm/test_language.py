"""Test language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tickerloom.llm import queries
from tickerloom.llm.language import (
    TextModel,
    filter_by_language,
    identify_page_languages,
)

GERMAN = "der alte hund schläft und die katze jagt durch den garten"
FRENCH = "le vieux chien dort et la chatte chasse dans le jardin"
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        (0, f"{GERMAN} {AMBIGUOUS_TEXT}", "de"),
        (1, f"{FRENCH} {AMBIGUOUS_TEXT}", "FR-ca"),
        (2, None, "de"),
    ]
    return TextModel.train(documents([*rows, (3, "unlabelled", None)]))


def collect_page_languages(spark, model, pages):
    rows = [(n, *page) for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return sorted(
        identify_page_languages(with_conflicting_columns(pages_df), model).collect()
    )


def test_identifies_language_of_unlabeled_holdout_documents(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data).withColumn(
        "truth", F.col("lang")
    )
    holdout_df = docs.where("doc_id % 3 = 0").withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = filter_by_language(
        holdout_df, TextModel.train(docs.where("doc_id % 3 > 0"))
    )
    assert filtered_df.where("lang = truth").count() >= 0.99 * holdout_df.count()


def test_page_language_matches_url_on_sample_data(spark, small_data):
    pages_df = queries.read_corpus_table(spark, small_data, "pages")
    predictions = (
        queries.languages_of_pages(spark, small_data)
        .join(pages_df, "page_id")
        .collect()
    )
    assert len(predictions) == pages_df.count()
    assert sum(f"/{row.language}/" in row.url for row in predictions) >= 0.98 * len(
        predictions
    )


def test_page_metadata_resolves_ambiguous_text(spark, model, no_broadcasts):
    cases = {
        ("https://a.one.example/x", AMBIGUOUS_TEXT): "de",
        ("https://user@B.one.example:8080/x", AMBIGUOUS_TEXT): "fr",
        ("https://new.two.example/x", AMBIGUOUS_TEXT): "fr",
        ("https://new.three.example/x", AMBIGUOUS_TEXT): "de",
        ("https://example.de/", AMBIGUOUS_TEXT): "de",
        ("example.fr./x", AMBIGUOUS_TEXT): "fr",
        ("https://p.test/", f"<HTML LANG='de-AT'>{AMBIGUOUS_TEXT}"): "de",
        (
            "https://q.test/",
            f'<meta http-equiv="Content-Language" content="fr">{AMBIGUOUS_TEXT}',
        ): "fr",
        (
            "https://a.one.example/y",
            f"<html lang=de><script>{GERMAN * 9}</script>{FRENCH}",
        ): "fr",
        ("https://r.test/", "<html lang=fr>"): "fr",
        (
            "https://a.one.example/z",
            "старая собака спит а кошка бегает по саду " * 9,
        ): "und",
        (None, None): "und",
        ("", "<p>1234 ...</p>"): "und",
    }
    german_html = f"<html lang=de>{GERMAN}"
    french_html = f"<html lang=fr>{FRENCH}"
    html_by_host = {
        "a.one": german_html,
        "b.one": french_html,
        "www.two": french_html,
        "www.three": german_html,
    }
    crawled_pages = [
        (f"https://{host}.example/{n}", html_by_host[host])
        for host in html_by_host
        for n in range(30)
    ]
    predictions = collect_page_languages(spark, model, [*cases, *crawled_pages])
    assert dict(zip(cases, (row.language for row in predictions))) == cases
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_filter_keeps_known_languages_and_sets_their_label(documents, model):
    rows = [
        (0, GERMAN, "fr", "s"),
        (0, GERMAN, "fr", "s"),
        (None, FRENCH, None, None),
        (2, f"{FRENCH} " * 20_000, "fr", "s"),
        (3, None, "de", "s"),
        (4, "", "de", "s"),
        (5, "12 34 !!", "de", "s"),
        (6, "старая собака спит а кошка бегает по саду " * 9, "de", "s"),
    ]
    docs = with_conflicting_columns(documents(rows))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    labels = sorted((row.lang, str(row.doc_id)) for row in filtered_df.collect())
    assert labels == [("de", "0"), ("de", "0"), ("fr", "2"), ("fr", "None")]
    assert filter_by_language(docs, model, ["de"]).count() == 2


def test_model_trained_on_empty_input_filters_out_all_rows(documents):
    empty_model = TextModel.train(documents([]))
    assert filter_by_language(documents([]), empty_model).collect() == []
    assert filter_by_language(documents([(0, GERMAN)]), empty_model).collect() == []
