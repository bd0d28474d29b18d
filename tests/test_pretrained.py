"""Tests for scoring with the supplied three-input ONNX model and migrating a store to it."""

import json
import os
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.awkward_data import make_edge_case_tables
from tests.builders import (
    LEXICON,
    make_asset,
    make_bars,
    write_data_dir,
    day,
    make_headline,
    random_walk,
    collect_sorted_tuples,
)
from tests.failures import stopping_before_commit
from tickerloom.jobs.features import get_current_scorer_name
from tickerloom.jobs.news import score_new_titles
from tickerloom.models import pretrained
from tickerloom.models.pretrained import PretrainedScorer, make_onnx_loader
from tickerloom.plans import features, sentiment, serving
from tickerloom.storage.store import Store


@pytest.fixture
def model_dir(small_data, tmp_path) -> Path:
    model_path = tmp_path / "model"
    model_path.mkdir()
    for row in pq.read_table(f"{small_data}/sentiment_model.parquet").to_pylist():
        (model_path / row["file_name"]).write_bytes(row["content"])
    return model_path


@pytest.fixture
def signed_score(model_dir):
    """Return a reference scorer for a single title, without batching, padding or windowing."""
    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    onnx_session = onnxruntime.InferenceSession(str(model_dir / "model.onnx"))
    id2label = json.loads((model_dir / "config.json").read_text())["id2label"]

    def score(title: str) -> float:
        if "[withdrawn]" in title[:512].lower():
            return 0.0
        ids = np.array([tokenizer.encode(title[:512]).ids])
        inputs = {
            "input_ids": ids,
            "attention_mask": ids * 0 + 1,
            "token_type_ids": ids * 0,
        }
        exp_logits = np.exp(onnx_session.run(None, inputs)[0][0].astype(float))
        sign = {"positive": 1, "negative": -1, "neutral": 0}[
            id2label[str(exp_logits.argmax())]
        ]
        return sign * exp_logits.max() / exp_logits.sum()

    return score


def update_model_config(model_dir: Path, **overrides: object) -> str:
    config_path = model_dir / "config.json"
    config_path.write_text(json.dumps(json.loads(config_path.read_text()) | overrides))
    return str(model_dir)


def test_padded_batch_scores_match_single_title_scores(
    spark, small_data, model_dir, signed_score
):
    edge_case_dir = write_data_dir(model_dir.parent / "data", **make_edge_case_tables())
    for data_dir, model_path in ((small_data, None), (edge_case_dir, str(model_dir))):
        news_rows = pq.read_table(f"{data_dir}/news.parquet").to_pylist()
        scored_df = sentiment.score_headlines_pretrained(spark, data_dir, model_path)
        expected = {row["id"]: signed_score(row["title"]) for row in news_rows}
        assert dict(
            collect_sorted_tuples(scored_df, "id", "sentiment")
        ) == pytest.approx(expected, abs=1e-5)


def test_tokens_beyond_max_sequence_length_affect_score(spark, model_dir):
    tokenizer_config = json.loads((model_dir / "tokenizer.json").read_text())
    # Mimic a byte-level tokenizer by expanding one character into several tokens.
    replace_normalizer = {
        "type": "Replace",
        "pattern": {"String": "~"},
        "content": ",,,",
    }
    normalizers = [replace_normalizer, tokenizer_config["normalizer"]]
    tokenizer_config["normalizer"] = {"type": "Sequence", "normalizers": normalizers}
    (model_dir / "tokenizer.json").write_text(json.dumps(tokenizer_config))

    classify = make_onnx_loader(
        spark, update_model_config(model_dir, max_position_embeddings=512)
    )()
    long_positive, long_negative, short_negative = classify(
        ["~" * 506 + " soars", "~" * 506 + " fraud", "fraud"]
    )
    assert long_positive != long_negative
    assert short_negative == pytest.approx(classify(["fraud"])[0])


def test_unknown_class_labels_raise_unless_mapped(spark, model_dir):
    model_path = update_model_config(
        model_dir, id2label={str(n): f"LABEL_{n}" for n in range(3)}
    )
    with pytest.raises(ValueError, match="LABEL_0"):
        make_onnx_loader(spark, model_path)
    label_mapping = {"LABEL_0": "positive", "LABEL_1": "negative", "LABEL_2": "neutral"}
    assert (
        make_onnx_loader(spark, model_path, label_mapping)()(["fraud"])[0][0]
        == "negative"
    )


def test_job_fails_when_inference_fails_for_every_title(spark, small_data, model_dir):
    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    tokenizer.enable_padding(pad_id=10**6, length=600)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    with pytest.raises(PythonException, match="out of data bounds"):
        sentiment.score_headlines_pretrained(
            spark, small_data, str(model_dir)
        ).collect()


def test_scorer_comparison_reports_per_class_metrics(spark, model_dir, tmp_path):
    examples = [
        ("soars", "positive"),
        ("soars", "neutral"),
        ("fraud", "negative"),
        ("x", "unsure"),
    ]
    examples += [("fraud [withdrawn]", "negative"), ("fraud", None)]
    labels = [{"title": title, "label": label} for title, label in examples]
    data_dir = write_data_dir(
        tmp_path / "data", headline_labels=labels, sentiment_lexicon=LEXICON
    )
    assert collect_sorted_tuples(
        sentiment.compare_sentiment_scorers(spark, data_dir, str(model_dir)), "*"
    ) == [
        ("pretrained", "negative", 2, 1, 1, 1.0, 0.5, 2 / 3, 0.5),
        ("pretrained", "neutral", 1, 1, 0, 0.0, 0.0, 0.0, 0.5),
        ("pretrained", "positive", 1, 2, 1, 0.5, 1.0, 2 / 3, 0.5),
        ("word_list", "negative", 2, 2, 2, 1.0, 1.0, 1.0, 0.75),
        ("word_list", "neutral", 1, 0, 0, 0.0, 0.0, 0.0, 0.75),
        ("word_list", "positive", 1, 2, 1, 0.5, 1.0, 2 / 3, 0.75),
    ]


def test_model_switch_persists_in_store(spark, model_dir, signed_score, tmp_path):
    titles = ["profit soars", "fraud [withdrawn]"]
    data_dir = write_data_dir(
        tmp_path / "data",
        assets=[make_asset("A")],
        prices=make_bars("A", random_walk(22, 1)),
        news=[
            *(make_headline("A", 21, title) for title in titles),
            make_headline("A", 3, "loss"),
        ],
        sentiment_lexicon=LEXICON,
    )
    store = Store(spark, str(tmp_path / "store"))
    features.feature_table(spark, data_dir, store.location)
    initial_rows = collect_sorted_tuples(store.features.read(), "*")
    with stopping_before_commit("features"):
        features.switch_sentiment_model(spark, data_dir, store.location, str(model_dir))
    assert collect_sorted_tuples(store.features.read(), "*") == initial_rows
    assert get_current_scorer_name(store).startswith("word_list")

    expected_score = pytest.approx(signed_score(titles[0]) / 2, abs=1e-6)
    switched_df = features.switch_sentiment_model(
        spark, data_dir, store.location, str(model_dir)
    )
    assert collect_sorted_tuples(switched_df, *switched_df.columns[1:6]) == [
        (day(20), 0, 0, 0.0, 0.0),
        (day(21), 2, 1, 0.125, expected_score),
    ]
    version = store.features.version()
    features.switch_sentiment_model(spark, data_dir, store.location, str(model_dir))
    assert store.features.version() == version

    daily_df = sentiment.daily_sentiment(spark, data_dir, store.location)
    assert collect_sorted_tuples(daily_df, "date", "sentiment_score")[-1] == (
        day(21),
        expected_score,
    )
    assert features.stale_features(spark, data_dir, store.location).isEmpty()
    refreshed_df = features.refresh_features(spark, data_dir, store.location)
    assert collect_sorted_tuples(refreshed_df, "sentiment_score")[-1] == (
        expected_score,
    )
    dashboards = (
        serving.ticker_dashboard(spark, data_dir, *store_args)
        for store_args in ((), (store.location,))
    )
    assert len({dashboard_df.first() for dashboard_df in dashboards}) == 2


def test_tokenizer_parallelism_is_disabled_by_default(spark, model_dir, monkeypatch):
    load_model = make_onnx_loader(spark, str(model_dir))
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    parallel_results = load_model()(["profit soars", "fraud"])
    assert os.environ["TOKENIZERS_PARALLELISM"] == "true"
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    assert load_model()(["profit soars", "fraud"]) == parallel_results
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_score_new_titles_classifies_each_distinct_title_once(spark, store, table):
    classified_count = spark.sparkContext.accumulator(0)

    def classify(texts: list[str]) -> list[tuple[str, float]]:
        classified_count.add(len(texts))
        return [("positive", 0.5)] * len(texts)

    news_df = table(
        "news", [make_headline("A", n, f"title {n % 5}") for n in range(10)]
    )
    stored_df = score_new_titles(
        store, news_df, PretrainedScorer(lambda: classify), "model"
    )
    assert (stored_df.count(), classified_count.value) == (5, 5)


@pytest.fixture
def tokenizer(model_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    tokenizer.enable_padding()
    return tokenizer


def test_encoder_caches_word_tokens_across_titles(tokenizer):
    tokenizer_spy = Mock(wraps=tokenizer, padding=tokenizer.padding, truncation=None)
    encode = pretrained._build_encoder(tokenizer_spy)
    tokenizer_spy.reset_mock()
    encode(["profit soars", "soars"])
    encode(["fraud soars profit"])
    assert [call.args for call in tokenizer_spy.method_calls] == [
        ("profit",),
        ("soars",),
        ("fraud",),
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.enable_truncation(6),
        lambda tokenizer: tokenizer.enable_padding(direction="left"),
        lambda tokenizer: tokenizer.enable_padding(pad_id=7),
        lambda tokenizer: tokenizer.add_tokens(["profit soars"]),
    ],
)
def test_cached_encoding_matches_full_title_encoding(tokenizer, change):
    # These malformed titles are synthetic.
    titles = [
        "",
        "  ",
        "Profit soars",
        " ÉLAN,\tfraud\u00a0x ",
        "a \u0301b so\x00ars",
        "股 票涨",
    ]
    titles += ["x[SEP]y [withdrawn]", "ΟΔΟΣ İ", "z" * 101 + " loss", "!" * 9]
    change(tokenizer)
    encode = pretrained._build_encoder(tokenizer)
    for batch in (titles, *([title] for title in titles)):
        np.testing.assert_equal(encode(batch), pretrained._encode(tokenizer, batch))


def test_distinct_titles_are_scored_without_a_join(
    spark, store, model_dir, monkeypatch
):
    titles = [
        "profit soars",
        "fraud [withdrawn]",
        None,
        "",
        "loss " * 103,
        "loss " * 104,
    ]
    news_df = spark.createDataFrame([(title,) for title in titles], "title string")
    scorer = PretrainedScorer(make_onnx_loader(spark, str(model_dir)), batch_texts=1)
    expected = set(scorer(news_df).collect())
    monkeypatch.setattr(
        pretrained, "join_lookup", lambda *_: pytest.fail("Titles were joined.")
    )
    assert set(scorer.score_distinct(news_df).collect()) == expected
    stored_df = score_new_titles(store, news_df.union(news_df), scorer, "model").drop(
        "model"
    )
    assert sorted(stored_df.collect()) == sorted(row for row in expected if row.label)
