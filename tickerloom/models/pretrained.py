"""Score headlines with a user-supplied pretrained language model."""

import json
import os
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.scores import SENTIMENT_CLASSES, signed_sentiment
from tickerloom.functions.text import truncate_for_scoring
from tickerloom.operators.keys import join_lookup
from tickerloom.runtime import files
from tickerloom.runtime.parallel import repartition_by_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns the predicted class and its probability for each text.
Classifier = Callable[[list[str]], Sequence[tuple[str, float]]]
# Model inputs by name, and the row offset of each text's first window.
EncodedBatch = tuple[dict[str, np.ndarray], np.ndarray]

INFERENCE_BATCH_SIZE = 64
# Some models reserve a few position embeddings, but all common ones accept this many tokens.
WINDOW_TOKENS = 512
_WORD_CACHE_SIZE = 1 << 17


def _classify_with_bisection(classify: Classifier, texts: list[str]) -> list[tuple]:
    """Classify a batch, bisecting on failure so that only the failing texts get null results."""
    try:
        return list(classify(texts))
    except MemoryError:
        raise
    except Exception:
        if len(texts) == 1:
            return [(None, None)]
    middle = len(texts) // 2
    halves = texts[:middle], texts[middle:]
    return [
        result for half in halves for result in _classify_with_bisection(classify, half)
    ]


def _with_signed_sentiment(classified_df: DataFrame) -> DataFrame:
    sentiment = signed_sentiment(F.col("label"), F.col("score"))
    return classified_df.drop("_text").withColumn("sentiment", sentiment)


class PretrainedScorer:
    """Score headlines with any three-class text model that runs in Python.

    ``loader`` is called once per task and returns the classifier; a load error fails the job.
    Each distinct text is scored once, in batches of similar length to minimize padding.
    """

    def __init__(
        self, loader: Callable[[], Classifier], batch_texts: int = INFERENCE_BATCH_SIZE
    ):
        self._load = loader
        self._batch_texts = batch_texts

    def __call__(self, headlines: DataFrame) -> DataFrame:
        """Add ``label``, ``score`` and ``sentiment`` (null, null and 0 where inference fails)."""
        df = headlines.withColumn("_text", truncate_for_scoring("title"))
        distinct_texts = repartition_by_key(
            df.select("_text").dropna().distinct(), "_text"
        )
        return _with_signed_sentiment(
            join_lookup(df, self._classified(distinct_texts), ["_text"], "left")
        )

    def score_distinct(self, titles: DataFrame) -> DataFrame:
        """Score rows whose titles are already unique, skipping the deduplication and join."""
        df = repartition_by_key(titles, "title").withColumn(
            "_text", truncate_for_scoring("title")
        )
        return _with_signed_sentiment(self._classified(df))

    def _classified(self, df: DataFrame) -> DataFrame:
        loader, batch_size = self._load, self._batch_texts

        @F.pandas_udf("label string, score double")
        def predict(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            classify = loader()
            for chunk in chunks:
                non_null = chunk.dropna()
                texts, results = non_null.tolist(), []
                for start in range(0, len(texts), batch_size):
                    results += _classify_with_bisection(
                        classify, texts[start : start + batch_size]
                    )
                yield pd.DataFrame(results, non_null.index, ["label", "score"]).reindex(
                    chunk.index
                )

        # Mark as nondeterministic, or Spark inlines the UDF into later filters and reruns the model.
        prediction = predict.asNondeterministic()("_text")
        scored_df = df.sortWithinPartitions(F.length("_text")).withColumn(
            "_result", prediction
        )
        label = F.lower("_result.label").alias("label")
        return scored_df.select(*df.columns, label, "_result.score")


def is_onnx_export(spark: SparkSession, location: str) -> bool:
    """Return whether a location is an ONNX export: a directory or a Parquet table of files."""
    return location.endswith(".parquet") or files.exists(
        spark, f"{location}/model.onnx"
    )


def _read_model_file(spark: SparkSession, location: str, name: str) -> bytes:
    if not location.endswith(".parquet"):
        return files.read_bytes(spark, f"{location}/{name}")
    row = spark.read.parquet(location).where(F.col("file_name") == name).first()
    if row is None:
        raise FileNotFoundError(f"{location} holds no {name}.")
    return bytes(row.content)


def _resolve_class_names(
    id2label: Mapping[str, str], label_map: Mapping[str, str]
) -> list[str]:
    model_labels = [id2label[str(index)] for index in range(len(id2label))]
    classes = [label_map.get(name, name).lower() for name in model_labels]
    if not set(classes) <= set(SENTIMENT_CLASSES):
        raise ValueError(
            f"Map the model's classes {model_labels} to {SENTIMENT_CLASSES}."
        )
    return classes


def _encode(tokenizer, texts: list[str]) -> EncodedBatch:
    windows_by_text = [
        [encoding, *encoding.overflowing]
        for encoding in tokenizer.encode_batch_fast(texts)
    ]
    windows = [window for text_windows in windows_by_text for window in text_windows]
    inputs = {
        "input_ids": [window.ids for window in windows],
        "attention_mask": [window.attention_mask for window in windows],
        "token_type_ids": [window.type_ids for window in windows],
    }
    offsets = np.cumsum([0, *map(len, windows_by_text[:-1])])
    return {
        name: np.array(values, dtype=np.int64) for name, values in inputs.items()
    }, offsets


def _supports_word_caching(tokenizer) -> bool:
    """Return whether words are tokenized independently and batches use plain right padding."""
    config = json.loads(tokenizer.to_str())
    padding = tokenizer.padding
    component_types = [
        (config[name] or {}).get("type")
        for name in ("normalizer", "pre_tokenizer", "model")
    ]
    probe = tokenizer.encode("a")
    return (
        component_types == ["BertNormalizer", "BertPreTokenizer", "WordPiece"]
        and all(
            "!" <= char <= "~"
            for token in config["added_tokens"]
            for char in token["content"]
        )
        and (probe.sequence_ids, probe.type_ids) == ([None, 0, None], [0, 0, 0])
        and padding["direction"] == "right"
        and not any(
            padding[name] for name in ("length", "pad_to_multiple_of", "pad_type_id")
        )
    )


def _build_encoder(tokenizer) -> Callable[[list[str]], EncodedBatch]:
    """Build an encoder equivalent to ``tokenizer``, caching token IDs per word where safe."""
    if not _supports_word_caching(tokenizer):
        return partial(_encode, tokenizer)
    (cls_id, sep_id), pad_id = tokenizer.encode("").ids, tokenizer.padding["pad_id"]
    max_length = (
        tokenizer.truncation["max_length"] if tokenizer.truncation else sys.maxsize
    )

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def encode(texts: list[str]) -> EncodedBatch:
        sequences = [
            [cls_id, *chain(*map(encode_word, text.split(" "))), sep_id]
            for text in texts
        ]
        lengths = np.array([len(sequence) for sequence in sequences])
        if lengths.max() > max_length:
            return _encode(tokenizer, texts)
        is_token = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(is_token.shape, pad_id, np.int64)
        input_ids[is_token] = list(chain(*sequences))
        inputs = {
            "input_ids": input_ids,
            "attention_mask": is_token.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        return inputs, np.arange(len(texts))

    return encode


def make_onnx_loader(
    spark: SparkSession, location: str, labels: Mapping[str, str] | None = None
) -> Callable[[], Classifier]:
    """Create a loader for a sequence classifier exported to ONNX.

    ``location`` is a directory, or a Parquet table of ``file_name`` and ``content``, containing
    ``model.onnx``, ``tokenizer.json`` and ``config.json``. The ONNX format limits a model file to
    2 GB, which bounds the broadcast size. The config's ``id2label`` names the classes; ``labels``
    maps any other names, such as ``LABEL_0``, to positive, negative or neutral.

    No tokens are dropped. Texts that exceed the config's or tokenizer's length limit are split
    into windows, and the window probabilities are averaged, weighted by token count.
    """
    config = json.loads(_read_model_file(spark, location, "config.json"))
    classes = _resolve_class_names(config["id2label"], labels or {})
    tokenizer_broadcast = spark.sparkContext.broadcast(
        _read_model_file(spark, location, "tokenizer.json")
    )
    model_broadcast = spark.sparkContext.broadcast(
        _read_model_file(spark, location, "model.onnx")
    )

    def load() -> Classifier:
        import onnxruntime
        from tokenizers import Tokenizer

        # Spark already runs one task per core, so per-task thread pools would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        if max_positions := config.get("max_position_embeddings"):
            tokenizer.enable_truncation(min(max_positions, WINDOW_TOKENS))
        if tokenizer.padding is None:
            tokenizer.enable_padding(pad_id=config.get("pad_token_id") or 0)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_broadcast.value, options)
        input_names = [model_input.name for model_input in session.get_inputs()]
        encode = _build_encoder(tokenizer)

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            inputs, offsets = encode(texts)
            input_feed = {name: inputs[name] for name in input_names}
            logits = session.run(None, input_feed)[0].astype(np.float64)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            token_counts = np.sum(inputs["attention_mask"], axis=1, keepdims=True).clip(
                1
            )
            weighted_probs = np.add.reduceat(
                token_counts * exp_logits / exp_logits.sum(axis=1, keepdims=True),
                offsets,
            )
            class_ids = weighted_probs.argmax(axis=1)
            scores = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
            return [
                (classes[i], score)
                for i, score in zip(class_ids.tolist(), scores.tolist())
            ]

        # Smoke test: a broken model must fail the job rather than score every title as 0.
        classify(["Shares rise"])
        return classify

    return load
