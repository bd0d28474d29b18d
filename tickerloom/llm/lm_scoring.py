"""Score texts with a hidden Markov model (HMM) trained on the corpus using Baum-Welch.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Each state emits
a symbol, and each symbol emits a token. Common tokens have their own symbols. Other tokens are
hashed into shared symbols by their first and last bytes, and split a symbol's probability by their
add-one smoothed counts, with one pseudo-count reserved for unseen tokens. This keeps the HMM
matrices at a fixed size, while the full training vocabulary remains a distributed table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.blocks import Blocks
from tickerloom.llm.markov import HiddenMarkovModel
from tickerloom.llm.tables import to_keyed_texts, checkpoint_to_storage
from tickerloom.runtime.parallel import repartition_small_text

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
CARRIED_TOKENS = 1 << 19

_MIN_BROADCAST_SHARE = 2.0**-22
_SHAPE_BITS = 13
_BATCH_BYTES = 6 << 20
_SYMBOL_DTYPE = np.uint16
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_probability double"


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    words = arrays.split_words(pc.ascii_lower(texts.cast(pa.string())))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    end_code = vocabulary.index(END_TOKEN).as_py()
    codes = np.insert(words.codes, words.offsets[1:], end_code)
    offsets = words.offsets + np.arange(len(words.offsets))
    return arrays.TokenizedTexts(
        vocabulary[: max(len(words.vocabulary), end_code + 1)], codes, offsets
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, size=_BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _lookup_token_indices(tokens: pa.Array, table: pa.Table) -> np.ndarray:
    """Return each token's index in the table's ``token`` column, or -1 if it is missing."""
    return pc.index_in(tokens, table["token"].combine_chunks()).fill_null(-1).to_numpy()


def _encode_symbols(tokens: pa.Array, common_vocab: pa.Table) -> np.ndarray:
    """Encode common tokens by index, and others by hashing their first two and last two bytes."""
    data, offsets = arrays.as_byte_buffer(tokens)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    affixes = np.zeros(len(tokens), np.uint32)
    for position in (first, first + 1, last - 1, last):
        affixes = (
            affixes << 8
            | data[np.where((first <= position) & (position <= last), position, -1)]
        )
    hashed_symbols = len(common_vocab) + (
        affixes * np.uint32(0x9E3779B1) >> (32 - _SHAPE_BITS)
    )
    indices = _lookup_token_indices(tokens, common_vocab)
    return np.where(indices >= 0, indices, hashed_symbols).astype(_SYMBOL_DTYPE)


def _sum_matrices(
    df: DataFrame, matrix_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the matrices from ``matrix_fn(batches)`` within each partition, then via a shuffle."""
    value_cols = [f"value{column}" for column in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix_fn(batches), np.zeros(shape))
        row_indices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [row_indices, *total[row_indices].T], ["row", *value_cols]
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["row long", *(f"{name} double" for name in value_cols)]),
    )
    row_indices, *values = (
        partial_sums.groupBy("row").sum(*value_cols).toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[row_indices.to_numpy()] = np.column_stack(values)
    return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model: token counts, common tokens, per-symbol totals and the HMM."""

    vocabulary: DataFrame
    common: pa.Table
    symbol_totals: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 6,
        common_tokens: int = 8192,
        stickiness: float = 0.8,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the full text of every row, including duplicates. Null text counts as empty.

        Each iteration is one pass over the encoded corpus. With a high initial self-transition
        bias (``stickiness``), states learn languages and topics; otherwise they learn word classes.
        Ties at the ``common_tokens`` cutoff are broken alphabetically. With empty input, the
        states are untrained and every token is out of vocabulary.
        """
        if common_tokens + (1 << _SHAPE_BITS) > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("There are too many common tokens for 16-bit symbols.")
        texts = repartition_small_text(docs).select(F.col("text").cast("string"))
        counts = texts.mapInArrow(_count_tokens, "token string, count long").groupBy(
            "token"
        )
        vocabulary = checkpoint_to_storage(counts.agg(F.sum("count").alias("count")))
        common_vocab = (
            vocabulary.orderBy(F.desc("count"), "token").limit(common_tokens).toArrow()
        )
        num_symbols = len(common_vocab) + (1 << _SHAPE_BITS)

        def sum_smoothed_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                smoothed = batch["count"].to_numpy() + 1
                yield np.bincount(
                    _encode_symbols(batch["token"], common_vocab), smoothed, num_symbols
                )[:, None]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, size=_BATCH_BYTES):
                tokens = _tokenize(batch["text"])
                symbols = _encode_symbols(tokens.vocabulary, common_vocab)[tokens.codes]
                yield pa.record_batch(
                    {"symbols": arrays.pack_rows(symbols, tokens.offsets)}
                )

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in arrays.split_batches(batches, "symbols"):
                yield hmm.expected_counts(
                    *arrays.unpack_rows(batch["symbols"], _SYMBOL_DTYPE)
                )

        totals = _sum_matrices(vocabulary, sum_smoothed_counts, (num_symbols, 1))[:, 0]
        totals[len(common_vocab) :] += 1
        unigram = totals / totals.sum()
        # Batch texts of similar length together to minimise the number of vectorised steps.
        encoded = texts.mapInArrow(encode, "symbols binary")
        encoded = checkpoint_to_storage(
            encoded.sortWithinPartitions(F.length("symbols"))
        )
        hmm = HiddenMarkovModel.guess(unigram, states, stickiness, seed)
        for _ in range(iterations):
            expected_counts = _sum_matrices(
                encoded, run_e_step, (num_symbols + states + 1, states)
            )
            hmm = HiddenMarkovModel.from_counts(expected_counts, unigram)
        return cls(vocabulary, common_vocab, totals, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row; a null or empty text is just the end token. Other columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two
        log10 probabilities: ``base_score`` from an add-one unigram model and ``score`` from this
        model. Long texts are not truncated, duplicate rows are each scored, and empty input
        produces empty output.

        Each block of texts joins its distinct tokens to the vocabulary. Counts for up to
        ``CARRIED_TOKENS`` frequent tokens are broadcast in the task closure instead, since most
        blocks need them.
        """
        total_tokens, vocab_size = self.vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        frequent_tokens = self.vocabulary.where(
            F.col("count") >= total_tokens * _MIN_BROADCAST_SHARE
        )
        broadcast_vocab = frequent_tokens.limit(CARRIED_TOKENS).toArrow()
        common_vocab = self.common
        log_totals = np.log10(self.symbol_totals)
        hmm = self.chain

        def extract_rare_tokens(block: pa.Table) -> pa.Table:
            tokens = _tokenize(block["text"].combine_chunks()).vocabulary
            rare = tokens.filter(_lookup_token_indices(tokens, broadcast_vocab) < 0)
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(rare)), "token": rare}
            )

        def score_block(block: pa.Table, rare_counts: pa.Table) -> pa.Table:
            vocabulary, codes, offsets = _tokenize(block["text"].combine_chunks())
            lookup = pa.concat_tables(
                [
                    broadcast_vocab,
                    rare_counts.drop_columns("block").cast(broadcast_vocab.schema),
                ]
            )
            counts = np.append(lookup["count"].to_numpy(), 0)[
                _lookup_token_indices(vocabulary, lookup)
            ]
            symbols = _encode_symbols(vocabulary, common_vocab)[codes]
            log_counts = arrays.row_sums(np.log10(counts + 1)[codes], offsets)
            token_log_probs = log_counts - arrays.row_sums(log_totals[symbols], offsets)
            encoded = pa.record_batch({"symbols": arrays.pack_rows(symbols, offsets)})
            symbol_log_probs = [
                hmm.log10_likelihoods(
                    *arrays.unpack_rows(batch["symbols"], _SYMBOL_DTYPE)
                )
                for batch in arrays.split_batches([encoded], "symbols")
            ]
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": arrays.row_sums((counts > 0)[codes], offsets, np.int64),
                    "log_counts": log_counts,
                    "log_probability": np.concatenate(symbol_log_probs)
                    + token_log_probs,
                }
            )

        blocks = (
            Blocks.deal(to_keyed_texts(docs), _BATCH_BYTES)
            .rows.drop("doc")
            .groupBy("block")
        )
        rare_tokens = blocks.applyInArrow(
            extract_rare_tokens, "block long, token string"
        )
        rare_counts = rare_tokens.join(self.vocabulary, "token").groupBy("block")
        scored = blocks.cogroup(rare_counts).applyInArrow(score_block, _SCORE_SCHEMA)

        log_denominator = math.log10(total_tokens + vocab_size + 1)
        return scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * log_denominator).alias(
                "base_score"
            ),
            F.col("log_probability").alias("score"),
        )
