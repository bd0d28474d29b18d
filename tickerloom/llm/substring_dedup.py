"""Remove duplicate word sequences using one FM-index per corpus shard.

Documents are split into passages and partitioned so that all duplicates land in the same shard (see
``passages``). Each shard indexes its passages, computes their matching statistics by backward
search, and returns the spans that have a match of at least ``window`` words elsewhere.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.fm_index import FMIndex
from tickerloom.llm.passages import (
    REPEATS_SCHEMA,
    SPANS_TYPE,
    TextUnits,
    kept_ranges,
    with_repeated_spans,
)
from tickerloom.llm.tables import to_keyed_texts


def _word_units(texts: pa.Array) -> TextUnits:
    words = arrays.split_words(texts)
    delimited_vocab = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, byte_offsets = arrays.as_byte_buffer(delimited_vocab.take(words.codes))
    text_bytes = data.tobytes()
    return TextUnits(
        words.hashes(),
        words.offsets,
        lambda i, j: text_bytes[byte_offsets[i] : byte_offsets[j]],
    )


def _find_shard_repeats(passages: pa.Table, window: int) -> pa.Table:
    words = arrays.split_words(
        passages["content"].combine_chunks().cast(pa.string(), safe=False)
    )
    symbols = words.codes + 1
    index = FMIndex(symbols, words.offsets, passages["copies"].to_numpy() > 1)
    match_lengths = index.matching_statistics(symbols, words.offsets)

    # All windows in a passage overlap at its anchor, so the qualifying matches merge into one span.
    starts = np.flatnonzero(match_lengths >= window)
    passage_indices = arrays.offsets_to_row_indices(words.offsets)[starts]
    group_starts = arrays.run_starts(passage_indices)
    passage_offsets = words.offsets[passage_indices[group_starts]]
    return pa.table(
        {
            "digest": passages["digest"].take(passage_indices[group_starts]),
            "first": starts[group_starts] - passage_offsets,
            "end": np.maximum.reduceat(starts + match_lengths[starts], group_starts)
            - passage_offsets,
        }
    )


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        word_counts, deduped_texts = [], []
        for text, removed_spans in zip(
            batch["text"].to_pylist(), batch["removed"].to_pylist()
        ):
            words = text.split()
            segments = (words[span] for span in kept_ranges(removed_spans, len(words)))
            word_counts.append(len(words))
            deduped_texts.append(b" ".join(chain.from_iterable(segments)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "removed": batch["removed"],
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
            }
        )


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those that overlap, repeat within a document or come from duplicate rows. Null text is treated
    as empty, text shorter than the window keeps all its words, and long text is not truncated.
    Empty input returns no rows.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (word offsets, end
    exclusive) and ``text``, the remaining words joined by single spaces. Other columns are ignored.
    """

    def find_repeats(passages_df: DataFrame) -> DataFrame:
        shards = passages_df.drop("pivot").groupBy("shard")
        return shards.applyInArrow(
            lambda shard: _find_shard_repeats(shard, window), REPEATS_SCHEMA
        )

    annotated_df = with_repeated_spans(
        to_keyed_texts(docs), _word_units, window, find_repeats
    )
    annotated_df = annotated_df.select(
        "doc_id", F.col("text").cast("binary").alias("text"), "removed"
    )
    return annotated_df.mapInArrow(
        _remove_word_spans,
        f"doc_id long, n_words long, removed {SPANS_TYPE}, text string",
    )
