"""Partition a corpus into blocks of a few megabytes and compute global key counts for each block.

There are too many n-grams to shuffle one row each. Instead, each block pre-aggregates its counts
and sends them as packed arrays to their hash buckets. A bucket sums the counts and responds only
for keys seen more than once. With more than ``FAN_IN`` blocks, groups of blocks (``team``) are
combined by tree aggregation. No task therefore receives data from more than ``FAN_IN`` senders,
regardless of corpus size or key skew.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import (
    LOW_32_BITS_MASK,
    HASH_MULTIPLIER,
    lengths_to_offsets,
    pack_rows,
    run_starts,
    split_batches,
    unpack_rows,
)
from tickerloom.llm.tables import (
    join_findings,
    checkpoint_to_storage,
    get_shuffle_partitions,
)

BLOCK_BYTES = 4 << 20
FAN_IN = 1 << 14

_BLOCKS_PER_BUCKET = 3
_ROW_OVERHEAD_BYTES = 32
_MESSAGE_SCHEMA = "sender long, team long, address long, slots binary, counts binary"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema that tasks must return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


class _RoutingStage(NamedTuple):
    """One level of the aggregation tree, where each address covers ``span`` buckets.

    Keys are encoded as 64-bit slots: the bucket in the high half and 32 hash bits in the low half.
    """

    buckets: int
    span: int

    def slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to slots, rehashing so that minimum hashes do not skew to the first buckets."""
        rehashed = keys * np.uint64(HASH_MULTIPLIER) >> 32
        return (
            rehashed * np.uint64(self.buckets)
        ) & ~LOW_32_BITS_MASK | keys & LOW_32_BITS_MASK

    def post(
        self, slots: np.ndarray, counts: np.ndarray, sender: int, team: int
    ) -> pa.Table:
        """Pack sorted, distinct slots and their counts into one request per address."""
        addresses = (slots >> 32).astype(np.int64) // self.span
        starts = run_starts(addresses)
        origin = {
            "sender": np.full(len(starts), sender),
            "team": np.full(len(starts), team),
        }
        headers = pa.table(origin | {"address": addresses[starts]})
        return self._fill(headers, slots, counts, np.append(starts, len(slots)))

    def open(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack messages into slots, counts and row offsets."""
        slots, offsets = unpack_rows(messages["slots"], self._slot_type)
        return (
            self._bases(messages, offsets) + slots,
            unpack_rows(messages["counts"], np.uint32)[0],
            offsets,
        )

    def answer(
        self, requests: pa.Table, totals_fn: Callable[..., np.ndarray]
    ) -> pa.Table:
        """Build responses to the requests, keeping only slots with a total greater than one."""
        slots, counts, offsets = self.open(requests)
        totals = totals_fn(slots, counts)
        is_repeated = totals > 1
        headers = requests.select(["sender", "team", "address"])
        offsets = lengths_to_offsets(is_repeated)[offsets]
        return self._fill(headers, slots[is_repeated], totals[is_repeated], offsets)

    @property
    def _slot_type(self) -> type:
        return np.uint32 if self.span == 1 else np.uint64

    def _bases(self, messages: pa.Table, offsets: np.ndarray) -> np.ndarray:
        first_buckets = messages["address"].to_numpy().astype(np.uint64) * np.uint64(
            self.span
        )
        return np.repeat(first_buckets << 32, np.diff(offsets))

    def _fill(
        self,
        headers: pa.Table,
        slots: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        relative_slots = (slots - self._bases(headers, offsets)).astype(self._slot_type)
        counts = np.minimum(counts, int(LOW_32_BITS_MASK)).astype(np.uint32)
        messages = headers.append_column("slots", pack_rows(relative_slots, offsets))
        return messages.append_column("counts", pack_rows(counts, offsets)).filter(
            np.diff(offsets) > 0
        )


class BlockKeyCounts:
    """Corpus-wide counts for the keys of one block, capped at 2^32 - 1.

    About one key in 2,000 has a slot collision, in which case both keys get the combined count.
    Counts are therefore never underestimated, and a key has the same count in every block.
    """

    def __init__(self, answers: pa.Table, stage: _RoutingStage):
        slots, totals, _ = stage.open(answers)
        self._hop = stage
        self._slots = pa.array(slots)
        self._totals = np.append(totals, 1)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the counts of keys that this block emitted."""
        return self.of_slots(self._hop.slots_of(keys))

    def of_slots(self, slots: np.ndarray) -> np.ndarray:
        """Look up the counts of keys already encoded as slots."""
        return self._totals[pc.index_in(slots, self._slots).fill_null(-1).to_numpy()]


def _bucket_totals(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Sorting hash and index packed into one integer is several times faster than an argsort.
    order = np.sort(slots << 32 | np.arange(len(slots), dtype=np.uint64)).astype(
        np.uint32
    )
    starts = run_starts(slots[order])
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    totals = np.empty(len(slots), np.int64)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(slots)))
    return totals


def _resolve_count_requests(requests: DataFrame, stage: _RoutingStage) -> DataFrame:
    """Resolve requests to global counts, directly per bucket or via pre-aggregating relays."""
    if stage.span == 1:
        buckets = requests.groupBy("address")
        return buckets.applyInArrow(
            lambda rows: stage.answer(rows, _bucket_totals), _MESSAGE_SCHEMA
        )
    next_stage = _RoutingStage(stage.buckets, math.ceil(stage.span / FAN_IN))

    def combine_requests(rows: pa.Table) -> pa.Table:
        slots, counts, _ = stage.open(rows)
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        relay_id = rows["relay"][0].as_py()
        team = rows["team"][0].as_py()
        return next_stage.post(
            unique_slots, np.bincount(inverse, counts), relay_id, team // FAN_IN
        )

    def propagate_totals(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return stage.answer(
            rows, lambda slots, _: BlockKeyCounts(answers, next_stage).of_slots(slots)
        )

    relay_id = F.col("team") * stage.buckets + F.col("address")
    relays = requests.withColumn("relay", relay_id).groupBy("relay")
    answers = _resolve_count_requests(
        relays.applyInArrow(combine_requests, _MESSAGE_SCHEMA), next_stage
    )
    return relays.cogroup(answers.groupBy("sender")).applyInArrow(
        propagate_totals, _MESSAGE_SCHEMA
    )


def _number_duplicate_rows(texts: DataFrame, skewed_docs: DataFrame) -> DataFrame:
    """Replace the rows of each ``doc`` in ``skewed_docs`` with ``copies`` rows numbered by ``copy``.

    Identical rows have no deterministic order across task retries. They are therefore deduplicated
    and regenerated, in about sqrt(n) chunks that are exploded by different tasks.
    """
    copies, chunk = F.col("copies"), F.col("lot")
    num_chunks = F.ceil(F.sqrt(copies))
    numbered = (
        checkpoint_to_storage(
            join_findings(texts, skewed_docs, "inner").dropDuplicates(["doc"])
        )
        .withColumn("lot", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .repartition(get_shuffle_partitions(texts), "doc", "lot")
        .select(
            *texts.columns,
            F.explode(F.sequence(chunk, copies - 1, num_chunks)).alias("copy")
        )
    )
    return (
        join_findings(texts, skewed_docs, "left_anti")
        .withColumn("copy", F.lit(0))
        .unionByName(numbered)
    )


@dataclass(frozen=True)
class Blocks:
    """Texts with a ``block`` ID. All passes within a query reuse a single shuffle of the texts."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        texts: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        twice_is_enough: bool = False,
    ) -> "Blocks":
        """Hash-partition keyed texts into roughly equal blocks of similarly sized texts.

        A row with enough duplicates to skew its block is salted across blocks. Set
        ``twice_is_enough`` to keep just two copies of it when only checking whether text repeats.
        """
        row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
        doc_counts = texts.groupBy("doc", row_bytes.alias("size")).agg(
            F.count("*").alias("copies")
        )
        is_skewed = (F.col("copies") - 1) * F.col("size") > block_bytes
        size_stats = doc_counts.groupBy(
            F.floor(F.log(4.0, "size")).alias("magnitude")
        ).agg(
            F.sum(F.col("copies") * F.col("size")).alias("bytes"),
            F.bool_or(is_skewed).alias("floods"),
        )
        size_classes = sorted(size_stats.collect())
        bytes_by_magnitude = {row.magnitude: row.bytes for row in size_classes} or {
            0: 1
        }
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        target_bytes = min(block_bytes, sum(bytes_by_magnitude.values()) / parallelism)

        numbered = texts.withColumn("copy", F.lit(0))
        if any(row.floods for row in size_classes):
            copies = F.lit(2).alias("copies") if twice_is_enough else "copies"
            numbered = _number_duplicate_rows(
                texts,
                checkpoint_to_storage(
                    doc_counts.where(is_skewed).select("doc", copies)
                ),
            )

        block_id = F.lit(0)
        num_blocks = 0
        magnitude = F.floor(F.log(4.0, row_bytes))
        for class_magnitude, class_bytes in bytes_by_magnitude.items():
            blocks_in_class = math.ceil(class_bytes / target_bytes)
            salted_id = (
                num_blocks
                + (F.pmod(F.xxhash64("doc"), blocks_in_class) + F.col("copy"))
                % blocks_in_class
            )
            block_id = F.when(magnitude == class_magnitude, salted_id).otherwise(
                block_id
            )
            num_blocks = num_blocks + blocks_in_class
        return cls(numbered.withColumn("block", block_id).drop("copy"), num_blocks)

    @property
    def _hop(self) -> _RoutingStage:
        return _RoutingStage(
            math.ceil(self.count / _BLOCKS_PER_BUCKET), math.ceil(self.count / FAN_IN)
        )

    def count_keys(
        self, keys_fn: Callable[..., np.ndarray], *prior_counts: DataFrame
    ) -> DataFrame:
        """Count the 64-bit hashes returned by ``keys_fn(batch, *counts)`` across the corpus.

        ``prior_counts`` are earlier results of this method, each passed in as ``BlockKeyCounts``.
        """
        stage = self._hop

        def build_requests(block_id: int, keys: Iterable[np.ndarray]) -> pa.Table:
            slots = np.sort(stage.slots_of(np.concatenate(list(keys))))
            starts = run_starts(slots)
            counts = np.diff(starts, append=len(slots))
            return stage.post(slots[starts], counts, block_id, block_id // FAN_IN)

        return _resolve_count_requests(
            self._apply(keys_fn, build_requests, _MESSAGE_SCHEMA, prior_counts), stage
        )

    def map(
        self, columns_fn: Callable[..., dict], schema: str, *prior_counts: DataFrame
    ) -> DataFrame:
        """Build a DataFrame from the columns ``columns_fn(batch, *counts)`` returns per batch."""
        output_schema = arrow_schema(schema)

        def concat_results(_: int, results: Iterable[dict]) -> pa.Table:
            return pa.concat_tables(
                pa.table(columns, output_schema) for columns in results
            )

        return self._apply(columns_fn, concat_results, schema, prior_counts)

    def _apply(
        self,
        batch_fn: Callable,
        block_fn: Callable,
        schema: str,
        prior_counts: tuple[DataFrame, ...],
    ) -> DataFrame:
        stage = self._hop
        count_indices = range(len(prior_counts))

        def process_block(texts: pa.Table, answers: pa.Table | None) -> pa.Table:
            counts = [
                BlockKeyCounts(answers.filter(pc.equal(answers["tally"], i)), stage)
                for i in count_indices
            ]
            results = (
                batch_fn(batch, *counts) for batch in split_batches(texts.to_batches())
            )
            return block_fn(texts["block"][0].as_py(), results)

        grouped = self.rows.groupBy("block")
        if not prior_counts:
            return grouped.applyInArrow(
                lambda texts: process_block(texts, None), schema
            )
        answers = reduce(
            DataFrame.union,
            (prior_counts[i].withColumn("tally", F.lit(i)) for i in count_indices),
        )
        return grouped.cogroup(answers.groupBy("sender")).applyInArrow(
            process_block, schema
        )
