"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

Shingles are sorted by ascending document frequency. Two similar sets must share a shingle near
the start of that order, so only their prefixes are joined. Length, position and suffix filters
prune the candidate pairs, and each remaining pair is verified once against the actual words.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
becomes a single shingle. A null or blank text has no shingles and matches nothing. Documents with
identical shingle sets, including duplicate rows, form an equivalence class that is joined once.
Long texts are not truncated, frequency ties are broken by shingle hash, and empty input produces
empty output. Null ids sort last. Other columns are ignored.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import arrays
from tickerloom.llm.blocks import Blocks, BlockKeyCounts
from tickerloom.llm.components import connected_components
from tickerloom.llm.tables import (
    DOC_KEY_TYPE,
    wrap_rows_in_struct,
    doc_id_from_key,
    to_keyed_texts,
    skew_aware_join,
    checkpoint_to_storage,
)

# Each shingle's posting list is split into tiles of roughly this size for the join.
TILE_POSTINGS = 1024

_SHORT_POSTING_LIST_SIZE = 16

# A suffix's signature is the parity of its shingle count in each of 256 hash buckets.
_PARITY_FIELDS = ("parity0", "parity1", "parity2", "parity3")
_POSTING_FIELDS = ("shingle", "position", *_PARITY_FIELDS)
_PROFILE_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, doc_id long, size long, digest binary, text string, "
    f"prefix array<struct<{', '.join(f'{name}: long' for name in _POSTING_FIELDS)}>>"
)


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the row offsets."""
    words = arrays.split_words(pc.ascii_lower(batch["text"]))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = arrays.ngram_starts(
        arrays.lengths_to_offsets(lengths + padding), width
    )
    shingles = arrays.ngram_hashes(word_hashes, width)[starts]
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_indices = arrays.run_starts(
        shingles, arrays.offsets_to_row_indices(offsets)
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _postings(shingles: np.ndarray, first: int, end: int) -> np.ndarray:
    """Build postings for the ordered ``shingles[first:end]``: hash, position and suffix parity."""
    bit_masks = np.zeros((len(shingles) + 1, len(_PARITY_FIELDS)), np.uint64)
    bit_masks[np.arange(len(shingles)), (shingles >> 38) & 3] = np.uint64(1) << (
        (shingles >> 32) & 63
    )
    suffix_parities = np.bitwise_xor.accumulate(bit_masks[::-1])[::-1][
        first + 1 : end + 1
    ]
    positions = np.arange(first, end, dtype=np.uint64)
    return np.column_stack((shingles[first:end], positions, suffix_parities)).view(
        np.int64
    )


def _profiles(
    batch: pa.RecordBatch, holders: BlockKeyCounts, width: int, percent: int
) -> dict:
    """Compute each set's size, plus its digest and postings if its prefix has a shared shingle."""
    shingles, offsets = _shingle_sets(batch, width)
    doc_freqs = holders.of(shingles)
    sizes = np.diff(offsets)
    singleton_counts = arrays.row_sums(doc_freqs == 1, offsets, np.int64)
    prefix_lengths = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
    posting_counts = np.maximum(prefix_lengths - singleton_counts, 0)

    digests = [None] * len(batch)
    postings = [np.empty((0, len(_POSTING_FIELDS)), np.int64)]
    for row in np.flatnonzero(posting_counts):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = hashlib.sha256(shingles[row_slice]).digest()[:16]
        sorted_shingles = shingles[row_slice][
            np.argsort(doc_freqs[row_slice], kind="stable")
        ]
        postings.append(
            _postings(sorted_shingles, singleton_counts[row], prefix_lengths[row])
        )
    entries = pa.StructArray.from_arrays(
        list(np.concatenate(postings).T), _POSTING_FIELDS
    )
    return {
        "doc": batch["doc"],
        "doc_id": batch["doc_id"],
        "size": sizes,
        "digest": digests,
        "text": batch["text"].take(
            pa.array(np.arange(len(batch)), mask=posting_counts == 0)
        ),
        "prefix": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(posting_counts), entries
        ),
    }


def _is_candidate_pair(left: Column, right: Column, percent: int) -> Column:
    """Apply the length, position and suffix filters to two postings of the same shingle.

    The filters assume this is the pair's first shared shingle. A similar pair therefore always
    passes on that shingle, and often on no other.
    """
    min_size = F.least(left["size"], right["size"])
    max_size = F.greatest(left["size"], right["size"])
    max_distance = F.floor((min_size + max_size) * (100 - percent) / (100 + percent))
    max_suffix_distance = max_distance - left["position"] - right["position"]
    suffix_size_diff = F.abs(
        (left["size"] - left["position"]) - (right["size"] - right["position"])
    )
    parity_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_FIELDS
    )

    length_filter = 100 * min_size >= percent * max_size
    position_filter = suffix_size_diff <= max_suffix_distance
    suffix_filter = parity_distance <= max_suffix_distance
    return length_filter & position_filter & suffix_filter


def _distinct_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    pairs = df.select(
        F.least(col_a, col_b).alias("left"), F.greatest(col_a, col_b).alias("right")
    )
    return pairs.where(F.col("left") != F.col("right")).distinct()


def _overlaps(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(4)(lambda text: arrays.word_shingles(text.lower(), width))
    for batch in arrays.split_batches(batches, "left_text"):
        intersection_sizes, union_sizes = [], []
        for texts in zip(
            batch["left_text"].to_pylist(), batch["right_text"].to_pylist()
        ):
            left, right = map(get_shingles, texts)
            intersection_sizes.append(len(left & right))
            union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
        pair_keys = {name: batch[name] for name in ("left", "right")}
        yield pa.record_batch(
            pair_keys | {"n_shared": intersection_sizes, "n_union": union_sizes}
        )


class JaccardJoin:
    """Prefix index of a corpus. Documents match at a Jaccard similarity of ``percent``% or more."""

    def __init__(self, docs: DataFrame, shingle_words: int = 5, percent: int = 80):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and percent must be from 1 to 100."
            )
        self._docs = docs
        self._width = shingle_words
        self._percent = percent

        blocks = Blocks.deal(to_keyed_texts(docs))
        doc_freqs = blocks.count_keys(
            lambda batch: _shingle_sets(batch, shingle_words)[0]
        )
        build_profiles = partial(_profiles, width=shingle_words, percent=percent)
        self._profiles = checkpoint_to_storage(
            blocks.map(build_profiles, _PROFILE_SCHEMA, doc_freqs)
        )

        first_aggs = (F.first(name).alias(name) for name in ("size", "prefix", "text"))
        by_digest = self._profiles.where(F.col("digest").isNotNull()).groupBy("digest")
        self._classes = checkpoint_to_storage(
            by_digest.agg(F.min("doc").alias("doc"), *first_aggs)
        )
        self._postings = self._shared_postings()

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (lowest member id)."""
        members = self._label(
            self._classes.select("digest", F.col("doc").alias("label"))
        )
        return members.select(
            "doc_id", "n_shingles", doc_id_from_key(F.col("label")).alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: their ids, ``n_shared``, ``n_union`` and ``jaccard``.

        A near-duplicate cluster has quadratically many pairs; ``components`` skips most of them.
        """
        postings = self._postings.withColumn("group", F.col("doc"))
        return self._links(checkpoint_to_storage(self._candidates(postings))).select(
            doc_id_from_key(F.col("left")).alias("left_id"),
            doc_id_from_key(F.col("right")).alias("right_id"),
            "n_shared",
            "n_union",
            (F.col("n_shared") / F.col("n_union")).alias("jaccard"),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest member id)."""
        component_id = doc_id_from_key(F.col("label")).alias("component_id")
        return self._with_components().select("doc_id", "n_shingles", component_id)

    def survivors(self) -> DataFrame:
        """Deduplicate to the row with the lowest id in each component, preserving all columns."""
        representatives = self._with_components().where(F.col("doc") == F.col("label"))
        retained_keys = checkpoint_to_storage(
            representatives.groupBy("doc").agg((F.count("*") > 1).alias("repeated"))
        )
        rows = wrap_rows_in_struct(self._docs).join(retained_keys, "doc")
        deduplicated = rows.where("repeated").dropDuplicates(["doc"])
        return rows.where("NOT repeated").unionByName(deduplicated).select("row.*")

    def _shared_postings(self) -> DataFrame:
        """Return postings for shingles in multiple class prefixes, each with candidate ``hubs``.

        One hub is the document with the shingle at the lowest position, and so the fewest rarer
        shingles. It may be only an excerpt of the documents in a large cluster, so long posting
        lists also get a second hub, sampled by hash.
        """
        entries = self._classes.select("doc", "size", F.inline("prefix"))
        entry = F.struct("position", "doc", "size", *_PARITY_FIELDS)
        entries = entries.select("shingle", "doc", entry.alias("entry"))
        sampled_hub = F.when(
            F.count("*") > _SHORT_POSTING_LIST_SIZE,
            F.min_by("entry", F.xxhash64("doc")),
        )
        shingle_stats = entries.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.array(F.min("entry"), sampled_hub).alias("hubs"),
        )
        shared = skew_aware_join(
            entries,
            checkpoint_to_storage(shingle_stats.where("holders > 1")),
            "shingle",
            ["doc"],
        )
        candidate_hubs = F.filter(
            "hubs", lambda hub: _is_candidate_pair(F.col("entry"), hub, self._percent)
        )
        return checkpoint_to_storage(shared.withColumn("hubs", candidate_hubs["doc"]))

    def _with_components(self) -> DataFrame:
        """Label components by matching classes to their hubs, then joining the remaining groups.

        This connects a near-duplicate cluster with one or two comparisons per member. Skipped
        pairs are already connected, so the components match those of the full join.
        """
        hub_pairs = self._postings.select("doc", F.explode("hubs").alias("hub"))
        hub_pairs = checkpoint_to_storage(_distinct_pairs(hub_pairs, "doc", "hub"))
        components = connected_components(self._links(hub_pairs))

        postings = self._postings.join(components.toDF("doc", "group"), "doc", "left")
        postings = postings.withColumn("group", F.coalesce("group", "doc"))
        unverified = checkpoint_to_storage(
            self._candidates(postings).join(hub_pairs, ["left", "right"], "left_anti")
        )
        if not unverified.isEmpty():
            new_edges = self._links(unverified).select("left", "right")
            components = connected_components(new_edges.union(components))

        labels = self._classes.join(components.toDF("doc", "group"), "doc", "left")
        labels = labels.select("digest", F.coalesce("group", "doc").alias("label"))
        return self._label(checkpoint_to_storage(labels))

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Join postings from different groups on shingle and return pairs that pass the filters.

        The probe side excludes the shingle's largest group, which is never joined to itself. At
        least one posting must also be ``early``: the smaller set of a similar pair matches within
        a shorter prefix.
        """
        group_sizes = postings.groupBy("shingle", "group").count().groupBy("shingle")
        largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
        multi_group = group_sizes.agg(
            largest_group, F.count("*").alias("groups")
        ).where("groups > 1")
        postings = checkpoint_to_storage(
            skew_aware_join(
                postings.drop("hubs"),
                checkpoint_to_storage(multi_group),
                "shingle",
                ["doc"],
            )
        )

        entry, percent = F.col("entry"), self._percent
        in_short_prefix = entry["position"] * (100 + percent) <= entry["size"] * (
            100 - percent
        )
        num_tiles = F.ceil(F.col("holders") / TILE_POSTINGS)
        tile = F.pmod(F.xxhash64("doc"), num_tiles)
        index_side = postings.select(
            "shingle",
            in_short_prefix.alias("early"),
            tile.alias("tile"),
            "entry",
            "group",
        )
        flags_to_probe = F.when(in_short_prefix, F.lit([True, False])).otherwise(
            F.lit([True])
        )
        probe_side = (
            postings.where(F.col("group") != F.col("largest"))
            .withColumn("early", F.explode(flags_to_probe))
            .withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .select(
                "shingle",
                "early",
                "tile",
                entry.alias("probe"),
                F.col("group").alias("own"),
            )
        )
        joined = probe_side.join(index_side, ["shingle", "early", "tile"]).where(
            (F.col("own") != F.col("group"))
            & _is_candidate_pair(F.col("probe"), entry, percent)
        )
        return _distinct_pairs(joined, "probe.doc", "entry.doc")

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Verify class pairs against their texts and keep those meeting the Jaccard threshold."""
        for side, other_side in (("left", "right"), ("right", "left")):
            texts = self._classes.select("doc", F.col("text").cast("binary"))
            pairs = skew_aware_join(
                pairs, texts.toDF(side, f"{side}_text"), side, [other_side]
            )
        schema = (
            f"left {DOC_KEY_TYPE}, right {DOC_KEY_TYPE}, n_shared long, n_union long"
        )
        overlaps = pairs.mapInArrow(partial(_overlaps, width=self._width), schema)
        return overlaps.where(
            100 * F.col("n_shared") >= self._percent * F.col("n_union")
        )

    def _label(self, labels: DataFrame) -> DataFrame:
        """Join each class's label to its members. A document with no class uses its own key."""
        rows = self._profiles.select(
            "doc", "doc_id", F.col("size").alias("n_shingles"), "digest"
        )
        rows = skew_aware_join(rows, labels, "digest", ["doc"], "left")
        return rows.withColumn("label", F.coalesce("label", "doc"))
