"""Keyed Parquet tables with atomic writes that are safe to retry after a failure.

Plain Parquet has no keys or transactions, so each write goes to a new ``batch=...`` partition that
becomes visible only once the next numbered file in ``_commits`` references it. Partial writes are
never read, empty writes create no data files, and no file is modified or deleted. Updates and
deletes are also written as batches and merged on read, keeping the latest version of each key.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tickerloom import schemas
from tickerloom.functions.dates import utc_now
from tickerloom.operators.keys import (
    first_per_key,
    prefilter_by_keys,
    filter_new_rows,
    avoid_broadcast_if_large,
)
from tickerloom.runtime import files
from tickerloom.runtime.literals import create_literal_df
from tickerloom.runtime.scratch import cached

log = logging.getLogger(__name__)

# Compact the latest batches into one once this many are in the same tier (by write count).
FOLD_BATCHES = 8
# Recent labels retained per job. Labels differing only in a trailing number or date share a job.
LABELS_PER_JOB = 4

_APPEND = "append"
_CHANGE = "change"
_SNAPSHOT = "snapshot"
_METADATA_SCHEMA = schemas.schema(
    _deleted=BooleanType(), _hash=schemas.LONG, batch=schemas.STRING, year=schemas.INT
)
_PARTITION_EXPR = "concat_ws('/', batch, year)"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage options.

    Files are partitioned by the year of ``time_column``. ``compact_after`` is the number of writes
    that triggers a full compaction, for tables that are small relative to their update volume.
    With ``long_keys``, a hash of each key is also stored to make lookups much cheaper.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    time_column: str | None = None
    compact_after: int | None = None
    long_keys: bool = False


class _Batch(NamedTuple):
    name: str
    version: int
    kind: str
    writes: int


@dataclass(frozen=True)
class _Commit:
    """Table metadata for readers and restarted jobs. ``highest_id`` excludes the latest batch."""

    version: int
    schema: str
    history: str | None = None
    batches: Sequence[_Batch] = ()
    labels: dict[str, list[str]] = field(default_factory=dict)
    highest_id: int = 0
    note: dict = field(default_factory=dict)


def _register_batch_label(
    labels: dict[str, list[str]], label: str, batch: str
) -> dict[str, list[str]]:
    labels = labels | {label: [*labels.get(label, ()), batch]}
    job = label.rstrip("-0123456789")
    expired = [name for name in labels if name.rstrip("-0123456789") == job][
        :-LABELS_PER_JOB
    ]
    return {name: batches for name, batches in labels.items() if name not in expired}


class Table:
    """A keyed Parquet table backed by a commit log.

    Write methods create the table if needed, populate ``id`` and ``created_at`` if they are in the
    schema but missing from the input, and return the written rows read back from storage. A
    ``label`` identifies a write so that a restarted job can detect completed work. A ``note`` holds
    metadata about how the rows were produced and is committed atomically with them.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._known = _Commit(0, spec.schema.simpleString())
        self._is_pinned = False

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Pin the table version for the block. Writes fail if another job commits first."""
        self._current()
        was_pinned, self._is_pinned = self._is_pinned, True
        try:
            yield
        finally:
            self._is_pinned = was_pinned

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._current().version

    def note(self) -> dict:
        """Return the most recently committed note."""
        return self._current().note

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def is_blank(self) -> bool:
        """Return whether the table does not exist or has never been populated."""
        commit = self._current()
        return not (commit.batches or commit.history)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it from ``df``."""
        with self.pinned():
            if self.exists():
                return
            if df is None:
                self._commit()
            else:
                self.replace(df)

    def adopt(self, history: str) -> None:
        """Create the table on top of existing Parquet files, which are read in place."""
        if not self.exists():
            self._commit(history=files.qualify_path(self.spark, history))

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot, optionally from a date on. Later writes are not visible."""
        return self._read(since)

    def read_near(
        self,
        keys_df: DataFrame,
        key: tuple[str, ...] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Return a superset of the rows matching the keys in ``keys_df``, which should be cached.

        Partitions and row groups outside the key range are pruned. With ``long_keys``, full keys
        are read only from partitions that contain a matching hash.
        """
        key = key or self.spec.key
        time_column = self.spec.time_column
        min_time = F.min(time_column) if time_column in key else F.lit(since)
        key_stats = keys_df.agg(F.count("*"), min_time, F.min(key[0]), F.max(key[0]))
        key_count, since, min_key, max_key = key_stats.first()

        partitions = None
        if (
            self.spec.long_keys
            and key == self.spec.key
            and (batches := self._current().batches)
        ):
            hashes = keys_df.select(F.xxhash64(*key).alias("_hash"))
            candidates = prefilter_by_keys(
                self._scan(batches), hashes, ["_hash"], key_count
            )
            matches = (
                candidates.join(hashes, "_hash", "left_semi")
                .selectExpr(_PARTITION_EXPR)
                .distinct()
            )
            partitions = [partition for (partition,) in matches.collect()]
        in_range = F.col(key[0]).between(F.lit(min_key), F.lit(max_key))
        df = self._read(since, partitions).where(in_range)
        return prefilter_by_keys(df, keys_df, key, key_count)

    def changed_since(self, version: int | None) -> DataFrame | None:
        """Return a superset of the rows written or deleted after ``version``.

        Return None if the entire table may have changed.
        """
        new_batches = [
            batch for batch in self._current().batches if batch.version > (version or 0)
        ]
        if not version or any(batch.kind == _SNAPSHOT for batch in new_batches):
            return None
        return self._scan(new_batches).select(self.spec.schema.names)

    def has_label(self, label: str) -> bool:
        """Return whether rows were committed under ``label`` and the label has not expired."""
        return label in self._current().labels

    def read_label(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``, unless the label has expired."""
        return self._written(self._current().labels.get(label, ()))

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows. The caller must ensure their keys are unique and not already stored."""
        return self._extend(df, _APPEND, label)

    def insert_new(self, df: DataFrame, label: str = "") -> DataFrame:
        """Insert the rows whose key is not already stored. ``df`` must have unique keys."""
        with self.pinned():
            if self.is_blank():
                return self.append(df, label)
            with cached(df):
                return self.append(
                    filter_new_rows(df, self.read_near(df), self.spec.key), label
                )

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        delete: str | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Upsert rows by key. Rows matching the SQL predicate ``delete`` delete their key."""
        if delete:
            df = df.withColumn("_deleted", F.when(F.expr(delete), True))
        with self.pinned():
            kind = _APPEND if self.is_blank() and not delete else _CHANGE
            return self._extend(df, kind, label, note)

    def replace(
        self, df: DataFrame, label: str = "", note: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, without shuffling it."""
        with self.pinned():
            return self._write(df, _SNAPSHOT, label, note)

    def compact(self) -> list[str]:
        """Compact all batches into one and return the directories no longer referenced."""
        with self.pinned():
            if len(self._known.batches) > 1:
                self.replace(self._clustered(self.read()))
        in_use = {batch.name for batch in self._known.batches}.union(
            *self._known.labels.values()
        )
        batch_dirs = files.glob(self.spark, self._folder("*"))
        names = (batch_dir.rpartition("batch=")[2] for batch_dir in batch_dirs)
        candidates = (
            name for name in names if int(name.partition("_")[0]) <= self._known.version
        )
        return [self._folder(name) for name in candidates if name not in in_use]

    def _folder(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:09d}.json"

    def _current(self) -> _Commit:
        """Find the latest commit by exponential search from the cached one, without a listing."""
        version = self._known.version
        step = int(not self._is_pinned)
        while step:
            if files.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known.version:
            commit = _Commit(
                **json.loads(files.read_text(self.spark, self._commit_file(version)))
            )
            if commit.schema != self._known.schema:
                raise ValueError(f"{self.path} holds other columns: {commit.schema}.")
            self._known = replace(
                commit, batches=[_Batch(*batch) for batch in commit.batches]
            )
        return self._known

    def _commit(self, **changes: object) -> None:
        """Commit the next version, failing if a concurrent writer has already committed it."""
        if not self._known.version and files.exists(
            self.spark, f"{self.path}/_table.json"
        ):
            raise ValueError(
                f"{self.path} predates the commit log; load it into a new store."
            )
        commit = replace(self._known, version=self._known.version + 1, **changes)
        content = json.dumps(asdict(commit)).encode()
        try:
            files.write_new(self.spark, self._commit_file(commit.version), content)
        except FileExistsError as error:
            message = f"Another job wrote to {self.path} meanwhile; run this one again."
            raise RuntimeError(message) from error
        self._known = commit
        log.info("Committed version %d of %s", commit.version, self.path)

    def _files(self, batches: Sequence[str]) -> DataFrame:
        """Read the given batches, including superseded rows and metadata columns."""
        read_schema = StructType(self.spec.schema.fields + _METADATA_SCHEMA.fields)
        if not batches:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def _written(self, batches: Sequence[str]) -> DataFrame:
        return (
            self._files(batches)
            .where("_deleted IS NULL")
            .select(self.spec.schema.names)
        )

    def _scan(
        self,
        batches: Sequence[_Batch],
        since: date | None = None,
        partitions: list[str] | None = None,
        history: str | None = None,
    ) -> DataFrame:
        df = self._files([batch.name for batch in batches])
        if since:
            df = df.where(F.col("year") >= since.year)
        if partitions is not None:
            df = df.where(F.expr(_PARTITION_EXPR).isin(partitions))
        if history:
            history_df = self.spark.read.schema(self.spec.schema).parquet(history)
            df = df.unionByName(history_df, allowMissingColumns=True)
        return df.where(F.col(self.spec.time_column) >= since) if since else df

    def _read(
        self, since: date | None, partitions: list[str] | None = None
    ) -> DataFrame:
        commit = self._current()
        if not commit.version:
            raise FileNotFoundError(
                f"There is no {self.spec.name} table at {self.path}."
            )
        batches = commit.batches
        kinds = [batch.kind for batch in commit.batches]
        first_change = kinds.index(_CHANGE) if _CHANGE in kinds else len(batches)
        df = self._scan(batches[:first_change], since, partitions, commit.history)
        if first_change < len(batches):
            changes = self._scan(batches[first_change:], since, partitions)
            upserts = self._newest(changes).where(F.col("_deleted").isNull())
            df = filter_new_rows(
                df, avoid_broadcast_if_large(changes), self.spec.key
            ).unionByName(upserts)
        return df.select(self.spec.schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.spec.key, F.desc("batch"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the first key column to avoid small files. Spark splits skewed keys."""
        return df.hint("rebalance", self.spec.key[0])

    def _extend(
        self, df: DataFrame, kind: str, label: str, note: dict | None = None
    ) -> DataFrame:
        with self.pinned():
            written_df = self._write(self._clustered(df), kind, label, note)
            self._fold()
        return written_df

    def _fold(self) -> None:
        """Auto-compact batches, merging only within a tier to limit write amplification."""
        total_writes = sum(batch.writes for batch in self._known.batches)
        if self.spec.compact_after and total_writes >= self.spec.compact_after:
            self.replace(self._clustered(self.read()))
        while len(candidates := self._known.batches[-FOLD_BATCHES:]) == FOLD_BATCHES:
            kinds = {batch.kind for batch in candidates}
            if _SNAPSHOT in kinds or candidates[0].writes > candidates[-1].writes:
                return
            df = self._scan(candidates)
            kind = _CHANGE if _CHANGE in kinds else _APPEND
            merged_df = self._newest(df) if kind == _CHANGE else df
            self._write(self._clustered(merged_df), kind, folds=candidates)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str = "",
        note: dict | None = None,
        folds: Sequence[_Batch] = (),
    ) -> DataFrame:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}."
            )
        base, highest_id = self._known, self._highest_id()
        batch_name = f"{base.version + 1:09d}_{uuid.uuid4().hex[:8]}"
        self._write_files(self._with_audit_columns(df, highest_id), batch_name)

        note = base.note if note is None else note
        if not files.exists(self.spark, self._folder(batch_name)):
            if kind != _SNAPSHOT:
                if note != base.note or not base.version:
                    self._commit(note=note)
                return self._written([])
            files.write_new(self.spark, f"{self._folder(batch_name)}/_EMPTY", b"")
        batch = _Batch(
            batch_name, base.version + 1, kind, sum(old.writes for old in folds) or 1
        )
        retained_batches = [
            old for old in base.batches if kind != _SNAPSHOT and old not in folds
        ]
        self._commit(
            history=None if kind == _SNAPSHOT else base.history,
            batches=[*retained_batches, batch],
            labels=(
                _register_batch_label(base.labels, label, batch_name)
                if label
                else base.labels
            ),
            highest_id=highest_id,
            note=note,
        )
        return self._written([batch_name])

    def _write_files(self, df: DataFrame, batch: str) -> None:
        time_column = self.spec.time_column
        partition_cols = {"year": F.year(time_column)} if time_column else {}
        hash_cols = {"_hash": F.xxhash64(*self.spec.key)} if self.spec.long_keys else {}
        exprs = [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()})" for c in self.spec.schema
        ]
        if "_deleted" in df.columns:
            exprs.append("_deleted")
        # Add the batch column after sorting, because the writer drops a sort involving a constant.
        (
            df.selectExpr(*exprs)
            .withColumns(partition_cols | hash_cols)
            .sortWithinPartitions(*partition_cols, *self.spec.key)
            .withColumn("batch", F.lit(batch))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(self.path, mode="append", partitionBy=["batch", *partition_cols])
        )

    def _highest_id(self) -> int:
        """Return the ID high-water mark. Commits record it, so only the latest batch is scanned."""
        if "id" not in self.spec.schema.names or self.is_blank():
            return 0
        batches = self._known.batches
        df = self._scan(batches[-1:]) if batches else self.read()
        return max(self._known.highest_id, df.agg(F.max("id")).first()[0] or 0)

    def _with_audit_columns(self, df: DataFrame, highest_id: int) -> DataFrame:
        """Add ``created_at`` and ``id`` if missing. IDs increase across loads, with gaps."""
        columns = self.spec.schema.names
        if "created_at" in columns and "created_at" not in df.columns:
            df = df.withColumn("created_at", utc_now())
        if "id" not in columns:
            return df
        new_id = F.monotonically_increasing_id() + (highest_id + 1)
        return df.withColumn(
            "id", F.coalesce("id", new_id) if "id" in df.columns else new_id
        )
