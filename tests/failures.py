"""Fault injection helpers that simulate job crashes and corrupt data files."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tickerloom.runtime import files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before_commit(
    table_name: str, raised: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Inject a crash between writing and committing the table's rows; assert the block raises."""
    original_write_new = files.write_new

    def write_or_crash(spark, location: str, content: bytes) -> None:
        if f"/{table_name}/_commits/" in location and json.loads(content)["batches"]:
            raise SimulatedCrash(location)
        original_write_new(spark, location, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raised, match=table_name):
        patch.setattr(files, "write_new", write_or_crash)
        yield


def corrupt_year_partition(table_dir: str, year: int) -> None:
    """Corrupt every Parquet file in a test table's year partition so that reading it fails."""
    paths = list(Path(table_dir).glob(f"batch=*/year={year}/*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)
