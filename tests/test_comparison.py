"""Test that the shared assert_same_table helper detects mismatches."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.000001]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b"], "value": [1.0, math.nan]},
        {"key": ["a", "c"], "value": [1.0, 2.0]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_raises_on_mismatched_tables(other):
    result = pa.table({"key": ["b", "a"], "value": [2.0, 1.0]})
    assert_same_table(result, pa.table({"key": ["a", "b"], "value": [1.0, 2.0]}))
    with pytest.raises(AssertionError):
        assert_same_table(result, pa.table(other))
