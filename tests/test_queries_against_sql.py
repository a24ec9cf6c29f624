"""Compare SQL-expressible queries with their reference SQL on sample, edge-case and empty data."""

import pyarrow as pa
import pytest

from basketworks.queries import (
    baskets,
    catalog,
    network,
    streams,
)
from tests.support.compare import assert_same_table, connect


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0]},
        {"a": [1.0, 2.001]},
        {"a": [1.0, None]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_same_table_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"a": [1.0, 2.0]}), pa.table(other))
