"""Tests that compare each query with its reference SQL on typical and edge-case data."""

import pyarrow as pa
import pytest

from hostmetrics.catalog import QUERIES
from hostmetrics.definitions import has_sql_definition
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if has_sql_definition(name)]
)
def test_query_matches_reference_sql(query, result, data_dir):
    assert result.num_rows > 0
    assert_same_rows(result, run_reference_query(query, data_dir))


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(query, result):
    assert result.num_rows == {"usage_heatmap": 720, "threshold_tradeoffs": 101}.get(
        query, 0
    )


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", "b"], "usage": [1.0, 2.000001]},
        {"name": ["a", "b"], "usage": [1.0, None]},
        {"name": ["b", "a"], "usage": [1.0, 2.0]},
        {"name": ["a", None], "usage": [1.0, 2.0]},
        {"name": ["a", "b"], "usage": [1, 2]},
        {"name": ["a", "b", "b"], "usage": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"name": ["a", "b"], "usage": [1.0, 2.0]}), pa.table(other)
        )
