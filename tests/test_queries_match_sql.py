"""Test that each query with a DuckDB reference statement returns the same rows as that statement."""

from importlib import import_module

import pytest

from loadcast.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert len(expected)
    assert_same_rows(all_queries()[name](spark, data_dir), expected)
