"""Helpers for comparing results against DuckDB and NumPy references."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcast.sources.tables import TABLE_COLUMNS, table_path


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for table in TABLE_COLUMNS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.sql(statement).to_arrow_table()


def to_matrix(column):
    """Convert a list column to a matrix, replacing nulls with NaN."""
    return np.array(column.to_pylist(), dtype=float)


def sort_by_meter_day(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.sort_by([("mp_id", "ascending"), ("stat_date", "ascending")])


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    if len(actual):
        pd.testing.assert_frame_equal(
            _to_sorted_pandas(actual),
            _to_sorted_pandas(expected),
            rtol=1e-9,
            atol=1e-10,
        )


def list_data_files(table_dir):
    """Return the relative paths of a table's Parquet files, which change on every rewrite."""
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).rglob("*=*/*.parquet")
    }


def _to_sorted_pandas(table):
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type) and pa.types.is_string(column.type.value_type):
            columns[name] = list(map(repr, column.to_pylist()))
        elif pa.types.is_list(column.type):
            values = column.combine_chunks().flatten()
            assert not any(
                value != value for value in values.to_pylist()
            ), f"NaN in {name}"
            columns |= {
                f"{name}[{index}]": elements
                for index, elements in enumerate(to_matrix(column).T)
            }
        else:
            columns[name] = column.to_pandas()
            assert columns[name].isna().sum() == column.null_count, f"NaN in {name}"
    pdf = pd.DataFrame(columns)
    return pdf.loc[pdf.round(7).sort_values(list(pdf)).index].reset_index(drop=True)
