"""DuckDB reference queries for :mod:`loadcast.queries.forecasting`, where SQL can fit the model."""

from loadcast.operators.fences import FENCED_COLUMNS
from loadcast.queries.shared_sql import (
    ALL_ZERO,
    HAS_FEATURES,
    HOUR_NO,
    IS_OUTLIER,
    TEST,
    WITH_SEQUENTIAL_FENCES,
    cells,
    labelled,
    repaired_rows_sql,
    settled,
)

_HOURLY_COLUMNS = f"mp_id, stat_date, {HOUR_NO}, unnest(load_curve) AS today, unnest(tload_curve) AS actual"

# Adds the ``training`` and ``scoring`` CTEs: preprocessed rows before scaling and encoding.
WITH_LABELLED_FILES = f"""
{WITH_SEQUENTIAL_FENCES},
test_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {TEST}),
test_cleaned AS (
    SELECT * FROM test_rows WHERE NOT {ALL_ZERO} AND row_no NOT IN (
        SELECT row_no FROM {cells("test_rows", FENCED_COLUMNS, "row_no")}
        JOIN fences USING (step) WHERE {IS_OUTLIER})),
training AS {labelled(settled("cleaned"))},
scoring AS {repaired_rows_sql(settled("test_cleaned"), HAS_FEATURES)}
"""

PER_METER_LINEAR_FORECAST = f"""
{WITH_LABELLED_FILES},
lines AS (
    SELECT mp_id, hour_no, count(*) AS n, count(DISTINCT today) > 1 AS varies,
        regr_intercept(actual, today) AS intercept, regr_slope(actual, today) AS slope
    FROM (SELECT {_HOURLY_COLUMNS} FROM training) GROUP BY mp_id, hour_no)
SELECT mp_id, stat_date, hour_no, coalesce(n, 0) AS n_train, coalesce(varies, false) AS fitted,
    actual, if(varies, intercept + slope * today, today) AS forecast
FROM (SELECT {_HOURLY_COLUMNS} FROM scoring) LEFT JOIN lines USING (mp_id, hour_no)
"""
