"""DuckDB reference queries for :mod:`loadcast.queries.quality`."""

from loadcast.layout import CATEGORY_COLUMNS, KNOWN_CATEGORY_CODES, MEASURE_COLUMNS
from loadcast.operators.fences import FENCED_COLUMNS
from loadcast.queries.shared_sql import (
    FLAT_VALUES,
    PACKED_VALUES,
    QUARTILES,
    TEST,
    TRAIN,
    WITH_SEQUENTIAL_FENCES,
    cells,
    format_each,
)

COLUMN_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM {cells(TRAIN, MEASURE_COLUMNS)} GROUP BY column_name
"""

COLUMN_QUARTILES = f"""
SELECT column_name, count(value) AS n_values, {QUARTILES}, q3 - q1 AS iqr
FROM {cells(TRAIN, MEASURE_COLUMNS)} GROUP BY column_name
"""

_LISTED_CODE_VALUES = ", ".join(
    f"('{name}', '{code}')"
    for name in CATEGORY_COLUMNS
    for code in KNOWN_CATEGORY_CODES[name]
)

CATEGORY_CODE_AUDIT = f"""
WITH used AS (
    SELECT mp_id, file, unnest({CATEGORY_COLUMNS}) AS attribute,
        unnest([{format_each("coalesce({0}::VARCHAR, 'missing')", CATEGORY_COLUMNS)}]) AS code
    FROM (SELECT *, 'train' AS file FROM meter_day_train
        UNION ALL SELECT *, 'test' FROM meter_day_test))
SELECT attribute, code, bool_or(known.code IS NOT NULL) AS listed,
    count(*) FILTER (file = 'train') AS n_train, count(*) FILTER (file = 'test') AS n_test,
    count(DISTINCT mp_id) AS n_meters
FROM used FULL JOIN (VALUES {_LISTED_CODE_VALUES}) known(attribute, code) USING (attribute, code)
GROUP BY ALL
"""

SCORING_DRIFT_REPORT = f"""
{WITH_SEQUENTIAL_FENCES}
SELECT column_name, any_value(train_median) AS train_median, median(value) AS test_median,
    count(value) AS n_test_values, count(*) FILTER (value < lower_fence) AS n_below,
    count(*) FILTER (value > upper_fence) AS n_above
FROM fences
JOIN (SELECT column_name, median(value) AS train_median FROM fenced GROUP BY ALL)
    USING (column_name)
LEFT JOIN {cells(TEST, FENCED_COLUMNS)} USING (column_name)
GROUP BY column_name
"""

DROP_DUPLICATE_ROWS = f"""
SELECT mp_id, stat_cycle, {PACKED_VALUES}, count(*) AS n_copies
FROM {TRAIN} GROUP BY mp_id, stat_cycle, {FLAT_VALUES}
"""

RESOLVE_CONFLICTING_ROWS = f"""
SELECT mp_id, stat_date, (sum(n_copies) OVER meter_day)::BIGINT AS n_rows,
    count(*) OVER meter_day AS n_versions, {PACKED_VALUES}
FROM (
    SELECT mp_id, stat_date, {FLAT_VALUES}, count(*) AS n_copies
    FROM {TRAIN} WHERE stat_date IS NOT NULL GROUP BY ALL)
WINDOW meter_day AS (PARTITION BY mp_id, stat_date)
QUALIFY row_number() OVER (
    PARTITION BY mp_id, stat_date
    ORDER BY list_count([{FLAT_VALUES}]) DESC, {format_each("{0} NULLS LAST", CATEGORY_COLUMNS + MEASURE_COLUMNS)}) = 1
"""
