"""DuckDB statements for :mod:`loadcast.queries.cleaning`."""

from loadcast.layout import hourly_columns
from loadcast.operators.fences import FENCED_COLUMNS
from loadcast.queries.shared_sql import (
    ALL_ZERO,
    FLAT_VALUES,
    FENCE_BOUNDS,
    IS_OUTLIER,
    PACKED_VALUES,
    QUARTILES,
    TRAIN,
    WITH_SEQUENTIAL_FENCES,
    cells,
    labelled,
    settled,
)

SEQUENTIAL_FENCES = f"""
{WITH_SEQUENTIAL_FENCES}
SELECT *, (SELECT count(*) FROM judged WHERE dropped_at = step) AS n_dropped FROM fences
"""

CLEAN_READINGS = (
    f"{WITH_SEQUENTIAL_FENCES} SELECT mp_id, stat_cycle, {PACKED_VALUES} FROM cleaned"
)

SINGLE_PASS_OUTLIER_FILTER = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {TRAIN}),
fenced AS MATERIALIZED {cells("numbered", FENCED_COLUMNS, "row_no")},
fences AS (SELECT step, {QUARTILES}, {FENCE_BOUNDS} FROM fenced GROUP BY step)
SELECT mp_id, stat_cycle, {PACKED_VALUES} FROM numbered
WHERE NOT {ALL_ZERO}
    AND row_no NOT IN (SELECT row_no FROM fenced JOIN fences USING (step) WHERE {IS_OUTLIER})
"""

PER_METER_FENCES = f"""
WITH readings AS MATERIALIZED {cells(TRAIN, hourly_columns("load"))},
fences AS (
    SELECT mp_id, count(value) AS n_values, {QUARTILES}, {FENCE_BOUNDS} FROM readings GROUP BY mp_id)
SELECT fences.*, count(*) FILTER (value < lower_fence) AS n_low,
    count(*) FILTER (value > upper_fence) AS n_high
FROM fences JOIN readings USING (mp_id) GROUP BY ALL
"""

METER_REJECTION_REPORT = f"""
{WITH_SEQUENTIAL_FENCES},
charged AS (
    SELECT mp_id, first(column_name ORDER BY n DESC, step) AS top_column
    FROM (SELECT mp_id, dropped_at AS step, count(*) AS n FROM judged GROUP BY ALL)
    JOIN fences USING (step) GROUP BY mp_id)
SELECT mp_id, count(*) AS n_rows, count(dropped_at) AS n_outlier,
    count(*) FILTER (dropped_at IS NULL AND all_zero) AS n_all_zero,
    count(*) FILTER (dropped_at IS NULL AND NOT all_zero) AS n_kept, top_column
FROM judged LEFT JOIN charged USING (mp_id) GROUP BY mp_id, top_column
"""

_STAGES = {
    "raw": "judged",
    "within_fences": "judged WHERE dropped_at IS NULL",
    "not_all_zero": "cleaned",
    "readable_day": "readable",
    "distinct": f"(SELECT DISTINCT mp_id, stat_date, {FLAT_VALUES} FROM readable)",
    "no_conflict": settled("readable"),
    "complete": labelled(settled("readable")),
}
_STAGE_COUNTS = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows,
        count(DISTINCT mp_id) AS n_meters FROM {relation}"""
    for stage_no, (stage, relation) in enumerate(_STAGES.items(), start=1)
)

PREPARATION_FUNNEL = f"""
{WITH_SEQUENTIAL_FENCES},
readable AS (SELECT * FROM cleaned WHERE stat_date IS NOT NULL)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed
FROM ({_STAGE_COUNTS})
"""
