"""DuckDB reference queries for :mod:`loadcast.queries.history`."""

from loadcast.layout import HOURS
from loadcast.queries.shared_sql import (
    HAS_FEATURES,
    LOAD_SOURCES,
    TEST,
    TRAIN,
    WITH_SEQUENTIAL_FENCES,
    format_each,
    load_history_sql,
    labelled,
    observations_sql,
    repaired_rows_sql,
    repaired_hours_sql,
    settled,
)

_WITH_DEDUPLICATED = f"WITH meter_days AS MATERIALIZED {settled(TRAIN)}"

IMPUTE_AND_LABEL = f"SELECT * FROM {labelled(settled(TRAIN))}"

REPAIR_LOAD_CURVES = f"SELECT * FROM {repaired_rows_sql(settled(TRAIN))}"

REDATE_LAG_BLOCKS = " UNION ALL ".join(
    f"""SELECT mp_id, stat_date, '{source}' AS source, stat_date - {lag} AS reading_date,
        {format_each(block + "{0} AS load{0}", HOURS)}
    FROM {TRAIN} WHERE stat_date IS NOT NULL"""
    for source, block, lag in LOAD_SOURCES
)

RECONSTRUCT_LOAD_HISTORY = f"""
{_WITH_DEDUPLICATED}
SELECT mp_id, reading_date, {format_each("max(value) FILTER (hour_no = {0}) AS load{0}", HOURS)},
    {format_each("count_if(source = '{0}')::INT AS n_{0}", ["own", "month", "week", "day"])}
FROM {load_history_sql("meter_days")} GROUP BY mp_id, reading_date
"""

REBUILD_LAG_BLOCKS = f"""
WITH meter_days AS MATERIALIZED {settled(f"({TRAIN} UNION ALL {TEST})")}
SELECT own.mp_id, own.stat_date,
    [{format_each("own.load{0}", HOURS)}] AS load_curve, [{format_each("d.load{0}", HOURS)}] AS dload_curve,
    [{format_each("w.load{0}", HOURS)}] AS wload_curve, [{format_each("m.load{0}", HOURS)}] AS mload_curve
FROM meter_days own
LEFT JOIN meter_days d ON d.mp_id = own.mp_id AND d.stat_date = own.stat_date - 1
LEFT JOIN meter_days w ON w.mp_id = own.mp_id AND w.stat_date = own.stat_date - 7
LEFT JOIN meter_days m ON m.mp_id = own.mp_id AND m.stat_date = own.stat_date - 31
"""

LAG_COPY_DISAGREEMENT = f"""
{_WITH_DEDUPLICATED}, seen AS MATERIALIZED {observations_sql("meter_days")}
SELECT mp_id, copied.source, count(*) AS n_pairs,
    count(*) FILTER (own.value != copied.value) AS n_different,
    avg(abs(own.value - copied.value)) AS mean_abs_diff,
    max(abs(own.value - copied.value)) AS max_abs_diff
FROM seen own JOIN seen copied USING (mp_id, reading_date, hour_no)
WHERE own.source = 'own' AND copied.source != 'own' GROUP BY ALL
"""

MISSING_DAY_GAPS = f"""
{_WITH_DEDUPLICATED},
gaps AS (
    SELECT mp_id, stat_date + 1 AS gap_start,
        lead(stat_date) OVER (PARTITION BY mp_id ORDER BY stat_date) - 1 AS gap_end
    FROM meter_days QUALIFY gap_end >= gap_start),
whole AS (
    SELECT mp_id, reading_date FROM {load_history_sql("meter_days")} GROUP BY ALL HAVING count(*) = 24)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS n_days, count(reading_date)::INT AS n_restorable
FROM gaps LEFT JOIN whole
    ON whole.mp_id = gaps.mp_id AND reading_date BETWEEN gap_start AND gap_end
GROUP BY ALL
"""

LOOKAHEAD_AUDIT = f"""
SELECT mp_id, stat_date, max(greatest(dload_from, load_from)) AS features_known,
    max(tload_from) AS labels_known,
    sum((dload_from > stat_date)::INT + (load_from > stat_date)::INT)::INT AS n_future_cells
FROM {repaired_hours_sql(settled(TRAIN))}
GROUP BY mp_id, stat_date HAVING {HAS_FEATURES} AND count(tload) = 24
"""

AREA_HOURLY_LOAD = f"""
{WITH_SEQUENTIAL_FENCES}
SELECT area_no, stat_date, hour_no, count(*) AS n_meters, count(load) AS n_values,
    sum(load) AS total_load
FROM {repaired_hours_sql(settled("cleaned"))} GROUP BY ALL
"""
