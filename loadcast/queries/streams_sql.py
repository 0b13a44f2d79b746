"""DuckDB reference queries for the final results of :mod:`loadcast.queries.streams`."""

from loadcast.operators.fences import FENCED_COLUMNS
from loadcast.queries.shared_sql import (
    ALL_ZERO,
    ERROR_METRICS,
    FEED,
    FLAT_VALUES,
    IS_OUTLIER,
    PACKED_VALUES,
    WITH_SEQUENTIAL_FENCES,
    cells,
    merge_deliveries_sql,
    labelled,
    forecast_pairs_sql,
)

STREAM_DROP_DUPLICATES = f"""
SELECT mp_id, stat_cycle, {PACKED_VALUES}
FROM (SELECT DISTINCT mp_id, stat_cycle, {FLAT_VALUES} FROM {FEED})
"""

STREAM_UPSERT_METER_DAYS = f"""
SELECT mp_id, stat_date, last_delivery_id, {PACKED_VALUES} FROM {merge_deliveries_sql(FEED)}
"""

STREAM_OUTLIER_SCREEN = f"""
{WITH_SEQUENTIAL_FENCES},
deliveries AS MATERIALIZED (SELECT DISTINCT * FROM {FEED}),
breaches AS (
    SELECT delivery_id, arg_min(column_name, step) AS bad_column, arg_min(value, step) AS bad_value
    FROM {cells("deliveries", FENCED_COLUMNS, "delivery_id")} JOIN fences USING (step, column_name)
    WHERE {IS_OUTLIER} GROUP BY delivery_id)
SELECT delivery_id, mp_id, stat_cycle,
    CASE WHEN bad_column IS NOT NULL THEN 'outlier' WHEN {ALL_ZERO} THEN 'all_zero' ELSE 'ok' END
        AS verdict,
    bad_column, bad_value
FROM deliveries LEFT JOIN breaches USING (delivery_id)
"""

STREAM_NEXT_DAY_LABELS = f"SELECT * FROM {labelled(merge_deliveries_sql(FEED))}"

STREAM_FORECAST_ERRORS = f"""
SELECT forecaster, target_day, {ERROR_METRICS} FROM {forecast_pairs_sql(merge_deliveries_sql(FEED))} GROUP BY ALL
"""

STREAM_ARRIVAL_REPORT = f"""
SELECT stat_date, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT mp_id) AS n_meters,
    count(DISTINCT mp_id) FILTER (received_at::DATE - stat_date <= 1) AS n_meters_in_time,
    max(received_at::DATE - stat_date)::INT AS max_delay_days
FROM {FEED} WHERE stat_date IS NOT NULL GROUP BY stat_date
"""
