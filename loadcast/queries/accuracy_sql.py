"""DuckDB statements for :mod:`loadcast.queries.accuracy`."""

from loadcast.layout import CATEGORY_COLUMNS, hourly_columns
from loadcast.queries.shared_sql import (
    LATEST_FORECASTS,
    ERROR_METRICS,
    TEST,
    format_each,
    observations_sql,
    forecast_pairs_sql,
    settled,
)

FORECAST_PAIRS = forecast_pairs_sql(settled(TEST))

ATTACH_FORECASTS = f"""
SELECT r.mp_id, stat_cycle, forecaster, forecast_id, {", ".join(hourly_columns("load") + hourly_columns("fc"))}
FROM {TEST} r LEFT JOIN {LATEST_FORECASTS} f ON f.mp_id = r.mp_id AND f.target_day = r.stat_date
"""

FORECAST_ERRORS_BY_HOUR = (
    f"SELECT forecaster, hour_no, {ERROR_METRICS} FROM {FORECAST_PAIRS} GROUP BY ALL"
)

FORECAST_ERROR_REPORT = f"""
SELECT forecaster, count(*)::INT AS n_hours, sum(n_pairs)::BIGINT AS n_pairs,
    avg(rmse) AS avg_rmse, avg(mae) AS avg_mae
FROM ({FORECAST_ERRORS_BY_HOUR}) GROUP BY forecaster
"""

FORECAST_ERRORS_BY_SEGMENT = f"""
SELECT forecaster, attribute, code, {ERROR_METRICS}
FROM (
    SELECT *, unnest({[*CATEGORY_COLUMNS, "all"]}) AS attribute,
        unnest([{format_each("coalesce({0}::VARCHAR, 'missing')", CATEGORY_COLUMNS)}, 'all']) AS code
    FROM {FORECAST_PAIRS})
GROUP BY ALL
"""

AREA_FORECAST_TOTALS = f"""
SELECT forecaster, area_no, target_day, hour_no, count(*) AS n_meters,
    sum(forecast) AS forecast_total, sum(actual) AS actual_total
FROM {FORECAST_PAIRS} GROUP BY ALL
"""

WORST_FORECAST_METERS = f"""
SELECT forecaster,
    (row_number() OVER (PARTITION BY forecaster ORDER BY mae DESC, mp_id))::INT AS position,
    mp_id, n_pairs, mae, rmse
FROM (SELECT forecaster, mp_id, {ERROR_METRICS} FROM {FORECAST_PAIRS} GROUP BY ALL)
QUALIFY position <= 20
"""

BASELINE_FORECAST_ERRORS = f"""
WITH meter_days AS MATERIALIZED {settled(TEST)},
seen AS MATERIALIZED (SELECT * FROM {observations_sql("meter_days")} WHERE value >= 0)
SELECT baseline, hour_no, {ERROR_METRICS}
FROM (
    SELECT copied.source AS baseline, hour_no, copied.value AS forecast, own.value AS actual
    FROM seen own JOIN seen copied USING (mp_id, stat_date, hour_no)
    WHERE own.source = 'own' AND copied.source != 'own')
GROUP BY ALL
"""
