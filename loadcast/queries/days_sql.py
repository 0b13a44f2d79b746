"""DuckDB statements for :mod:`loadcast.queries.days`."""

from loadcast.queries.shared_sql import TRAIN

READING_DAY_KEYS = f"""
SELECT mp_id, stat_cycle, stat_date, epoch(stat_date) AS epoch_seconds,
    mp_id || ',' || strftime(stat_date, '%Y-%m-%d') AS meter_day_key
FROM {TRAIN}
"""

SHIFT_DAYS_AND_WEEKS = f"""
SELECT mp_id, stat_cycle,
    strftime(stat_date - 1, '%Y/%m/%d') AS day_before,
    strftime(stat_date + 1, '%Y/%m/%d') AS day_after,
    strftime(stat_date - 7, '%Y/%m/%d') AS week_before,
    strftime(stat_date + 7, '%Y/%m/%d') AS week_after
FROM {TRAIN}
"""

SHIFT_MONTHS = f"""
SELECT mp_id, stat_cycle,
    strftime(stat_date - INTERVAL 1 MONTH, '%Y/%-m/%-d') AS month_before,
    strftime(stat_date + INTERVAL 1 MONTH, '%Y/%-m/%-d') AS month_after
FROM {TRAIN}
"""
