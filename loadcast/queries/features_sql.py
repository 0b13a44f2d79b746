"""DuckDB reference queries for :mod:`loadcast.queries.features`. PCA can't be expressed in SQL."""

from loadcast.layout import CATEGORY_COLUMNS, WEATHER_COLUMNS, hourly_columns
from loadcast.queries.shared_sql import PACKED_VALUES, TRAIN, format_each

_MIN_MAX = """if(min({0}) OVER () = max({0}) OVER (), {0} * 0,
    ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ())) AS {0}"""
_Z_SCORE = """if(min({0}) OVER () = max({0}) OVER (), {0} * 0,
    ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS {0}"""

MIN_MAX_SCALE_WEATHER = (
    f"SELECT mp_id, stat_cycle, {format_each(_MIN_MAX, WEATHER_COLUMNS)} FROM {TRAIN}"
)

Z_SCORE_SCALE_COLUMNS = f"""
SELECT mp_id, stat_cycle, {format_each(_Z_SCORE, WEATHER_COLUMNS + hourly_columns("load"))} FROM {TRAIN}
"""

SCALE_COLUMNS_JOB = f"""
SELECT mp_id, stat_cycle, {PACKED_VALUES}
FROM (
    SELECT * REPLACE ({format_each(_Z_SCORE, WEATHER_COLUMNS)}, {format_each(_MIN_MAX, hourly_columns("load") + hourly_columns("dload"))})
    FROM {TRAIN})
"""

ONE_HOT_ENCODE = f"""
WITH entries AS (
    SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest({CATEGORY_COLUMNS}) AS attribute,
        unnest([{", ".join(CATEGORY_COLUMNS)}]) AS code
    FROM meter_day_train),
named AS (
    SELECT mp_id, stat_cycle, [{format_each("concat('{0}_', {0})", CATEGORY_COLUMNS)}] AS own,
        (SELECT coalesce(list(attribute || '_' || code ORDER BY place, code), [])
            FROM entries WHERE code IS NOT NULL) AS known
    FROM meter_day_test)
SELECT mp_id, stat_cycle, [list_contains(own, entry)::INT FOR entry IN known] AS indicators,
    array_to_string([entry FOR entry IN known IF list_contains(own, entry)], ',') AS active_names
FROM named
"""
