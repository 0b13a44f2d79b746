"""DuckDB reference queries for :mod:`loadcast.queries.store`."""

from loadcast.layout import CATEGORY_COLUMNS, LABELLED_CURVES, MEASURE_COLUMNS
from loadcast.queries.shared_sql import (
    DAY_VALUES,
    FEED,
    PACKED_VALUES,
    TRAIN,
    merge_deliveries_sql,
    format_each,
    labelled,
    settled,
)

_MERGED = f"""(
    SELECT mp_id, stat_date,
        CASE WHEN fed.mp_id IS NULL THEN 'store' WHEN kept.mp_id IS NULL THEN 'feed' ELSE 'both' END
            AS origin,
        {format_each("coalesce(fed.{0}, kept.{0}) AS {0}", CATEGORY_COLUMNS + MEASURE_COLUMNS)}
    FROM {settled(TRAIN)} kept FULL JOIN {merge_deliveries_sql(FEED)} fed USING (mp_id, stat_date))"""

_CELLS = f"flatten([[{DAY_VALUES}], {', '.join(LABELLED_CURVES)}])"

UPSERT_FEED_INTO_STORE = (
    f"SELECT mp_id, stat_date, origin, {PACKED_VALUES} FROM {_MERGED}"
)

REFRESH_LABELS_AFTER_LATE_ROWS = f"""
WITH earlier AS (SELECT mp_id, stat_date, {_CELLS} AS old_cells FROM {labelled(settled(TRAIN))}),
later AS (SELECT *, {_CELLS} AS new_cells FROM {labelled(_MERGED)})
SELECT mp_id, stat_date, if(old_cells IS NULL, 'insert', 'update') AS change,
    if(old_cells IS NULL, NULL,
        len([i FOR i IN range(1, 81) IF old_cells[i] IS DISTINCT FROM new_cells[i]])
    )::INT AS n_changed_cells,
    {DAY_VALUES}, {", ".join(LABELLED_CURVES)}
FROM later LEFT JOIN earlier USING (mp_id, stat_date)
WHERE n_changed_cells IS DISTINCT FROM 0
"""

BACKFILL_LABELLED_DAYS = f"""
SELECT stat_date, count(*) AS n_rows,
    {format_each("sum(list_sum({0}_curve)) AS {0}_sum", ["dload", "load", "tload"])}
FROM {labelled(settled(TRAIN))} GROUP BY stat_date
"""
