"""Shared SQL fragments for the DuckDB reference queries that reproduce the Spark results.

The queries favour simple formulations, mostly self-joins, so that they validate the Spark plans
independently. They expect each input table to be registered as a view of the same name. The
functions here take relations as SQL text and return a parenthesised subquery or a column list.
"""

from collections.abc import Iterable

from loadcast.layout import (
    LOAD_BLOCKS,
    CATEGORY_COLUMNS,
    HOURS,
    LOAD_COLUMNS,
    MEASURE_COLUMNS,
    WEATHER_COLUMNS,
    hourly_columns,
)
from loadcast.operators.fences import FENCED_COLUMNS


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format the template with each item as ``{0}`` and join the results."""
    return separator.join(template.format(item) for item in items)


def curves(blocks: Iterable[str]) -> str:
    """Pack each block's hourly columns into a ``<block>_curve`` list column."""
    return ", ".join(
        f"[{', '.join(hourly_columns(block))}] AS {block}_curve" for block in blocks
    )


def parse_date_sql(date_expr: str) -> str:
    """Parse a string expression as a date, yielding null if it is invalid."""
    pattern = "^ *((19|20)[0-9]{2}[/-][0-9]{1,2}[/-][0-9]{1,2})( |$)"
    extracted_date = f"regexp_extract({date_expr}, '{pattern}', 1)"
    return f"try_strptime(replace({extracted_date}, '-', '/'), '%Y/%m/%d')::DATE"


def finite_rows_sql(table: str) -> str:
    """Replace NaN and infinite measures in a meter-day table with null and add ``stat_date``."""
    finite_exprs = format_each(
        "CASE WHEN isfinite({0}) THEN {0} END AS {0}", MEASURE_COLUMNS
    )
    return f"(SELECT * REPLACE ({finite_exprs}), {parse_date_sql('stat_cycle')} AS stat_date FROM {table})"


def cells(relation: str, columns: list[str], id_column: str = "mp_id") -> str:
    """Unpivot ``columns`` into rows of ``step`` (1-based position), ``column_name`` and ``value``."""
    return f"""(
        SELECT {id_column}, unnest(range(1, {len(columns) + 1}))::INT AS step,
            unnest({columns}) AS column_name, unnest([{", ".join(columns)}]) AS value
        FROM {relation})"""


def settled(relation: str) -> str:
    """Deduplicate meter-days, dropping those with an invalid date or conflicting rows."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT mp_id, stat_date, {FLAT_VALUES} FROM {relation})
        WHERE stat_date IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY mp_id, stat_date) = 1)"""


def observations_sql(relation: str) -> str:
    """Unpivot non-null hourly loads and lagged copies, with reading date and source ``priority``."""
    source_queries = [
        f"""SELECT mp_id, stat_date, '{source}' AS source, {priority} AS priority,
            stat_date - {lag} AS reading_date, {HOUR_NO}, {unnest_block_sql(block)} AS value
        FROM {relation}""" for priority, (source, block, lag) in enumerate(LOAD_SOURCES)
    ]
    return f"(SELECT * FROM ({' UNION ALL '.join(source_queries)}) WHERE value IS NOT NULL)"


def load_history_sql(relation: str) -> str:
    """Select the highest-priority observation for each meter, reading date and hour."""
    return f"""(
        SELECT * FROM {observations_sql(relation)}
        QUALIFY row_number() OVER (
            PARTITION BY mp_id, reading_date, hour_no ORDER BY priority) = 1)"""


def unnest_block_sql(block: str) -> str:
    """Unnest a block's hourly columns into rows. Select this alongside ``HOUR_NO``."""
    return f"unnest([{', '.join(hourly_columns(block))}])"


def repaired_hours_sql(relation: str) -> str:
    """Select the three imputed loads and their source dates for each hour of each deduplicated row."""
    joins = " ".join(
        f"""LEFT JOIN known {alias} ON {alias}.mp_id = own.mp_id AND {alias}.hour_no = own.hour_no
            AND {alias}.reading_date = own.stat_date + {day_offset}"""
        for alias, day_offset in [("yesterday", -1), ("today", 0), ("tomorrow", 1)]
    )
    return f"""(
        WITH given AS MATERIALIZED (FROM {relation}), known AS MATERIALIZED {load_history_sql("given")}
        SELECT own.* EXCLUDE (copied), coalesce(own.copied, yesterday.value) AS dload,
            today.value AS load, tomorrow.value AS tload,
            if(own.copied IS NULL, yesterday.stat_date, own.stat_date) AS dload_from,
            today.stat_date AS load_from, tomorrow.stat_date AS tload_from
        FROM (
            SELECT mp_id, stat_date, {DAY_VALUES}, {HOUR_NO}, {unnest_block_sql("dload")} AS copied
            FROM given) own
        {joins})"""


def repaired_rows_sql(relation: str, having: str = "true") -> str:
    """Build the three imputed load curves for each deduplicated row, filtered by ``having``."""
    return f"""(
        SELECT mp_id, stat_date, {DAY_VALUES},
            {format_each("list({0} ORDER BY hour_no) AS {0}_curve", ["dload", "load", "tload"])}
        FROM {repaired_hours_sql(relation)} GROUP BY mp_id, stat_date, {DAY_VALUES} HAVING {having})"""


def labelled(relation: str) -> str:
    """Select the rows with no missing load, label or weather values after imputation."""
    return repaired_rows_sql(relation, f"{HAS_FEATURES} AND count(tload) = 24")


def merge_deliveries_sql(deliveries: str) -> str:
    """Merge deliveries with valid dates per meter-day, taking each column's latest non-null value."""
    latest_template = "first({0} ORDER BY received_at DESC, delivery_id DESC)"
    return f"""(
        SELECT mp_id, stat_date, {latest_template.format("delivery_id")} AS last_delivery_id,
            {format_each(latest_template + " FILTER ({0} IS NOT NULL) AS {0}", CATEGORY_COLUMNS + MEASURE_COLUMNS)}
        FROM {deliveries} WHERE stat_date IS NOT NULL GROUP BY mp_id, stat_date)"""


def forecast_pairs_sql(actuals: str) -> str:
    """Join the latest external forecasts to non-negative actuals by meter, day and hour."""
    return f"""(
        SELECT * FROM (
            SELECT forecaster, a.mp_id, target_day, {", ".join(CATEGORY_COLUMNS)}, {HOUR_NO},
                {unnest_block_sql("fc")} AS forecast, {unnest_block_sql("load")} AS actual
            FROM {actuals} a JOIN {LATEST_FORECASTS} f
                ON f.mp_id = a.mp_id AND f.target_day = a.stat_date)
        WHERE forecast IS NOT NULL AND actual >= 0)"""


LOAD_SOURCES = [
    ("own", "load", 0),
    ("month", "mload", 31),
    ("week", "wload", 7),
    ("day", "dload", 1),
]
DAY_VALUES = ", ".join(CATEGORY_COLUMNS + WEATHER_COLUMNS)
FLAT_VALUES = ", ".join(CATEGORY_COLUMNS + MEASURE_COLUMNS)
PACKED_VALUES = f"{DAY_VALUES}, {curves(LOAD_BLOCKS)}"
HOUR_NO = f"unnest({list(HOURS)}) AS hour_no"
ALL_ZERO = f"coalesce({format_each('{0} = 0', LOAD_COLUMNS, ' AND ')}, false)"
HAS_FEATURES = f"count(dload) = 24 AND count(load) = 24 AND count({' + '.join(WEATHER_COLUMNS)}) = 24"
QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3"
FENCE_BOUNDS = "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence"
IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"
ERROR_METRICS = """count(*) AS n_pairs, sqrt(avg((forecast - actual) ** 2)) AS rmse,
    avg(abs(forecast - actual)) AS mae"""

TRAIN = finite_rows_sql("meter_day_train")
TEST = finite_rows_sql("meter_day_test")
FEED = finite_rows_sql("meter_day_feed")

LATEST_FORECASTS = f"""(
    SELECT * REPLACE ({format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", hourly_columns("fc"))})
    FROM outside_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY mp_id, target_day, forecaster
        ORDER BY issued_at DESC, forecast_id DESC) = 1)"""

# Filters training outliers one column at a time. Defines the CTEs ``fences``, ``judged`` (every row
# with the step that drops it, if any) and ``cleaned``.
WITH_SEQUENTIAL_FENCES = f"""
WITH RECURSIVE
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {TRAIN}),
fenced AS MATERIALIZED {cells("numbered", FENCED_COLUMNS, "row_no")},
reached(step, row_no) AS (
    SELECT 1, row_no FROM numbered
    UNION ALL
    SELECT step + 1, row_no FROM (
        SELECT step, row_no, value, quantile_cont(value, 0.25) OVER () AS q1,
            quantile_cont(value, 0.75) OVER () AS q3, {FENCE_BOUNDS}
        FROM reached JOIN fenced USING (step, row_no))
    WHERE {IS_OUTLIER} IS NOT TRUE),
fences AS MATERIALIZED (
    SELECT step, column_name, count(*) AS n_before, {QUARTILES}, {FENCE_BOUNDS}
    FROM reached JOIN fenced USING (step, row_no) GROUP BY step, column_name),
judged AS MATERIALIZED (
    SELECT *, {ALL_ZERO} AS all_zero
    FROM numbered JOIN (
        SELECT row_no, nullif(max(step), {len(FENCED_COLUMNS) + 1}) AS dropped_at
        FROM reached GROUP BY row_no) USING (row_no)),
cleaned AS (SELECT * FROM judged WHERE dropped_at IS NULL AND NOT all_zero)
"""
