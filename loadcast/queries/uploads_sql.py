"""DuckDB statements for :mod:`loadcast.queries.uploads`."""

from loadcast.layout import (
    CATEGORY_COLUMNS,
    FLAT_COLUMNS,
    MEASURE_COLUMNS,
    hourly_columns,
)
from loadcast.queries.shared_sql import (
    FLAT_VALUES,
    PACKED_VALUES,
    parse_date_sql,
    format_each,
    labelled,
)

_MEASURE_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]"

_WITH_CELLS = r"""
WITH bodies AS (
    SELECT upload_id, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
    FROM csv_uploads WHERE body != ''),
lines AS MATERIALIZED (
    SELECT upload_id, line_no, regexp_replace(part, '\r$', '') AS raw_line,
        string_split(raw_line, ',') AS parts, len(parts) AS width
    FROM (
        SELECT upload_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS part
        FROM bodies)),
cells AS MATERIALIZED (
    SELECT upload_id, line_no, width, generate_subscripts(parts, 1)::INT AS position,
        trim(unnest(parts), ' ') AS cell
    FROM lines),
headers AS (SELECT upload_id, width, position, cell AS column_name FROM cells WHERE line_no = 1),
values_given AS (SELECT * FROM cells WHERE line_no > 1)
"""

_WITH_VALIDATION_RESULTS = rf"""
{_WITH_CELLS},
layout AS (SELECT unnest({FLAT_COLUMNS}) AS name, unnest(range({len(FLAT_COLUMNS)})) AS place),
named AS (SELECT * FROM headers JOIN layout ON lower(column_name) = name),
valid AS (
    SELECT upload_id, width FROM named GROUP BY ALL
    HAVING count(*) = {len(FLAT_COLUMNS)} AND count(DISTINCT name) = {len(FLAT_COLUMNS)}),
checked AS MATERIALIZED (
    SELECT upload_id, line_no, name, place, cell, CASE
        WHEN name = 'mp_id'
            THEN if(regexp_full_match(cell, '[0-9]{{1,18}}(\.[0-9]*)?'), NULL, 'bad_id')
        WHEN name = 'stat_cycle' THEN if({parse_date_sql("cell")} IS NULL, 'bad_day', NULL)
        WHEN cell = '' THEN NULL
        WHEN name IN {CATEGORY_COLUMNS}
            THEN if(regexp_full_match(cell, '[0-9]{{1,9}}(\.[0-9]*)?'), NULL, 'bad_code')
        ELSE if(regexp_full_match(cell, '{_MEASURE_PATTERN}'), NULL, 'bad_measure') END AS fault
    FROM values_given JOIN named USING (upload_id, width, position)
    JOIN valid USING (upload_id, width)),
faults AS (
    SELECT upload_id, line_no, arg_min(fault, place) AS fault, arg_min(name, place) AS bad_column
    FROM checked WHERE checked.fault IS NOT NULL GROUP BY upload_id, line_no),
verdicts AS MATERIALIZED (
    SELECT upload_id, line_no, CASE
        WHEN valid.width IS NULL THEN 'bad_header'
        WHEN valid.width != lines.width THEN 'cell_count'
        ELSE fault END AS reason, bad_column, raw_line
    FROM lines LEFT JOIN valid USING (upload_id) LEFT JOIN faults USING (upload_id, line_no)
    WHERE line_no > 1 AND trim(raw_line, ' ') != ''),
accepted AS (
    SELECT upload_id, line_no,
        {format_each("nullif(max(cell) FILTER (name = '{0}'), '') AS {0}", FLAT_COLUMNS)}
    FROM checked JOIN verdicts USING (upload_id, line_no) WHERE reason IS NULL
    GROUP BY upload_id, line_no)
"""

_TYPED_ROWS = f"""(
    SELECT upload_id, line_no, split_part(mp_id, '.', 1)::BIGINT AS mp_id,
        {parse_date_sql("stat_cycle")} AS stat_date,
        {format_each("string_split({0}, '.')[1]::INT AS {0}", CATEGORY_COLUMNS)},
        {format_each("if(isfinite(try({0}::DOUBLE)), try({0}::DOUBLE), NULL) AS {0}", MEASURE_COLUMNS)}
    FROM accepted)"""

INGEST_CSV_UPLOADS = f"""
{_WITH_VALIDATION_RESULTS}
SELECT upload_id, line_no, mp_id, stat_date, {PACKED_VALUES} FROM {_TYPED_ROWS}
"""

LABEL_UPLOADS_WITH_EXTRA_COLUMNS = f"""
{_WITH_VALIDATION_RESULTS},
extra_headers AS (
    SELECT upload_id, lower(column_name) AS name, min(position) AS position FROM headers
    WHERE lower(column_name) NOT IN {["", *FLAT_COLUMNS, *hourly_columns("tload")]} GROUP BY ALL),
extras AS (
    SELECT upload_id, line_no, list(name ORDER BY name) AS names, list(cell ORDER BY name) AS texts
    FROM values_given JOIN extra_headers USING (upload_id, position) GROUP BY ALL),
agreed AS MATERIALIZED (
    FROM (
        SELECT DISTINCT mp_id, stat_date, {FLAT_VALUES}, coalesce(names, []) AS extra_names,
            coalesce(texts, []) AS extra_values
        FROM {_TYPED_ROWS} LEFT JOIN extras USING (upload_id, line_no))
    QUALIFY count(*) OVER (PARTITION BY mp_id, stat_date) = 1)
SELECT usable.*, extra_names, extra_values
FROM {labelled("agreed")} usable JOIN agreed USING (mp_id, stat_date)
WHERE NOT list_contains(extra_values, '')
"""

QUARANTINE_CSV_LINES = (
    f"{_WITH_VALIDATION_RESULTS} SELECT * FROM verdicts WHERE reason IS NOT NULL"
)

INFER_CSV_COLUMN_TYPES = f"""
{_WITH_CELLS}
SELECT upload_id, position, column_name, count(cell) AS n_values, CASE
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,9}}')) THEN 'int'
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '{_MEASURE_PATTERN}')) THEN 'double'
    ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN (FROM values_given WHERE cell != '') USING (upload_id, width, position)
GROUP BY upload_id, position, column_name
"""

STREAM_INGEST_CSV_UPLOADS = f"""
{_WITH_VALIDATION_RESULTS}
SELECT upload_id, file_name, count(mp_id) AS n_accepted, count(reason) AS n_rejected,
    min({parse_date_sql("stat_cycle")}) AS first_date, max({parse_date_sql("stat_cycle")}) AS last_date
FROM csv_uploads LEFT JOIN verdicts USING (upload_id) LEFT JOIN accepted USING (upload_id, line_no)
GROUP BY upload_id, file_name
"""
