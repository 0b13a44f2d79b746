"""Column names, category codes and schemas for meter data.

Each row describes one meter on one day, in one of two layouts. Files are *flat*, with a column per
hour (``load0`` to ``load23``). Jobs mostly work on *packed* rows, where each block of 24 columns is
one array (``load_curve``), which keeps plans small enough for whole-stage code generation.
"""

from collections.abc import Iterable
from typing import NamedTuple

N_HOURS = 24
HOURS = range(N_HOURS)


def hourly_columns(block: str) -> list[str]:
    """Return the 24 flat column names of a block."""
    return [f"{block}{hour}" for hour in HOURS]


def curve(block: str) -> str:
    """Return the name of a block's array column."""
    return f"{block}_curve"


def flat_column_names(column: str) -> list[str]:
    """Return a packed column's flat names: 24 for a curve, otherwise just its own name."""
    return (
        hourly_columns(column.removesuffix("_curve"))
        if column.endswith("_curve")
        else [column]
    )


class LoadSource(NamedTuple):
    """A column block holding the load measured ``lag`` days before the row's date."""

    name: str
    block: str
    lag: int


# Sources of a day's load in priority order, most reliable first.
LOAD_SOURCES = (
    LoadSource("own", "load", 0),
    LoadSource("month", "mload", 31),
    LoadSource("week", "wload", 7),
    LoadSource("day", "dload", 1),
)
LAG_SOURCES = LOAD_SOURCES[1:]

# Area, day class and usage class codes supported by the models.
KNOWN_CATEGORY_CODES = {
    "area_no": [35401, 35402, 35403, 35404, 35405, 35406, 35408, 35409],
    "holiday": [0, 1, 2],
    "electro_type": [0, 100, 101, 201, 202, 203, 300, 401, 402, 403, 405, 500],
}

# Wind, temperature, pressure, humidity and rainfall, spelled as in the meter files.
WEATHER_COLUMNS = [
    "windspeed",
    "lapserate",
    "airpressure",
    "humidity",
    "precipitationraninfall",
]

CATEGORY_COLUMNS = list(KNOWN_CATEGORY_CODES)
LOAD_BLOCKS = ["load", "dload", "wload", "mload"]
LOAD_COLUMNS = [name for block in LOAD_BLOCKS for name in hourly_columns(block)]
MEASURE_COLUMNS = WEATHER_COLUMNS + LOAD_COLUMNS
FLAT_COLUMNS = ["mp_id", "stat_cycle", *CATEGORY_COLUMNS, *MEASURE_COLUMNS]

METER_DAY_KEYS = ["mp_id", "stat_date"]
PACKED_VALUE_COLUMNS = [*CATEGORY_COLUMNS, *WEATHER_COLUMNS, *map(curve, LOAD_BLOCKS)]
LABELLED_CURVES = ["dload_curve", "load_curve", "tload_curve"]
LABELLED_VALUE_COLUMNS = [*CATEGORY_COLUMNS, *WEATHER_COLUMNS, *LABELLED_CURVES]

COLUMN_TYPES = {
    **dict.fromkeys(["mp_id", "delivery_id", "upload_id", "forecast_id"], "bigint"),
    **dict.fromkeys(["stat_cycle", "file_name", "body", "forecaster"], "string"),
    **dict.fromkeys(["stat_date", "target_day", "target_date"], "date"),
    **dict.fromkeys(["received_at", "issued_at"], "timestamp_ntz"),
    **dict.fromkeys([*CATEGORY_COLUMNS, "line_no", "hour_no"], "int"),
    **dict.fromkeys(MEASURE_COLUMNS + hourly_columns("fc"), "double"),
    **dict.fromkeys(map(curve, [*LOAD_BLOCKS, "tload"]), "array<double>"),
}


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given standard columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
