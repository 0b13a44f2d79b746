"""Test data builders. All readings, files and forecasts are synthetic, including corrupt ones."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from loadcast.layout import (
    LOAD_BLOCKS,
    COLUMN_TYPES,
    FLAT_COLUMNS,
    LOAD_COLUMNS,
    LOAD_SOURCES,
    WEATHER_COLUMNS,
    hourly_columns,
)
from loadcast.sources.tables import TABLE_COLUMNS

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INVALID_DATES = [
    "",
    "2024/2/30",
    "45301",
    "２０２４/1/5",
    "2024/1/5\n",
    "\t2024/1/5",
    "1899/12/31",
]
_METER_IDS = [-7, 0, 1, 2, 3, 4, 5, 2**62]


def reading(meter_id=1, day="2024/1/5", **values):
    """Build a flat meter-day row. A block name sets all its hours; loads default to null."""
    row = dict.fromkeys(FLAT_COLUMNS) | dict.fromkeys(WEATHER_COLUMNS, 1.0)
    row |= {
        "mp_id": meter_id,
        "stat_cycle": day,
        "area_no": 35401,
        "holiday": 0,
        "electro_type": 100,
    }
    for block in LOAD_BLOCKS:
        row |= dict.fromkeys(hourly_columns(block), values.pop(block, None))
    return row | values


def make_delivery(delivery_id, received_at, row):
    return {
        "delivery_id": delivery_id,
        "received_at": datetime.fromisoformat(received_at),
    } | row


def make_forecast(forecast_id, meter_id, day, forecaster, issued_at, load):
    return {
        "forecast_id": forecast_id,
        "mp_id": meter_id,
        "target_day": date.fromisoformat(day),
        "forecaster": forecaster,
        "issued_at": datetime.fromisoformat(issued_at),
    } | dict.fromkeys(hourly_columns("fc"), load)


def make_upload(upload_id, body, file_name="export.csv"):
    received_at = datetime(2024, 4, 1)
    return {
        "upload_id": upload_id,
        "received_at": received_at,
        "file_name": file_name,
        "body": body,
    }


def to_csv_line(row, columns=tuple(FLAT_COLUMNS)):
    return ",".join("" if row[name] is None else str(row[name]) for name in columns)


def to_csv_text(rows, columns=tuple(FLAT_COLUMNS), line_terminator="\n"):
    lines = [",".join(columns).upper(), *(to_csv_line(row, columns) for row in rows)]
    return line_terminator.join(lines) + line_terminator


def make_arrow_table(rows, table_name="meter_day_train"):
    schema = pa.schema(
        [(name, _ARROW_TYPES[COLUMN_TYPES[name]]) for name in TABLE_COLUMNS[table_name]]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, rows, table_name="meter_day_train"):
    return spark.createDataFrame(make_arrow_table(rows, table_name))


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def make_dirty_tables():
    """Build all five tables with unrounded values and every type of data quality issue."""
    rng = random.Random(7)
    training_rows = _generate_meter_days(rng, date(2023, 12, 10), 70)
    training_rows += [
        _make_typical_row(rng, 6, date(1900, 1, 1)),
        reading(8, "2024/1/9"),
    ]
    scoring_rows = [
        *_generate_meter_days(rng, date(2024, 2, 16), 24),
        _make_typical_row(rng, 9, date(2099, 12, 31)),
    ]
    return {
        "meter_day_train": training_rows,
        "meter_day_test": scoring_rows,
        "meter_day_feed": _generate_feed(rng),
        "csv_uploads": _generate_uploads(rng),
        "outside_forecasts": _generate_forecasts(rng),
    }


def _make_typical_row(rng, meter_id, day):
    date_strings = [
        f"{day.year}/{day.month}/{day.day}",
        f"{day}",
        f"  {day:%Y/%m-%d} 0:00",
    ]
    row = reading(meter_id, rng.choice(date_strings), holiday=int(day.weekday() > 4))
    row |= {
        "area_no": 35401 + meter_id % 3,
        "electro_type": [0, 100, 777][meter_id % 7 % 3],
    }
    row |= {
        name: rng.uniform(0, 9) + 1000 * (name == "airpressure")
        for name in WEATHER_COLUMNS
    }
    for source in LOAD_SOURCES:
        for hour, name in enumerate(hourly_columns(source.block)):
            noise = random.Random(
                f"{meter_id} {day.toordinal() - source.lag} {hour}"
            ).random()
            drift = rng.choice([0, 0, 0, rng.random() / 100])
            row[name] = 0.2 + meter_id % 5 / 10 + hour / 100 + noise / 10 + drift
    return row


def _corrupt_row(rng, row):
    corruptions = [
        {
            rng.choice(LOAD_COLUMNS): rng.choice([None, NAN, INF, -INF])
            for _ in range(8)
        },
        {rng.choice(LOAD_COLUMNS): None for _ in range(3)},
        dict.fromkeys(hourly_columns(rng.choice(LOAD_BLOCKS))),
        {rng.choice(LOAD_COLUMNS): rng.choice([-9999.0, 40.0, 1.5, -0.0, -0.1])},
        {rng.choice(WEATHER_COLUMNS): rng.choice([None, NAN, INF, 999999.0])},
        {rng.choice(["area_no", "holiday", "electro_type"]): rng.choice([None, -1])},
        dict.fromkeys(LOAD_COLUMNS, 0.0) | {"wload3": rng.choice([0.0, -0.0, None])},
        {"stat_cycle": rng.choice(_INVALID_DATES)},
    ]
    return row | rng.choices([{}, *corruptions], [60, 10, 10, 6, 5, 3, 3, 1, 2])[0]


def _generate_meter_days(rng, start_date, n_days):
    rows = []
    for day in (start_date + timedelta(offset) for offset in range(n_days)):
        for meter_id in rng.sample(_METER_IDS, 7):
            row = _corrupt_row(rng, _make_typical_row(rng, meter_id, day))
            duplicate_variants = [
                [row] * 3,
                [row | {"stat_cycle": f"{day:%Y/%m/%d}"}],
                [_corrupt_row(rng, _make_typical_row(rng, meter_id, day))],
                [row | {"load2": None}],
            ]
            rows += [row, *rng.choices([[], *duplicate_variants], [88, 4, 4, 2, 2])[0]]
    base_row = _make_typical_row(rng, 10, start_date)
    rows += [
        base_row | {"load0": 0.0, "load1": NAN},
        base_row | {"load0": -0.0, "load1": None},
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng):
    rows = _generate_meter_days(rng, date(2024, 2, 12), 12)
    null_fields = dict.fromkeys(FLAT_COLUMNS[2:])
    for row in rng.sample(rows, 40):
        rows.append(
            row
            | null_fields
            | {rng.choice(LOAD_COLUMNS[:48]): rng.choice([0.5, -1.0]) for _ in "abc"}
        )
    rows += [
        _make_typical_row(rng, meter_id, date(2023, 12, 20)) for meter_id in _METER_IDS
    ]
    delivery_ids = rng.sample(range(-50, 1000), len(rows))
    timestamps = [
        f"2024-02-{day} {hour}:00" for day in range(13, 26, 2) for hour in ("00", "23")
    ]
    deliveries = [
        make_delivery(delivery_id, rng.choice(timestamps), row)
        for delivery_id, row in zip(delivery_ids, rows)
    ]
    return rng.sample(deliveries, len(deliveries)) + rng.sample(deliveries, 15)


def _generate_forecasts(rng):
    forecasts = []
    for forecast_id in rng.sample(range(5000), 900):
        row = make_forecast(
            forecast_id,
            rng.choice([*_METER_IDS, 99]),
            f"2024-02-{rng.randrange(14, 26)}",
            rng.choice(["desk", "Desk", "desk ", 'a,"b"', ""]),
            f"2024-02-{rng.choice([10, 11])}",
            0.5,
        )
        loads = [
            rng.choices([rng.random(), None, NAN, INF], [30, 1, 1, 1])[0]
            for _ in range(24)
        ]
        forecasts.append(row | dict(zip(hourly_columns("fc"), loads)))
    return forecasts


def _generate_uploads(rng):
    valid_rows = [
        _make_typical_row(rng, meter_id, date(2024, 1, 5 + meter_id % 3))
        for meter_id in range(1, 6)
    ]
    rows_with_extras = [
        _make_typical_row(rng, 20, date(2024, 1, day))
        | {"note": note, "desk": " É ", "tload0": None}
        for day, note in enumerate(["a", None, "c", "d", "e", "f"], 1)
    ]
    edge_cases = [
        {"mp_id": "7.9", "area_no": "35402.", "holiday": " 1 ", "electro_type": None},
        {
            "load0": "nAn",
            "load1": "1e999",
            "load2": "+.5",
            "load3": "-1.E-2",
            "load4": " ",
        },
        {"mp_id": "9" * 18, "load5": "1" * 19},
        *({"mp_id": cell} for cell in ["", "-1", "9" * 19, "٣"]),
        *({"stat_cycle": cell} for cell in ["2024/2/30", "", "2024/1/5\r"]),
        *({"holiday": cell, "load0": "x"} for cell in ["-1", "1" * 10, "NaN"]),
        *(
            {"mload3": cell, "wload7": cell}
            for cell in ["0.5d", "Infinity", "-NaN", ".", "1\r"]
        ),
        {"windspeed": "\t1"},
    ]
    header = ",".join(FLAT_COLUMNS)
    line = to_csv_line(valid_rows[0])
    bodies = [
        to_csv_text(valid_rows),
        to_csv_text(valid_rows),
        "\ufeff"
        + to_csv_text(valid_rows, rng.sample(FLAT_COLUMNS, len(FLAT_COLUMNS)), "\r\n"),
        to_csv_text(
            [valid_rows[0] | overrides for overrides in edge_cases], FLAT_COLUMNS[::-1]
        ).rstrip("\n"),
        to_csv_text(
            [row | {"remark": "备注"} for row in valid_rows],
            ["remark", *FLAT_COLUMNS, "remark"],
        ),
        to_csv_text(
            rows_with_extras, ["note", *FLAT_COLUMNS, "tload0", "desk", "note"]
        ),
        to_csv_text(
            [rows_with_extras[3] | {"desk": "B"}], [*FLAT_COLUMNS, "desk", "note"]
        ),
        to_csv_text(valid_rows, FLAT_COLUMNS[:-1]),
        to_csv_text(valid_rows, [*FLAT_COLUMNS, "load0"]),
        to_csv_text(valid_rows, [*FLAT_COLUMNS[:-1], "load0"]),
        to_csv_text(valid_rows).replace(",", ";"),
        f" {header.replace(',', ' , ')}\n\n  \r\n{line}\n{header}\n{line},\n{line[:50]}\n{line}\r",
        f"{header}\n{line}\r\r\n\t\n\ufeff{line}",
        f"\n{header}\n{line}",
        f"{line}\n{line}",
        header,
        "A,B,C,D\n+1,1234567890,1,\n-2,3,nan,\n1,2",
        "\n",
        "",
        None,
    ]
    file_names = ["负荷 1.csv", "", "a/b%20*.csv", "长" * 200]
    return [
        make_upload(index - 2, body, rng.choice(file_names))
        for index, body in enumerate(bodies)
    ]
