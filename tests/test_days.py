from datetime import date

from loadcast.functions.days import (
    add_days_as_string,
    epoch_seconds,
    meter_day_key,
    add_months_as_string,
    parse_date,
)
from loadcast.runtime import create_local_df


def evaluate(spark, date_strings, *columns):
    df = create_local_df(
        spark,
        [(7, date_string) for date_string in date_strings],
        "mp_id bigint, stat_cycle string",
    )
    return [
        tuple(row)
        for row in df.withColumn("day", parse_date()).select(*columns).collect()
    ]


def test_parses_supported_date_formats(spark):
    date_strings = ["2024/1/5", "2024/01/05", "2024-1/05", "  2024/1/5 "]
    date_strings += ["2024-01-05 23:59:59", "2024/1/5 \nx"]
    assert evaluate(spark, date_strings, "day") == [(date(2024, 1, 5),)] * len(
        date_strings
    )


def test_invalid_dates_return_null(spark):
    date_strings = [
        "",
        "2023/2/29",
        "2024/13/1",
        "2024/0/1",
        "24/1/5",
        "2024/1/5x",
        "2024/1/005",
    ]
    date_strings += [
        "2024/1/5\n",
        "\t2024/1/5",
        "2024-01-05T00:00",
        "２０２４/1/5",
        "1899/12/31",
        "2100/1/1",
    ]
    derived_columns = [epoch_seconds("day"), meter_day_key("mp_id", "day")]
    derived_columns += [add_days_as_string("day", 1), add_months_as_string("day", 1)]
    assert evaluate(spark, date_strings, "day", *derived_columns) == [
        (None,) * 5
    ] * len(date_strings)


def test_epoch_seconds_and_meter_day_key(spark):
    derived_columns = [epoch_seconds("day"), meter_day_key("mp_id", "day")]
    actual = evaluate(spark, ["2023/1/5", "1900/1/1"], *derived_columns)
    assert actual == [(1672876800.0, "7,2023-01-05"), (-2208988800.0, "7,1900-01-01")]


def test_add_days_handles_leap_days_and_time_zone_gaps(spark):
    shifted_columns = [add_days_as_string("day", days) for days in (-1, 1, -7, 7)]
    assert evaluate(spark, ["2024/3/1", "2011/12/31"], *shifted_columns) == [
        ("2024/02/29", "2024/03/02", "2024/02/23", "2024/03/08"),
        ("2011/12/30", "2012/01/01", "2011/12/24", "2012/01/07"),
    ]


def test_add_months_clamps_to_month_end(spark):
    shifted_columns = [add_months_as_string("day", months) for months in (-1, 1)]
    assert evaluate(
        spark, ["2023/12/31", "2024/2/29", "2023/01/05"], *shifted_columns
    ) == [
        ("2023/11/30", "2024/1/31"),
        ("2024/1/29", "2024/3/29"),
        ("2022/12/5", "2023/2/5"),
    ]
