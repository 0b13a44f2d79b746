"""Derived date columns for every row of the training file. All are null for unparseable dates."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.days import (
    add_days_as_string,
    epoch_seconds,
    meter_day_key,
    add_months_as_string,
)
from loadcast.operators.meter_days import with_stat_date
from loadcast.sources.tables import read_table


def reading_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed reading date, its epoch seconds and the meter-day string key."""
    return _read_dated_rows(spark, data_dir).withColumns(
        {
            "epoch_seconds": epoch_seconds("stat_date"),
            "meter_day_key": meter_day_key("mp_id", "stat_date"),
        }
    )


def shift_days_and_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates one day and one week before and after the reading date, as strings."""
    offsets = {"day_before": -1, "day_after": 1, "week_before": -7, "week_after": 7}
    shifted_columns = {
        name: add_days_as_string("stat_date", days) for name, days in offsets.items()
    }
    return (
        _read_dated_rows(spark, data_dir).withColumns(shifted_columns).drop("stat_date")
    )


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates one calendar month before and after the reading date, as strings."""
    offsets = {"month_before": -1, "month_after": 1}
    shifted_columns = {
        name: add_months_as_string("stat_date", months)
        for name, months in offsets.items()
    }
    return (
        _read_dated_rows(spark, data_dir).withColumns(shifted_columns).drop("stat_date")
    )


def _read_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_stat_date(
        read_table(spark, data_dir, "meter_day_train").select("mp_id", "stat_cycle")
    )
