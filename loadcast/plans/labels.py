"""Backfill and incrementally update the table of imputed, labelled meter-days."""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.layout import (
    CATEGORY_COLUMNS,
    LABELLED_CURVES,
    LABELLED_VALUE_COLUMNS,
    METER_DAY_KEYS,
    WEATHER_COLUMNS,
    build_schema_ddl,
)
from loadcast.operators.calendars import build_meter_calendars, filter_by_calendars
from loadcast.operators.history import INPUT_OFFSETS, label
from loadcast.operators.meter_days import filter_valid_dates, deduplicate_meter_days
from loadcast.plans.store import MeterDayStore
from loadcast.runtime import new_scratch_path, write_table
from loadcast.sources.corrected_table import CorrectedTable
from loadcast.sources.day_table import DayTable, count_rows_by_day, is_in_days
from loadcast.sources.files import read_json_or_none, write_document

_REACHED_OFFSETS = [-offset for offset in INPUT_OFFSETS]


def open_labelled_table(spark: SparkSession, path: str) -> CorrectedTable:
    """Open the table of labelled meter-days at ``path``."""
    return CorrectedTable(
        spark, path, build_schema_ddl([*METER_DAY_KEYS, *LABELLED_VALUE_COLUMNS])
    )


def backfill(
    df: DataFrame,
    table: CorrectedTable,
    first_day: date | None = None,
    last_day: date | None = None,
    max_months: int | None = None,
    rewrite: bool = False,
) -> list[str]:
    """Label flat rows and write them to ``table`` by calendar month; return the months written.

    The date range defaults to that of the input. Completed days are checkpointed in the table's
    folder, and fully completed months are skipped unless ``rewrite`` is set.
    ``max_months`` limits the months processed, leaving the rest for the next call.
    """
    input_days = set(count_rows_by_day(filter_valid_dates(df)))
    days_by_month = _group_days_by_month(
        input_days | table.days(),
        first_day or min(input_days, default=date.max),
        last_day or max(input_days, default=date.min),
    )
    completed_days = {
        month: _read_completed_days(table, month) for month in days_by_month
    }
    pending_months = [
        month
        for month in days_by_month
        if rewrite or days_by_month[month] - completed_days[month]
    ][:max_months]
    if not pending_months:
        return []

    # Input dates are strings, so scans can't be pruned by month. Deduplicate once into a staging
    # table partitioned by day, so that each month reads only the partitions it depends on.
    required_days = _shift_dates(
        (day for month in pending_months for day in days_by_month[month]), INPUT_OFFSETS
    )
    deduplicated_df = deduplicate_meter_days(df).filter(is_in_days(required_days))
    staging_table = DayTable(
        table.spark,
        new_scratch_path(table.spark, "settled"),
        deduplicated_df.schema.toDDL(),
    )
    staging_table.overwrite(deduplicated_df)
    for month in pending_months:
        _write_completed_days(
            table, month, completed_days[month] - days_by_month[month]
        )
        input_df = staging_table.read(_shift_dates(days_by_month[month], INPUT_OFFSETS))
        table.overwrite_days(
            label(input_df).filter(is_in_days(days_by_month[month])),
            days_by_month[month],
        )
        _write_completed_days(
            table, month, completed_days[month] | days_by_month[month]
        )
    return pending_months


def build_daily_manifest(labelled: DataFrame) -> DataFrame:
    """Return the labelled row count and the sum of each load block per day."""
    block_sums = [
        F.sum(F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x)).alias(
            name.replace("_curve", "_sum")
        )
        for name in LABELLED_CURVES
    ]
    return labelled.groupBy("stat_date").agg(F.count("*").alias("n_rows"), *block_sums)


def refresh_labels(
    store: MeterDayStore,
    table: CorrectedTable,
    deliveries_df: DataFrame,
    changes_path: str | None = None,
) -> None:
    """Merge deliveries into the store and incrementally update the labelled table.

    Only meter-days affected by a delivery are relabelled, and only changed rows are upserted.
    The changes are also written to ``changes_path``, if given.
    """
    affected_days = _shift_dates(store.merge(deliveries_df), _REACHED_OFFSETS)
    calendars_df = build_meter_calendars(get_affected_meter_days(deliveries_df))
    input_df = filter_by_calendars(
        store.read(_shift_dates(affected_days, INPUT_OFFSETS)),
        calendars_df,
        _REACHED_OFFSETS,
    )
    before_and_after = (
        filter_by_calendars(df, calendars_df)
        for df in (table.read(affected_days), label(input_df))
    )
    changes_path = changes_path or new_scratch_path(table.spark, "label-changes")
    changes_df = write_table(label_changes(*before_and_after), changes_path)
    table.upsert(changes_df.select(*METER_DAY_KEYS, *LABELLED_VALUE_COLUMNS))


def get_affected_meter_days(deliveries_df: DataFrame) -> DataFrame:
    """Return the keys of the labelled rows that depend on a delivered meter-day."""
    return _shift_keys(filter_valid_dates(deliveries_df), _REACHED_OFFSETS)


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the labelled rows of ``after`` that are new or differ from ``before``.

    ``change`` is ``insert`` or ``update``. For an update, ``n_changed_cells`` counts the values
    that differ, with each hour of a curve counted separately.
    """
    cells = F.concat(F.array(*CATEGORY_COLUMNS, *WEATHER_COLUMNS), *LABELLED_CURVES)
    is_new = F.col("cells_before").isNull()
    cell_matches = F.zip_with(
        cells, "cells_before", lambda new, old: new.eqNullSafe(old)
    )
    return (
        after.join(
            before.select(*METER_DAY_KEYS, cells.alias("cells_before")),
            METER_DAY_KEYS,
            "left",
        )
        .filter(~cells.eqNullSafe(F.col("cells_before")))
        .select(
            *METER_DAY_KEYS,
            F.when(is_new, "insert").otherwise("update").alias("change"),
            F.when(~is_new, F.size(F.array_remove(cell_matches, True))).alias(
                "n_changed_cells"
            ),
            *LABELLED_VALUE_COLUMNS,
        )
    )


def _shift_dates(days: Iterable[date], offsets: Sequence[int]) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in offsets}


def _shift_keys(df: DataFrame, offsets: list[int]) -> DataFrame:
    shifted_dates = F.transform(
        F.lit(offsets), lambda offset: F.date_add("stat_date", offset)
    )
    return df.select("mp_id", F.explode(shifted_dates).alias("stat_date")).distinct()


def _group_days_by_month(
    occupied: set[date], first_day: date, last_day: date
) -> dict[str, set[date]]:
    """Map each month with data in the date range to all of its calendar days in that range."""
    month_starts = sorted(
        {day.replace(day=1) for day in occupied if first_day <= day <= last_day}
    )
    return {
        f"{start:%Y-%m}": {
            day
            for day in _shift_dates(
                [start], range(monthrange(start.year, start.month)[1])
            )
            if first_day <= day <= last_day
        }
        for start in month_starts
    }


def _read_completed_days(table: CorrectedTable, month: str) -> set[date]:
    checkpoint = read_json_or_none(table.spark, f"{table.path}/_backfill/{month}.json")
    return set(map(date.fromisoformat, checkpoint["days"])) if checkpoint else set()


def _write_completed_days(table: CorrectedTable, month: str, days: set[date]) -> None:
    checkpoint = {"days": sorted(map(date.isoformat, days))}
    write_document(table.spark, f"{table.path}/_backfill/{month}.json", checkpoint)
