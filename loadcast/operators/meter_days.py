"""Deduplicate raw rows and resolve conflicts to produce one row per meter and day.

All aggregations here support partial aggregation before the shuffle, so a row duplicated a billion
times is shuffled only once per input partition. The output has at most one row per meter and
calendar day, which bounds all downstream per-meter work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import pack_curve
from loadcast.functions.days import parse_date
from loadcast.functions.values import finite_or_null
from loadcast.layout import (
    LOAD_BLOCKS,
    CATEGORY_COLUMNS,
    MEASURE_COLUMNS,
    METER_DAY_KEYS,
    PACKED_VALUE_COLUMNS,
    WEATHER_COLUMNS,
    curve,
)


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack hourly columns into arrays and set non-finite measures to null. Keep other columns."""
    passthrough_cols = [name for name in df.columns if name not in MEASURE_COLUMNS]
    weather_cols = [finite_or_null(name).alias(name) for name in WEATHER_COLUMNS]
    return df.select(*passthrough_cols, *weather_cols, *map(pack_curve, LOAD_BLOCKS))


def with_stat_date(df: DataFrame) -> DataFrame:
    """Add ``stat_date``, parsed from ``stat_cycle``, or null if parsing fails."""
    return df.withColumn("stat_date", parse_date())


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Add ``stat_date`` and drop rows whose date cannot be parsed."""
    return with_stat_date(df).filter(F.col("stat_date").isNotNull())


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Pack and deduplicate flat rows, adding ``n_copies``. Dates are compared as raw strings."""
    packed_df = pack_rows(df)
    return packed_df.groupBy(packed_df.columns).agg(F.count("*").alias("n_copies"))


def group_meter_days(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group flat rows by meter-day into ``n_rows``, one row's ``cells`` and whether all ``agree``.

    A meter's rows with unparseable dates form one group with a null ``stat_date``. ``extra_aggs``
    are additional aggregates to compute per group.
    """
    return group_packed_meter_days(
        pack_rows(with_stat_date(df)), PACKED_VALUE_COLUMNS, *extra_aggs
    )


def group_packed_meter_days(
    packed_df: DataFrame, value_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group dated, packed rows like :func:`group_meter_days`, comparing them on ``value_cols``."""
    return (
        packed_df.withColumn("cells", F.struct(*value_cols))
        .groupBy(METER_DAY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("cells") == F.max("cells")).alias("agree"),
            F.min("cells").alias("cells"),
            *extra_aggs,
        )
    )


def select_valid_meter_days(grouped_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return a packed row per :func:`group_meter_days` group with a valid date and no conflict."""
    return grouped_df.filter("agree AND stat_date IS NOT NULL").select(
        *METER_DAY_KEYS, "cells.*", *passthrough_cols
    )


def select_rejected_meter_days(grouped_df: DataFrame) -> DataFrame:
    """Return the invalid groups from :func:`group_meter_days` with their rejection ``reason``."""
    reason = F.when(F.col("stat_date").isNull(), "unreadable_day").when(
        ~F.col("agree"), "conflict"
    )
    return grouped_df.filter(reason.isNotNull()).select(
        *METER_DAY_KEYS, "n_rows", reason.alias("reason")
    )


def deduplicate_meter_days(df: DataFrame) -> DataFrame:
    """Deduplicate flat rows into one packed row per meter-day.

    Rows that differ only in date format are duplicates. Rows with unparseable dates and meter-days
    with conflicting rows are dropped.
    """
    return select_valid_meter_days(group_meter_days(df))


def count_versions(df: DataFrame) -> DataFrame:
    """Return the distinct packed rows of each meter-day with a valid date, with ``n_copies``."""
    packed_df = pack_rows(filter_valid_dates(df))
    return packed_df.groupBy(*METER_DAY_KEYS, *PACKED_VALUE_COLUMNS).agg(
        F.count("*").alias("n_copies")
    )


def keep_most_complete(df: DataFrame) -> DataFrame:
    """Return the packed row with the fewest nulls for each meter-day with a valid date.

    Ties are broken by the smaller value in the first column that differs, with nulls last.
    ``n_rows`` counts the meter-day's rows and ``n_versions`` counts its distinct rows.
    """
    values = F.concat(
        F.array(*CATEGORY_COLUMNS, *WEATHER_COLUMNS), *map(curve, LOAD_BLOCKS)
    )
    null_sentinel = float("inf")
    sort_key = F.struct(
        -F.size(F.array_remove("order", null_sentinel)), "order", *PACKED_VALUE_COLUMNS
    )
    return (
        count_versions(df)
        .withColumn(
            "order",
            F.transform(values, lambda value: F.coalesce(value, F.lit(null_sentinel))),
        )
        .groupBy(METER_DAY_KEYS)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min(sort_key).alias("best"),
        )
        .select(
            *METER_DAY_KEYS,
            "n_rows",
            "n_versions",
            *(f"best.{name}" for name in PACKED_VALUE_COLUMNS),
        )
    )
