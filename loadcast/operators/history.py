"""Repair missing hours in the load history from lagged copies, and build next-day labels.

A day's load is reported up to four times: in its own row, and as a copy 1, 7 and 31 days later. A
meter's *history* coalesces these hour by hour, in ``LOAD_SOURCES`` order.

``settled`` inputs must be packed and deduplicated to one row per meter-day. Other days are looked
up with range frames over a single window, so a missing day is never confused with an adjacent row,
and all lookups share one shuffle by meter.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import (
    explode_by_hour,
    empty_curve,
    coalesce_curves,
    hourly_source_tags,
    is_complete,
)
from loadcast.layout import (
    CATEGORY_COLUMNS,
    LAG_SOURCES,
    LABELLED_CURVES,
    METER_DAY_KEYS,
    N_HOURS,
    LOAD_SOURCES,
    WEATHER_COLUMNS,
    curve,
)


class Lookup(NamedTuple):
    """A reference to a load block in the same meter's row ``offset`` calendar days later."""

    block: str
    offset: int

    @property
    def name(self) -> str:
        """The name of this lookup's column in the output of :func:`with_lookups`."""
        if self.offset == 0:
            return curve(self.block)
        return (
            f"{self.block}_{abs(self.offset)}_days_{'on' if self.offset > 0 else 'ago'}"
        )


def history_lookups(days_ahead: int) -> list[Lookup]:
    """Return the lookups for the load ``days_ahead`` days after a row, in priority order."""
    return [Lookup(source.block, days_ahead + source.lag) for source in LOAD_SOURCES]


# Sources for each labelled curve. A row's own previous-day copy takes precedence over history.
REPAIR_LOOKUPS_BY_CURVE = {
    "dload_curve": list(dict.fromkeys([Lookup("dload", 0), *history_lookups(-1)])),
    "load_curve": history_lookups(0),
    "tload_curve": history_lookups(1),
}
REPAIR_LOOKUPS = [
    lookup for lookups in REPAIR_LOOKUPS_BY_CURVE.values() for lookup in lookups
]

# Day offsets of the input rows that can affect a labelled row.
INPUT_OFFSETS = sorted({lookup.offset for lookup in REPAIR_LOOKUPS})


def with_lookups(settled: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Add a column per lookup, which is null where the meter has no row on that day."""
    window = Window.partitionBy("mp_id").orderBy(F.unix_date("stat_date"))
    return settled.withColumns(
        {
            lookup.name: F.first(curve(lookup.block)).over(
                window.rangeBetween(lookup.offset, lookup.offset)
            )
            for lookup in lookups
            if lookup.offset != 0
        }
    )


def repaired_curves() -> dict[str, Column]:
    """Return expressions that coalesce ``REPAIR_LOOKUPS`` into the three labelled curves."""
    return {
        name: coalesce_curves([lookup.name for lookup in lookups])
        for name, lookups in REPAIR_LOOKUPS_BY_CURVE.items()
    }


def repair_history(settled: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all rows with their previous-, current- and next-day curves filled where possible."""
    repaired_df = with_lookups(settled, REPAIR_LOOKUPS).withColumns(repaired_curves())
    return repaired_df.select(
        *METER_DAY_KEYS,
        *CATEGORY_COLUMNS,
        *WEATHER_COLUMNS,
        *LABELLED_CURVES,
        *extra_columns,
    )


def is_usable(curves: Sequence[str] = tuple(LABELLED_CURVES)) -> Column:
    """Return whether a repaired row has every weather value and every hour of ``curves``."""
    condition = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in WEATHER_COLUMNS))
    for name in curves:
        condition &= is_complete(name)
    return condition


def label(settled: DataFrame, require_labels: bool = True) -> DataFrame:
    """Return the repaired, labelled rows that models can use. Dropped rows still supply history.

    If ``require_labels`` is false, ``tload_curve`` may contain nulls, as it does at forecast time.
    """
    required_curves = (
        LABELLED_CURVES if require_labels else ["dload_curve", "load_curve"]
    )
    return repair_history(settled).filter(is_usable(required_curves))


def unpivot_blocks_by_date(packed_df: DataFrame) -> DataFrame:
    """Unpivot each dated row's four blocks into ``load_curve`` rows with their ``reading_date``."""
    observations = [
        F.struct(
            F.lit(source.name).alias("source"),
            F.date_sub("stat_date", source.lag).alias("reading_date"),
            F.col(curve(source.block)).alias("load_curve"),
        )
        for source in LOAD_SOURCES
    ]
    return packed_df.select(*METER_DAY_KEYS, F.inline(F.array(*observations)))


def reconstruct_history(settled: DataFrame) -> DataFrame:
    """Reconstruct each meter's load for every day with readings, including undelivered days.

    ``n_own``, ``n_month``, ``n_week`` and ``n_day`` count the hours that each source supplied.
    """
    tags = {source.name: tag for tag, source in enumerate(LOAD_SOURCES)}
    source_curves = [
        F.first(
            F.when(F.col("source") == name, F.col("load_curve")), ignorenulls=True
        ).alias(name)
        for name in tags
    ]
    hour_counts = [
        (N_HOURS - F.size(F.array_remove("suppliers", tag))).alias(f"n_{name}")
        for name, tag in tags.items()
    ]
    return (
        unpivot_blocks_by_date(settled.repartition("mp_id"))
        .filter(F.array_max("load_curve").isNotNull())
        .groupBy("mp_id", "reading_date")
        .agg(*source_curves)
        .withColumn("suppliers", hourly_source_tags(tags))
        .select(
            "mp_id",
            "reading_date",
            coalesce_curves(list(tags)).alias("load_curve"),
            *hour_counts,
        )
    )


def rebuild_lags(settled: DataFrame) -> DataFrame:
    """Return each row's load with the three lag blocks recomputed from the meter's own loads."""
    lookups = {
        curve(source.block): Lookup("load", -source.lag)
        for source in reversed(LAG_SOURCES)
    }
    lags = [
        F.coalesce(lookup.name, empty_curve()).alias(name)
        for name, lookup in lookups.items()
    ]
    return with_lookups(settled, lookups.values()).select(
        *METER_DAY_KEYS, "load_curve", *lags
    )


def aggregate_area_load(settled: DataFrame) -> DataFrame:
    """Sum the repaired load by area, day and hour, with meter and non-null value counts."""
    return (
        explode_by_hour(
            repair_history(settled), ["area_no", "stat_date"], load="load_curve"
        )
        .groupBy("area_no", "stat_date", "hour_no")
        .agg(
            F.count("*").alias("n_meters"),
            F.count("load").alias("n_values"),
            F.sum("load").alias("total_load"),
        )
    )
