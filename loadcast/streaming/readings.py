"""Streaming jobs that maintain clean, up-to-date tables of readings from the delivery feed.

Each takes a stream from :func:`loadcast.streaming.runner.read_feed`, stores its tables and
checkpoint in ``folder``, and returns the started query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcast.layout import PACKED_VALUE_COLUMNS, build_schema_ddl
from loadcast.operators.deliveries import deduplicate_deliveries
from loadcast.operators.fences import Fences, all_zero
from loadcast.operators.meter_days import pack_rows, with_stat_date
from loadcast.plans.labels import open_labelled_table, refresh_labels
from loadcast.plans.store import DELIVERY_SCHEMA, MeterDayStore
from loadcast.runtime import cached
from loadcast.sources.corrected_table import CorrectedTable
from loadcast.sources.day_table import DayTable
from loadcast.streaming.runner import start_stream

_DEDUP_COLUMNS = ["mp_id", "stat_cycle", *PACKED_VALUE_COLUMNS]
_SCREENED_SCHEMA = (
    f"{DELIVERY_SCHEMA}, verdict string, bad_column string, bad_value double"
)


def open_distinct_rows_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table maintained by :func:`deduplicate_feed`."""
    return DayTable(
        spark,
        f"{folder}/distinct_rows",
        build_schema_ddl([*_DEDUP_COLUMNS, "stat_date"]),
    )


def deduplicate_feed(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate meter-day rows across deliveries, appending each distinct row once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped = with_stat_date(pack_rows(batch_df).select(_DEDUP_COLUMNS).distinct())
        open_distinct_rows_table(batch_df.sparkSession, folder).append_new(
            deduped, _DEDUP_COLUMNS
        )

    return start_stream(feed, process_batch, folder, every)


def open_screened_tables(spark: SparkSession, folder: str) -> tuple[DayTable, DayTable]:
    """Return the passed and rejected tables of :func:`screen_feed`, partitioned by arrival date."""
    return (
        DayTable(spark, f"{folder}/passed", _SCREENED_SCHEMA, "received_date"),
        DayTable(spark, f"{folder}/rejected", _SCREENED_SCHEMA, "received_date"),
    )


def screen_feed(
    feed: DataFrame, fences_path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Validate deliveries against saved outlier fences and route them by ``verdict``.

    ``ok`` rows go to the passed table; ``outlier`` and ``all_zero`` rows go to the rejected table.
    """
    fences = Fences.load(feed.sparkSession, fences_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        verdict = F.when(F.col("bad_column").isNotNull(), "outlier").when(
            all_zero(), "all_zero"
        )
        validated = (
            batch_df.withColumn("bad_column", fences.column_of(fences.breached_step()))
            .withColumn("bad_value", fences.breaching_value())
            .withColumn("verdict", verdict.otherwise("ok"))
        )
        passed, rejected = open_screened_tables(batch_df.sparkSession, folder)
        with cached(deduplicate_deliveries(validated)) as deliveries:
            passed.append_new(deliveries.filter("verdict = 'ok'"), ["delivery_id"])
            rejected.append_new(deliveries.filter("verdict != 'ok'"), ["delivery_id"])

    return start_stream(feed, process_batch, folder, every)


def upsert_feed(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into the :class:`MeterDayStore` in ``folder``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store = MeterDayStore(batch_df.sparkSession, folder)
        store.set_aside_unreadable(batch_df)
        store.merge(batch_df)

    return start_stream(feed, process_batch, folder, every)


def open_live_labels_table(spark: SparkSession, folder: str) -> CorrectedTable:
    """Return the table maintained by :func:`label_feed`."""
    return open_labelled_table(spark, f"{folder}/labelled")


def label_feed(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish each labelled row once it is complete, and update it when a delivery changes it."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        refresh_labels(
            MeterDayStore(spark, folder),
            open_live_labels_table(spark, folder),
            batch_df,
        )

    return start_stream(feed, process_batch, folder, every)
