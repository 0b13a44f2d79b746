"""A streaming report of meter counts and delivery delays per reading date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcast.operators.meter_days import filter_valid_dates
from loadcast.sources.day_table import DayTable
from loadcast.streaming.runner import start_stream

_RECEIPTS_SCHEMA = "stat_date date, delivery_id bigint, mp_id bigint, delay_days int"
_REPORT_SCHEMA = (
    "stat_date date, n_deliveries bigint, n_meters bigint, n_meters_in_time bigint, "
    "max_delay_days int"
)


def open_arrivals_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the report table maintained by :func:`report_arrivals`."""
    return DayTable(spark, f"{folder}/arrivals", _REPORT_SCHEMA)


def report_arrivals(
    feed: DataFrame, folder: str, every: str | None = None, allowed_delay_days: int = 1
) -> StreamingQuery:
    """Count deliveries, distinct meters and on-time meters for each reading date.

    Distinct counts are not additive across batches, so each delivery is logged in a narrow receipts
    table, from which the counts for the affected dates are recomputed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        receipts = DayTable(
            batch_df.sparkSession, f"{folder}/receipts", _RECEIPTS_SCHEMA
        )
        days = receipts.append_new(batch_df.distinct(), ["delivery_id"])
        report = (
            receipts.read(days)
            .groupBy("stat_date", "mp_id")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.min("delay_days").alias("first_delay"),
                F.max("delay_days").alias("last_delay"),
            )
            .groupBy("stat_date")
            .agg(
                F.sum("n_deliveries").alias("n_deliveries"),
                F.count("*").alias("n_meters"),
                F.count_if(F.col("first_delay") <= allowed_delay_days).alias(
                    "n_meters_in_time"
                ),
                F.max("last_delay").alias("max_delay_days"),
            )
        )
        open_arrivals_table(batch_df.sparkSession, folder).overwrite_days(report, days)

    delay = F.datediff(F.col("received_at").cast("date"), "stat_date").alias(
        "delay_days"
    )
    arrivals = filter_valid_dates(feed).select(
        "stat_date", "delivery_id", "mp_id", delay
    )
    return start_stream(arrivals, process_batch, folder, every)
