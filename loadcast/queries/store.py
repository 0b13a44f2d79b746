"""Queries that build stored tables from the training data and update them from the feed."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators.history import label
from loadcast.plans.labels import (
    backfill,
    build_daily_manifest,
    open_labelled_table,
    refresh_labels,
)
from loadcast.plans.store import MeterDayStore
from loadcast.runtime import new_scratch_path
from loadcast.sources.tables import read_table


def upsert_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late rows and corrections column by column and return the stored meter-days."""
    store = MeterDayStore(spark, new_scratch_path(spark, "store"))
    store.initialise(read_table(spark, data_dir, "meter_day_train"))
    deliveries_df = read_table(spark, data_dir, "meter_day_feed")
    store.set_aside_unreadable(deliveries_df)
    store.merge(deliveries_df)
    return store.read().drop("last_delivery_id")


def refresh_labels_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the labelled table from the feed and return the inserted and updated meter-days."""
    store_dir = new_scratch_path(spark, "store")
    store = MeterDayStore(spark, store_dir)
    labelled_table = open_labelled_table(spark, f"{store_dir}/labelled")
    store.initialise(read_table(spark, data_dir, "meter_day_train"))
    labelled_table.overwrite(label(store.read()))
    deliveries_df = read_table(spark, data_dir, "meter_day_feed")
    refresh_labels(store, labelled_table, deliveries_df, f"{store_dir}/changes")
    return spark.read.parquet(f"{store_dir}/changes")


def backfill_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one month of the labelled table, resume for the rest and return the daily manifest."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    labelled_table = open_labelled_table(spark, new_scratch_path(spark, "labelled"))
    backfill(train_df, labelled_table, max_months=1)
    backfill(train_df, labelled_table)
    return build_daily_manifest(labelled_table.read())
