"""Queries that run the streaming jobs until all available feed data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.curves import flatten_curves
from loadcast.operators.fences import fit_sequential_fences
from loadcast.plans.store import MeterDayStore
from loadcast.plans.training import train
from loadcast.runtime import new_scratch_path
from loadcast.sources.tables import read_table, table_path
from loadcast.streaming import arrivals, forecasts, readings
from loadcast.streaming.runner import read_feed


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's meter-day rows, regardless of how often or how late they are re-sent."""
    output_dir = new_scratch_path(spark, "distinct-rows")
    readings.deduplicate_feed(_feed(spark, data_dir), output_dir).awaitTermination()
    return readings.open_distinct_rows_table(spark, output_dir).read().drop("stat_date")


def stream_upsert_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the store column by column and return the current meter-days."""
    store_dir = new_scratch_path(spark, "store")
    readings.upsert_feed(_feed(spark, data_dir), store_dir).awaitTermination()
    return MeterDayStore(spark, store_dir).read().drop("origin")


def stream_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery using the outlier fences saved from the training data."""
    output_dir = new_scratch_path(spark, "screening")
    fences_path = f"{output_dir}/fences.json"
    fit_sequential_fences(read_table(spark, data_dir, "meter_day_train")).save(
        spark, fences_path
    )
    readings.screen_feed(
        _feed(spark, data_dir), fences_path, output_dir
    ).awaitTermination()
    valid_df, rejected_df = (
        table.read() for table in readings.open_screened_tables(spark, output_dir)
    )
    return valid_df.unionByName(rejected_df).select(
        "delivery_id", "mp_id", "stat_cycle", "verdict", "bad_column", "bad_value"
    )


def stream_next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build imputed, labelled rows from the feed's readings, lagged copies and corrections."""
    output_dir = new_scratch_path(spark, "live-labels")
    readings.label_feed(_feed(spark, data_dir), output_dir).awaitTermination()
    return readings.open_live_labels_table(spark, output_dir).read()


def stream_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day hourly loads for each meter-day in the feed with the saved linear models."""
    output_dir = new_scratch_path(spark, "live-forecasts")
    model_dir = new_scratch_path(spark, "models")
    train(spark, table_path(data_dir, "meter_day_train"), model_dir, families=["lr"])
    forecasts.forecast_feed(
        _feed(spark, data_dir), model_dir, output_dir
    ).awaitTermination()
    return flatten_curves(
        forecasts.open_live_forecasts_table(spark, output_dir)
        .read()
        .drop("received_at")
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external forecaster's daily error against the feed's corrected actuals."""
    output_dir = new_scratch_path(spark, "live-errors")
    forecasts_path = table_path(data_dir, "outside_forecasts")
    forecasts.track_errors(
        _feed(spark, data_dir), forecasts_path, output_dir
    ).awaitTermination()
    return forecasts.open_daily_errors_table(spark, output_dir).read()


def stream_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meters that reported per reading date, and those in time for the day-ahead run."""
    output_dir = new_scratch_path(spark, "arrivals")
    arrivals.report_arrivals(_feed(spark, data_dir), output_dir).awaitTermination()
    return arrivals.open_arrivals_table(spark, output_dir).read()


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "meter_day_feed"))
