"""Accuracy of external forecasts and naive baselines on the scoring file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, flatten_curves
from loadcast.layout import CATEGORY_COLUMNS, LAG_SOURCES, curve
from loadcast.operators.errors import (
    average_over_hours,
    compute_error_quantiles,
    compute_error_metrics,
    compute_segment_metrics,
    top_meters_by_mae,
)
from loadcast.operators.meter_days import deduplicate_meter_days
from loadcast.operators.outside_forecasts import (
    aggregate_by_area,
    join_latest_forecasts,
    join_forecasts_with_actuals,
)
from loadcast.runtime import new_scratch_path
from loadcast.sources.exports import export_csv, export_json
from loadcast.sources.tables import read_table


def attach_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to the latest external forecasts for its day, and export as CSV."""
    readings_df = read_table(spark, data_dir, "meter_day_test")
    forecasts_df = read_table(spark, data_dir, "outside_forecasts")
    joined_df = flatten_curves(join_latest_forecasts(readings_df, forecasts_df))
    export_csv(joined_df, new_scratch_path(spark, "attached-forecasts"))
    return joined_df


def forecast_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE per forecaster and hour of the day."""
    return compute_error_metrics(
        _load_forecast_pairs(spark, data_dir), ["forecaster", "hour_no"]
    )


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each forecaster's mean hourly errors to a JSON report and read it back."""
    report_df = average_over_hours(
        forecast_errors_by_hour(spark, data_dir), "forecaster"
    )
    return export_json(report_df, new_scratch_path(spark, "error-report"))


def forecast_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's pooled error by area, by day class, by usage class and overall."""
    return compute_segment_metrics(
        _load_forecast_pairs(spark, data_dir), "forecaster", CATEGORY_COLUMNS
    )


def area_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum meter forecasts and the same meters' actual load by area and hour."""
    return aggregate_by_area(_load_forecast_pairs(spark, data_dir))


def worst_forecast_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 meters with the highest MAE for each forecaster."""
    return top_meters_by_mae(_load_forecast_pairs(spark, data_dir), "forecaster", 20)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast bands (5th, 50th and 95th error percentiles) per forecaster and hour."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return compute_error_quantiles(
        _load_forecast_pairs(spark, data_dir),
        ["forecaster", "hour_no"],
        quantiles,
        0.005,
    )


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly errors of persistence baselines with lags of 1, 7 and 31 days."""
    lag_columns = [F.col(curve(lag.block)).alias(lag.name) for lag in LAG_SOURCES]
    deduplicated_df = deduplicate_meter_days(
        read_table(spark, data_dir, "meter_day_test")
    )
    curves_df = deduplicated_df.unpivot(
        "load_curve", lag_columns, "baseline", "copy_curve"
    )
    pairs_df = explode_by_hour(
        curves_df, ["baseline"], forecast="copy_curve", actual="load_curve"
    )
    return compute_error_metrics(
        pairs_df.filter("forecast >= 0 AND actual >= 0"), ["baseline", "hour_no"]
    )


def _load_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated_df = deduplicate_meter_days(
        read_table(spark, data_dir, "meter_day_test")
    )
    return join_forecasts_with_actuals(
        deduplicated_df, read_table(spark, data_dir, "outside_forecasts")
    )
