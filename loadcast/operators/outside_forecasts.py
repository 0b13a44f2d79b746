"""Join third-party day-ahead forecasts with actual meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, pack_curve
from loadcast.functions.days import parse_date
from loadcast.operators.latest import get_latest_rows

_FORECAST_JOIN_KEY = ["mp_id", "target_day"]


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecast per forecaster, meter and day, packed into ``fc_curve``."""
    packed_df = forecasts_df.select(
        *_FORECAST_JOIN_KEY, "forecaster", "issued_at", "forecast_id", pack_curve("fc")
    )
    return get_latest_rows(
        packed_df, [*_FORECAST_JOIN_KEY, "forecaster"], ["issued_at", "forecast_id"]
    )


def join_latest_forecasts(readings_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Left join flat readings with each forecaster's latest forecast for the same meter and day.

    Duplicate readings are kept, so a join key can be skewed. Nothing downstream depends on the
    join's partitioning, so adaptive query execution can split that key across many tasks.
    """
    target_day = parse_date().alias("target_day")
    return (
        readings_df.select("mp_id", "stat_cycle", target_day, pack_curve("load"))
        .join(get_latest_forecasts(forecasts_df), _FORECAST_JOIN_KEY, "left")
        .select(
            "mp_id", "stat_cycle", "forecaster", "forecast_id", "load_curve", "fc_curve"
        )
    )


def join_forecasts_with_actuals(
    meter_days_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Return one ``forecast`` and ``actual`` pair per forecaster, meter, day and hour.

    Negative readings are fault codes and are excluded. The readings' other columns are preserved.
    """
    actuals_df = meter_days_df.withColumnRenamed("stat_date", "target_day")
    joined_df = actuals_df.join(get_latest_forecasts(forecasts_df), _FORECAST_JOIN_KEY)
    scalar_cols = [name for name in joined_df.columns if not name.endswith("_curve")]
    pairs_df = explode_by_hour(
        joined_df, scalar_cols, forecast="fc_curve", actual="load_curve"
    )
    return pairs_df.filter("forecast IS NOT NULL AND actual >= 0")


def aggregate_by_area(pairs_df: DataFrame) -> DataFrame:
    """Sum forecasts and actuals over the same meters by forecaster, area, day and hour."""
    return pairs_df.groupBy("forecaster", "area_no", "target_day", "hour_no").agg(
        F.count("*").alias("n_meters"),
        F.sum("forecast").alias("forecast_total"),
        F.sum("actual").alias("actual_total"),
    )
