"""Forecast each area's total load across all reporting meters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour
from loadcast.layout import HOURS, METER_DAY_KEYS
from loadcast.models.bank import ModelBank
from loadcast.models.families import FORECAST_CURVES
from loadcast.operators.meter_days import keep_most_complete
from loadcast.runtime import materialise
from loadcast.sources.day_table import DayTable
from loadcast.sources.tables import read_meter_days

_SCHEMA = (
    "area_no int, target_date date, hour_no int, n_model bigint, n_fallback bigint, "
    "n_uncovered bigint, model_total double, fallback_total double, forecast_total double"
)


def open_area_table(spark: SparkSession, path: str) -> DayTable:
    """Return the output table of :func:`forecast_areas`."""
    return DayTable(spark, path, _SCHEMA, "target_date")


def forecast_areas(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Return day-ahead load totals by area and hour, overwriting those dates in ``output``.

    The linear models can't score outliers, such as large consumers, or incomplete rows. These fall
    back to the meter's latest valid load for that hour, or count as uncovered if there is none.
    """
    bank = ModelBank.serving(spark, model_folder)
    readings_df = read_meter_days(spark, input_path)
    scored_df = bank.score(
        bank.preparation().transform(readings_df, require_labels=False), ["lr"]
    )
    # Spark estimates arrays at one element and would broadcast forecasts that grow with the input.
    forecasts_df = scored_df.select(*METER_DAY_KEYS, FORECAST_CURVES["lr"]).hint(
        "merge"
    )
    meter_days_df = _with_fallback(keep_most_complete(readings_df)).join(
        forecasts_df, METER_DAY_KEYS, "left"
    )
    key_cols = ["area_no", F.date_add("stat_date", 1).alias("target_date")]
    totals_df = (
        explode_by_hour(
            meter_days_df, key_cols, model=FORECAST_CURVES["lr"], latest="latest_curve"
        )
        .withColumn("fallback", F.when(F.isnull("model"), F.col("latest")))
        .groupBy("area_no", "target_date", "hour_no")
        .agg(
            F.count("model").alias("n_model"),
            F.count("fallback").alias("n_fallback"),
            F.count_if(F.isnull("model") & F.isnull("fallback")).alias("n_uncovered"),
            F.coalesce(F.sum("model"), F.lit(0.0)).alias("model_total"),
            F.coalesce(F.sum("fallback"), F.lit(0.0)).alias("fallback_total"),
        )
        .withColumn("forecast_total", F.col("model_total") + F.col("fallback_total"))
    )
    totals_df = materialise(totals_df, "area-forecasts")
    open_area_table(spark, output).overwrite_days(totals_df, days=[])
    return totals_df


def _with_fallback(meter_days_df: DataFrame) -> DataFrame:
    """Forward-fill each hour's latest non-null, non-negative load across a meter's days."""
    history_window = Window.partitionBy("mp_id").orderBy("stat_date")
    loads = (F.col("load_curve")[hour] for hour in HOURS)
    latest_loads = [
        F.last(F.when(load >= 0, load), ignorenulls=True).over(history_window)
        for load in loads
    ]
    return meter_days_df.select(
        *METER_DAY_KEYS, "area_no", F.array(latest_loads).alias("latest_curve")
    )
