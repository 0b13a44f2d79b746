"""Point-in-time replay of daily forecast runs, using only the deliveries received by each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, coalesce_curves, flatten_curves
from loadcast.layout import (
    CATEGORY_COLUMNS,
    METER_DAY_KEYS,
    PACKED_VALUE_COLUMNS,
    WEATHER_COLUMNS,
)
from loadcast.models.bank import ModelBank
from loadcast.models.families import FORECAST_CURVES
from loadcast.operators.deliveries import merge_deliveries
from loadcast.operators.errors import compute_error_metrics
from loadcast.operators.fences import Fences
from loadcast.operators.history import is_usable, label
from loadcast.operators.meter_days import pack_rows, filter_valid_dates
from loadcast.runtime import materialise, write_table
from loadcast.sources.exports import export_json
from loadcast.sources.tables import read_parquet_as

_VIEWS = ["live", "hindsight"]
_CURVES = {
    "load": "load_curve",
    "dload": "dload_curve",
    "forecast": FORECAST_CURVES["lr"],
}


def replay_forecasts(
    spark: SparkSession, feed_path: str, model_folder: str, output: str
) -> DataFrame:
    """Return the live (point-in-time) and hindsight linear forecasts per meter, day and hour.

    The run for day D happens on D+1 and sees the data for D and earlier that was received by then.
    Writes to ``output``: ``curves`` (both forecasts), ``errors`` (hourly metrics where both exist)
    and ``coverage`` (counts of meter-days that have only one of the two).
    """
    bank = ModelBank.serving(spark, model_folder)
    preprocessor = bank.preparation()
    score = bank.scorer(["lr"])
    snapshots_df = _build_as_of_snapshots(
        read_parquet_as(spark, feed_path, "meter_day_feed"), preprocessor.fences
    )

    def score_view(view: str, usable_df: DataFrame, *extra_columns: str) -> DataFrame:
        curves = [
            F.col(name).alias(f"{view}_{suffix}") for suffix, name in _CURVES.items()
        ]
        return score(preprocessor.encode(usable_df)).select(
            *METER_DAY_KEYS, *curves, *extra_columns
        )

    imputed_df = label(snapshots_df.filter("waited IS NULL"), require_labels=False)
    hindsight_df = score_view("hindsight", imputed_df, "tload_curve")
    joined_df = score_view("live", _build_live_rows(snapshots_df)).join(
        hindsight_df, METER_DAY_KEYS, "full"
    )
    joined_df = write_table(joined_df, f"{output}/curves")

    columns = [f"{view}_{suffix}" for suffix in _CURVES for view in _VIEWS]
    hourly_df = explode_by_hour(
        joined_df, METER_DAY_KEYS, **dict(zip(columns, columns)), actual="tload_curve"
    )
    forecast_columns = [F.col(f"{view}_forecast").alias(view) for view in _VIEWS]
    pairs_df = hourly_df.dropna().unpivot(
        ["hour_no", "actual"], forecast_columns, "view", "forecast"
    )
    export_json(
        compute_error_metrics(pairs_df, ["view", "hour_no"]), f"{output}/errors"
    )
    coverage_df = joined_df.agg(
        F.count_if(F.isnull("hindsight_forecast")).alias("n_live_only"),
        F.count_if(F.isnull("live_forecast")).alias("n_hindsight_only"),
    )
    export_json(coverage_df, f"{output}/coverage")
    return hourly_df


def _build_as_of_snapshots(deliveries_df: DataFrame, fences: Fences) -> DataFrame:
    """Return cleaned meter-day snapshots as of ``waited`` days later (1, 2 or null for latest)."""
    delay_days = F.datediff(F.col("received_at").cast("date"), "stat_date")
    cutoffs = F.filter(
        F.lit([1, 2, None]), lambda cutoff: cutoff.isNull() | (delay_days <= cutoff)
    )
    visible_df = filter_valid_dates(deliveries_df).withColumn(
        "waited", F.explode(cutoffs)
    )
    merged_df = merge_deliveries(visible_df, keys=[*METER_DAY_KEYS, "waited"])
    flat_df = flatten_curves(
        merged_df.select(*METER_DAY_KEYS, "waited", *PACKED_VALUE_COLUMNS)
    )
    return pack_rows(fences.clean(materialise(flat_df, "known-days")))


def _build_live_rows(snapshots_df: DataFrame) -> DataFrame:
    """Build inputs without lookahead, imputing only the one-day lag from the prior day's load."""
    previous_day_df = snapshots_df.filter("waited = 2").select(
        "mp_id",
        F.date_add("stat_date", 1).alias("stat_date"),
        F.col("load_curve").alias("before"),
    )
    return (
        snapshots_df.filter("waited = 1")
        .join(previous_day_df, METER_DAY_KEYS, "left")
        .withColumn("dload_curve", coalesce_curves(["dload_curve", "before"]))
        .select(
            *METER_DAY_KEYS,
            *CATEGORY_COLUMNS,
            *WEATHER_COLUMNS,
            "dload_curve",
            "load_curve",
        )
        .filter(is_usable(["dload_curve", "load_curve"]))
    )
