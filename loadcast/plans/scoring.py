"""Scoring jobs. Each reads a CSV or Parquet file and uses a model bank without modifying it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, flatten_curves
from loadcast.layout import METER_DAY_KEYS, N_HOURS, build_schema_ddl
from loadcast.models.bank import ModelBank, with_predictions
from loadcast.models.evaluation import family_errors
from loadcast.models.families import FAMILIES, FORECAST_CURVES
from loadcast.operators.latest import get_latest_rows
from loadcast.plans.preparation import prepare_scoring, prepare_training
from loadcast.runtime import TaskTimer, materialise, create_local_df
from loadcast.sources.day_table import DayTable
from loadcast.sources.exports import export_csv, export_json
from loadcast.sources.tables import read_meter_days

EXPORTED_CURVES = ["tload_curve", *FORECAST_CURVES.values()]
_NEXT_DAY_KEY = ["mp_id", "hour_no", "target_date"]
_NEXT_DAY_VALUES = {"today_load": "load_curve"} | {
    f"{family}_forecast": name for family, name in FORECAST_CURVES.items()
}


def forecast(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Export and return each model family's next-day forecast for every usable meter-day.

    Writes to ``output``: ``forecasts`` (CSV: meter, day, actuals and forecasts, one column per
    hour), ``report`` (JSON: error metrics and task seconds per family) and the prepared rows.
    """
    bank = _open_complete_bank(spark, model_folder)
    prepared_df = prepare_scoring(
        read_meter_days(spark, input_path), bank.preparation(), output
    )
    scored_df = _score_and_report(bank, prepared_df, f"{output}/report")
    export_df = flatten_curves(scored_df.select(*METER_DAY_KEYS, *EXPORTED_CURVES))
    return export_csv(export_df, f"{output}/forecasts")


def backtest(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Like :func:`forecast`, but refit preprocessing on the input and score fully labelled days.

    This shows how the models perform on data that has drifted from the training data. The export
    omits the date, leaving 97 columns.
    """
    bank = _open_complete_bank(spark, model_folder)
    df = read_meter_days(spark, input_path)
    prepared_df = prepare_training(df, output, bank.settings.fence_mode)
    scored_df = _score_and_report(bank, prepared_df, f"{output}/report")
    export_df = flatten_curves(scored_df.select("mp_id", *EXPORTED_CURVES))
    return export_csv(export_df, f"{output}/forecasts")


def evaluate(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Return each family's errors by hour, and write them to ``report`` in the output folder."""
    bank = _open_complete_bank(spark, model_folder)
    prepared_df = bank.preparation().transform(read_meter_days(spark, input_path))
    timers = {family: TaskTimer(spark) for family in FAMILIES}
    errors_df = family_errors(bank.scorer(FAMILIES, timers)(prepared_df), bank.labels())
    return write_report(errors_df, timers, f"{output}/report")


def forecast_latest(
    spark: SparkSession, input_path: str, model_folder: str, output: str
) -> DataFrame:
    """Forecast the 24 hours after each meter's latest usable day, and return the forecasts.

    They are upserted into the table at ``output``, which is partitioned by target date, so a
    meter with stale data never overwrites other meters' forecasts for an earlier day.
    """
    bank = _open_complete_bank(spark, model_folder)
    scored_df = bank.score(
        _prepare_latest_days(bank, read_meter_days(spark, input_path))
    )
    target_date = F.date_add("stat_date", 1).alias("target_date")
    hourly_df = explode_by_hour(scored_df, ["mp_id", target_date], **_NEXT_DAY_VALUES)
    forecasts_df = materialise(
        hourly_df.select(*_NEXT_DAY_KEY, *_NEXT_DAY_VALUES), "next-day"
    )
    open_next_day_table(spark, output).upsert(forecasts_df, _NEXT_DAY_KEY)
    return forecasts_df


def open_next_day_table(spark: SparkSession, path: str) -> DayTable:
    """Open the forecast table maintained by :func:`forecast_latest`."""
    values_ddl = ", ".join(f"{name} double" for name in _NEXT_DAY_VALUES)
    return DayTable(
        spark, path, f"{build_schema_ddl(_NEXT_DAY_KEY)}, {values_ddl}", "target_date"
    )


def forecast_days_ahead(bank: ModelBank, df: DataFrame, n_days: int) -> DataFrame:
    """Return hourly linear forecasts for ``n_days`` after each meter's latest usable flat row.

    Each day's forecast is the next day's input; category codes and weather are held constant.
    """
    models = bank.load("lr")
    predict = models and partial(models.predict_days, n_days=n_days)
    scored_df = with_predictions(_prepare_latest_days(bank, df), curves=predict)
    days_ahead = F.expr(f"int(at div {N_HOURS}) + 1")
    return scored_df.select(
        *METER_DAY_KEYS, F.posexplode("curves").alias("at", "forecast")
    ).select(
        "mp_id",
        days_ahead.alias("days_ahead"),
        (F.col("at") % N_HOURS).alias("hour_no"),
        F.date_add("stat_date", days_ahead).alias("target_date"),
        "forecast",
    )


def write_report(
    errors_df: DataFrame, timers: Mapping[str, TaskTimer], path: str
) -> DataFrame:
    """Write each family's hourly errors and task seconds as JSON, and return the errors."""
    errors_df = materialise(errors_df, "errors")
    timings = [(family, timer.seconds) for family, timer in timers.items()]
    timings = create_local_df(
        errors_df.sparkSession, timings, "family string, seconds double"
    )
    hourly_metrics = F.sort_array(F.collect_list(F.struct("hour_no", "rmse", "mae")))
    report_df = (
        errors_df.groupBy("family", "n_rows", "avg_rmse", "avg_mae")
        .agg(hourly_metrics["rmse"].alias("rmse"), hourly_metrics["mae"].alias("mae"))
        .join(timings, "family", "right")
    )
    export_json(report_df.coalesce(1), path)
    return errors_df


def _open_complete_bank(spark: SparkSession, model_folder: str) -> ModelBank:
    """Open the serving model bank, failing before any data is read if a model is missing."""
    bank = ModelBank.serving(spark, model_folder)
    for family in FAMILIES:
        bank.cards(family)
    return bank


def _prepare_latest_days(bank: ModelBank, df: DataFrame) -> DataFrame:
    prepared_df = bank.preparation().transform(df, require_labels=False)
    return get_latest_rows(prepared_df, ["mp_id"], ["stat_date"])


def _score_and_report(
    bank: ModelBank, prepared_df: DataFrame, report_path: str
) -> DataFrame:
    """Score prepared rows with all families, write the JSON report, and return the scored rows."""
    timers = {family: TaskTimer(bank.spark) for family in FAMILIES}
    scored_df = bank.scorer(FAMILIES, timers)(prepared_df)
    scored_df = materialise(
        scored_df.select(*METER_DAY_KEYS, "load_curve", *EXPORTED_CURVES), "scored"
    )
    write_report(family_errors(scored_df, bank.labels()), timers, report_path)
    return scored_df
