"""Streaming jobs that forecast from the delivery feed and track forecast errors against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcast.layout import build_schema_ddl
from loadcast.models.bank import ModelBank
from loadcast.models.families import FORECAST_CURVES
from loadcast.operators.errors import compute_error_metrics
from loadcast.operators.history import is_usable
from loadcast.operators.latest import get_latest_rows
from loadcast.operators.meter_days import pack_rows, filter_valid_dates
from loadcast.operators.outside_forecasts import join_forecasts_with_actuals
from loadcast.plans.store import MeterDayStore
from loadcast.sources.corrected_table import CorrectedTable
from loadcast.sources.day_table import DayTable, is_in_days
from loadcast.sources.tables import read_parquet_as
from loadcast.streaming.runner import start_stream

_FORECAST_KEY = ["mp_id", "target_date"]
_RECENCY_COLUMNS = ["received_at", "delivery_id"]


def open_live_forecasts_table(spark: SparkSession, folder: str) -> CorrectedTable:
    """Return the table maintained by :func:`forecast_feed`."""
    schema = f"{build_schema_ddl(_FORECAST_KEY + _RECENCY_COLUMNS)}, {FORECAST_CURVES['lr']} array<double>"
    return CorrectedTable(spark, f"{folder}/forecasts", schema, "target_date")


def forecast_feed(
    feed: DataFrame, model_folder: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a day-ahead linear forecast from each meter-day's latest usable delivery.

    A delivery is usable if it is within the outlier fences fitted in training and has complete
    weather data and complete load curves for the current and previous day. Missing values are not
    imputed, because the redundant readings that could fill them arrive later.
    """
    model_bank = ModelBank.serving(feed.sparkSession, model_folder)
    preprocessor = model_bank.preparation()
    score = model_bank.scorer(["lr"])

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_rows(
            existing.unionByName(incoming), _FORECAST_KEY, _RECENCY_COLUMNS
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        usable = (
            pack_rows(filter_valid_dates(preprocessor.fences.clean(batch_df)))
            .drop("wload_curve", "mload_curve")
            .filter(is_usable(["dload_curve", "load_curve"]))
            .withColumn("target_date", F.date_add("stat_date", 1))
        )
        scored = score(
            preprocessor.encode(
                get_latest_rows(usable, _FORECAST_KEY, _RECENCY_COLUMNS)
            )
        )
        forecasts = scored.select(
            *_FORECAST_KEY, *_RECENCY_COLUMNS, FORECAST_CURVES["lr"]
        )
        open_live_forecasts_table(batch_df.sparkSession, folder).merge(
            forecasts, keep_latest
        )

    return start_stream(feed, process_batch, folder, every)


def open_daily_errors_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the report table maintained by :func:`track_errors`."""
    schema = (
        "forecaster string, target_day date, n_pairs bigint, rmse double, mae double"
    )
    return DayTable(spark, f"{folder}/daily_errors", schema, "target_day")


def track_errors(
    feed: DataFrame, forecasts_path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Update each external forecaster's daily error metrics as actuals and corrections arrive."""
    forecasts = read_parquet_as(feed.sparkSession, forecasts_path, "outside_forecasts")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        actuals = MeterDayStore(batch_df.sparkSession, folder, ["load_curve"])
        days = actuals.merge(batch_df)
        pairs = join_forecasts_with_actuals(
            actuals.read(days), forecasts.filter(is_in_days(days, "target_day"))
        )
        metrics = compute_error_metrics(pairs, ["forecaster", "target_day"])
        open_daily_errors_table(batch_df.sparkSession, folder).overwrite_days(
            metrics, days
        )

    return start_stream(feed, process_batch, folder, every)
