"""Compare per-meter ARIMA models with the pooled models in a model bank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcast.layout import METER_DAY_KEYS
from loadcast.models.arima import ARIMA_CURVE, PARAMETER_TYPES, forecast_by_arima
from loadcast.models.bank import ModelBank
from loadcast.models.evaluation import family_errors
from loadcast.models.families import FAMILIES
from loadcast.plans.scoring import write_report
from loadcast.runtime import TaskTimer, write_table
from loadcast.sources.tables import read_meter_days


def compare_with_arima(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    model_folder: str,
    output: str,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Return hourly errors for ARIMA and the given families on the same prepared scoring rows.

    Writes ``arima_forecasts``, per-meter ``arima_parameters`` and a JSON ``report`` to ``output``.
    The report has hourly errors, averages and runtimes in seconds, which include fitting for ARIMA.
    """
    bank = ModelBank.serving(spark, model_folder)
    scoring_df = read_meter_days(spark, scoring_path)
    timers = {family: TaskTimer(spark) for family in (*families, "arima")}
    arima_df = forecast_by_arima(
        read_meter_days(spark, training_path), scoring_df, timers["arima"]
    )
    arima_df = write_table(arima_df, f"{output}/arima_forecasts")
    write_table(
        arima_df.select("mp_id", *PARAMETER_TYPES).distinct(),
        f"{output}/arima_parameters",
    )
    pooled_df = bank.scorer(families, timers)(bank.preparation().transform(scoring_df))
    forecasts_df = pooled_df.join(
        arima_df.select(*METER_DAY_KEYS, ARIMA_CURVE), METER_DAY_KEYS
    )
    errors_df = family_errors(forecasts_df, bank.labels(), families, arima=ARIMA_CURVE)
    return write_report(errors_df, timers, f"{output}/report")
