"""Queries that fit models on the training data and generate forecasts for the scoring data.

A query that needs saved models first trains the required families into a scratch directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, pack_blocks
from loadcast.layout import METER_DAY_KEYS, N_HOURS
from loadcast.models.arima import forecast_by_arima
from loadcast.models.evaluation import (
    boosting_errors,
    curve_errors,
    feature_weights,
    training_errors,
)
from loadcast.models.families import FAMILIES, FORECAST_CURVES
from loadcast.models.per_meter import apply_meter_regressions, fit_meter_regressions
from loadcast.operators.features import fit_preprocessor
from loadcast.plans import scoring
from loadcast.plans.area_forecasts import forecast_areas
from loadcast.plans.comparison import compare_with_arima
from loadcast.plans.promotion import retrain_and_promote
from loadcast.plans.replay import replay_forecasts
from loadcast.plans.training import TrainingRun, train
from loadcast.plans.validation import backtest_by_month, choose_families
from loadcast.runtime import new_scratch_path, write_table
from loadcast.sources.exports import export_json
from loadcast.sources.tables import read_table, table_path

_EXPORTED_BLOCKS = [name.removesuffix("_curve") for name in scoring.EXPORTED_CURVES]


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all 72 models and return each model's training error."""
    run = _train(spark, data_dir)
    return training_errors(run.bank, run.prepared)


def resume_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a training run halfway and resume it, flagging which models were ``reused``."""
    train_path = table_path(data_dir, "meter_day_train")
    model_dir = new_scratch_path(spark, "models")
    train(spark, train_path, model_dir, max_models=len(FAMILIES) * N_HOURS // 2)
    run = train(spark, train_path, model_dir, resume=True)
    fitted_keys = [
        f"{family} {hour}" for family, hours in run.fitted.items() for hour in hours
    ]
    is_reused = ~F.concat_ws(" ", "family", "hour_no").isin(fitted_keys)
    return training_errors(run.bank, run.prepared).select(
        "family",
        "hour_no",
        is_reused.alias("reused"),
        "n_rows",
        "label_std",
        "train_rmse",
    )


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported next-day actuals and all three families' forecasts for each scoring day."""
    return pack_blocks(_score(spark, data_dir, scoring.forecast), _EXPORTED_BLOCKS)


def backtest_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on scoring data preprocessed with its own statistics. The export omits dates."""
    return pack_blocks(_score(spark, data_dir, scoring.backtest), _EXPORTED_BLOCKS)


def evaluation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and average scoring errors for each model family and two baselines."""
    return _score(spark, data_dir, scoring.evaluate)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily production forecast with all families from each meter's latest usable day."""
    return _score(spark, data_dir, scoring.forecast_latest)


def area_day_ahead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's total next-day load, with a fallback for meters without a forecast."""
    return _score(spark, data_dir, forecast_areas, ["lr"])


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's forecast from deliveries received by then with one from all deliveries."""
    return _score(spark, data_dir, replay_forecasts, ["lr"], "meter_day_feed")


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and retrained models on the last two scoring weeks and serve the better set."""
    input_paths = [
        table_path(data_dir, f"meter_day_{split}") for split in ("train", "test")
    ]
    return retrain_and_promote(spark, *input_paths, _train(spark, data_dir).bank.folder)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actuals and forecasts from the 24 linear models for each scoring day."""
    return _forecast_with_family(spark, data_dir, "lr")


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actuals and forecasts from the 24 random forests for each scoring day."""
    return _forecast_with_family(spark, data_dir, "rf")


def boosted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actuals and forecasts from the 24 gradient-boosted models for each scoring day."""
    return _forecast_with_family(spark, data_dir, "gbt")


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week of hourly linear forecasts per meter, using each day's as input for the next."""
    model_bank = _train(spark, data_dir, ["lr"]).bank
    return scoring.forecast_days_ahead(
        model_bank, read_table(spark, data_dir, "meter_day_test"), 7
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances (share of error reduction) of each hour's random forest."""
    model_bank = _train(spark, data_dir, ["rf"]).bank
    return feature_weights(model_bank, "rf", "importances", "importance")


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of each hour's linear model."""
    model_bank = _train(spark, data_dir, ["lr"]).bank
    return feature_weights(model_bank, "lr", "coefficients", "coefficient")


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and scoring errors per boosting round, to check whether ten rounds suffice."""
    run = _train(spark, data_dir, ["gbt"])
    labelled_df = run.bank.preparation().transform(
        read_table(spark, data_dir, "meter_day_test")
    )
    return boosting_errors(run.bank, run.prepared, labelled_df)


def select_family_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families on the last two training weeks and save the best choice per hour."""
    output_dir = new_scratch_path(spark, "selection")
    train_df = read_table(spark, data_dir, "meter_day_train")
    comparison_df = write_table(choose_families(train_df), f"{output_dir}/comparison")
    export_json(
        comparison_df.filter("chosen").select("hour_no", "family"),
        f"{output_dir}/choice",
    )
    return comparison_df


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear models' errors per month, training only on the days before each month."""
    return backtest_by_month(read_table(spark, data_dir, "meter_day_train"))


def per_meter_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one linear regression per meter and hour, and save the coefficients."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    preprocessor = fit_preprocessor(train_df)
    coefficients_df = fit_meter_regressions(preprocessor.transform(train_df))
    saved_coefficients_df = write_table(
        coefficients_df, f"{new_scratch_path(spark, 'meter-lines')}/coefficients"
    )
    scoring_df = read_table(spark, data_dir, "meter_day_test")
    scored_df = apply_meter_regressions(
        saved_coefficients_df, preprocessor.transform(scoring_df, require_labels=False)
    )
    curve_columns = {
        "slope": "slopes",
        "actual": "tload_curve",
        "forecast": "line_tload_curve",
    }
    return explode_by_hour(
        scored_df, [*METER_DAY_KEYS, "n_train"], **curve_columns
    ).selectExpr(
        *METER_DAY_KEYS,
        "hour_no",
        "n_train",
        "slope IS NOT NULL AS fitted",
        "actual",
        "forecast",
    )


def per_meter_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actuals and forecasts from per-meter ARIMA models for each scoring day."""
    id_columns = [
        *METER_DAY_KEYS,
        F.date_add("stat_date", 1).alias("target_date"),
        "n_train",
        "fitted",
    ]
    scored_df = _forecast_arima_curves(spark, data_dir)
    return explode_by_hour(
        scored_df, id_columns, actual="tload_curve", forecast="arima_tload_curve"
    )


def arima_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and average ARIMA errors on the rows used to evaluate the pooled models."""
    input_paths = [
        table_path(data_dir, f"meter_day_{split}") for split in ("train", "test")
    ]
    model_dir = _train(spark, data_dir, []).bank.folder
    output_dir = new_scratch_path(spark, "comparison")
    return compare_with_arima(spark, *input_paths, model_dir, output_dir, families=[])


def compare_local_and_pooled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly errors of the pooled linear models and both per-meter models on the same rows."""
    run = _train(spark, data_dir, ["lr"])
    labelled_df = run.bank.preparation().transform(
        read_table(spark, data_dir, "meter_day_test")
    )
    scored_df = apply_meter_regressions(
        fit_meter_regressions(run.prepared), run.bank.score(labelled_df, ["lr"])
    )
    arima_df = _forecast_arima_curves(spark, data_dir).select(
        *METER_DAY_KEYS, "arima_tload_curve"
    )
    forecast_columns = {
        "lr": F.col(FORECAST_CURVES["lr"]),
        "meter_lines": F.col("line_tload_curve"),
        "arima": F.col("arima_tload_curve"),
        "persistence": F.col("load_curve"),
    }
    return curve_errors(scored_df.join(arima_df, METER_DAY_KEYS), forecast_columns)


def _train(
    spark: SparkSession, data_dir: str, families: Sequence[str] = FAMILIES
) -> TrainingRun:
    train_path = table_path(data_dir, "meter_day_train")
    return train(
        spark, train_path, new_scratch_path(spark, "models"), families=families
    )


def _score(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    families: Sequence[str] = FAMILIES,
    table: str = "meter_day_test",
) -> DataFrame:
    model_dir = _train(spark, data_dir, families).bank.folder
    return job(
        spark,
        table_path(data_dir, table),
        model_dir,
        new_scratch_path(spark, "scoring"),
    )


def _forecast_with_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    model_bank = _train(spark, data_dir, [family]).bank
    scoring_df = read_table(spark, data_dir, "meter_day_test")
    scored_df = model_bank.score(
        model_bank.preparation().transform(scoring_df, require_labels=False), [family]
    )
    return explode_by_hour(
        scored_df,
        METER_DAY_KEYS,
        actual="tload_curve",
        forecast=FORECAST_CURVES[family],
    )


def _forecast_arima_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, "meter_day_train")
    return forecast_by_arima(train_df, read_table(spark, data_dir, "meter_day_test"))
