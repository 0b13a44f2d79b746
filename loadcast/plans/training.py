"""Training job that builds a model bank from a meter-day file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadcast.models.bank import LabelSummary, ModelBank
from loadcast.models.families import DEFAULT_SETTINGS, FAMILIES, TrainingSettings
from loadcast.plans.preparation import load_preparation, prepare_training, read_prepared
from loadcast.runtime import create_local_df
from loadcast.sources.exports import export_json
from loadcast.sources.tables import compute_input_fingerprint, read_meter_days


class ResumeError(ValueError):
    """The run to be resumed had another input or other settings."""


@dataclass(frozen=True)
class TrainingRun:
    """The model bank, its prepared training rows, and the hours fitted per family by this call."""

    bank: ModelBank
    prepared: DataFrame
    fitted: dict[str, list[int]]


def train(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    families: Sequence[str] = FAMILIES,
    resume: bool = False,
    max_models: int | None = None,
) -> TrainingRun:
    """Preprocess a CSV or Parquet file and save a model per family and hour in ``model_folder``.

    The folder also holds the outputs of :mod:`loadcast.plans.preparation` and
    ``training_report``, the training seconds per family as JSON.

    By default existing models are invalidated at the start, so use a new folder if scoring must
    continue during training. With ``resume``, the last run's preprocessor and completed models are
    reused, provided that the input files and settings match. ``max_models`` limits the models
    fitted per call, so that a long run can be split across several batch windows.
    """
    fingerprint = compute_input_fingerprint(spark, input_path)
    bank = (
        _find_resumable_bank(spark, model_folder, fingerprint, settings)
        if resume
        else None
    )
    if not (bank and bank.has_preparation()):
        # Open the input first, so that a bad input fails before existing models are invalidated.
        bank = start_training(
            read_meter_days(spark, input_path), model_folder, fingerprint, settings
        )
    return fit_missing(bank, families, max_models)


def start_training(
    df: DataFrame, model_folder: str, input_fingerprint: str, settings: TrainingSettings
) -> ModelBank:
    """Start a new run in ``model_folder`` by preparing flat rows and saving the preprocessor."""
    spark = df.sparkSession
    bank = ModelBank.start(spark, model_folder, input_fingerprint, settings)
    label_summary = LabelSummary.of(
        prepare_training(df, model_folder, settings.fence_mode)
    )
    bank.save_preparation(load_preparation(spark, model_folder), label_summary)
    return bank


def fit_missing(
    bank: ModelBank, families: Sequence[str] = FAMILIES, max_models: int | None = None
) -> TrainingRun:
    """Fit up to ``max_models`` models missing from a prepared bank, and report training times."""
    prepared_df = read_prepared(bank.spark, bank.folder)
    missing_models = [
        (family, hour) for family in families for hour in bank.missing_hours(family)
    ]
    hours_by_family = {
        f: [hour for family, hour in missing_models[:max_models] if family == f]
        for f in families
    }
    bank.fit(prepared_df, hours_by_family)

    timings = [(family, bank.seconds(family)) for family in families]
    report_df = create_local_df(bank.spark, timings, "family string, seconds double")
    export_json(report_df.coalesce(1), f"{bank.folder}/training_report")
    return TrainingRun(bank, prepared_df, hours_by_family)


def _find_resumable_bank(
    spark: SparkSession, folder: str, fingerprint: str, settings: TrainingSettings
) -> ModelBank | None:
    bank = ModelBank.find(spark, folder)
    if bank and bank.input_fingerprint != fingerprint:
        raise ResumeError(f"the run in {folder} was started on another input")
    if bank and bank.settings != settings.or_partitions(bank.settings.tree_partitions):
        raise ResumeError(
            f"the run in {folder} was started with other settings: {bank.settings}"
        )
    return bank
