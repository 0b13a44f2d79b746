"""Outlier removal from the training file, and reports on the rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.fences import (
    all_zero,
    fit_independent_fences,
    fit_sequential_fences,
)
from loadcast.operators.meter_days import pack_rows
from loadcast.operators.meter_fences import fit_meter_fences
from loadcast.operators.profiling import (
    count_rejections_by_meter,
    build_preparation_funnel,
)
from loadcast.plans.cleaning import clean
from loadcast.runtime import new_scratch_path
from loadcast.sources.tables import read_table


def sequential_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 100 fences, each on rows passing earlier ones; return bounds and drop counts."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    fences = fit_sequential_fences(train_df)
    fences.save(spark, f"{new_scratch_path(spark, 'cleaning')}/fences.json")
    return fences.step_table(spark, train_df.count())


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the sequential fences and aren't all zero, and save the fences."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    fences = fit_sequential_fences(train_df)
    fences.save(spark, f"{new_scratch_path(spark, 'cleaning')}/fences.json")
    return pack_rows(fences.clean(train_df))


def single_pass_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that aren't all zero and pass exact fences, each fitted on the whole file."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return pack_rows(fit_independent_fences(train_df).clean(train_df))


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers (by approximate quartiles) and all-zero rows; save fences and cleaned rows."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    fences = clean(train_df, new_scratch_path(spark, "cleaning"), "approximate")
    is_outlier = F.isnotnull(fences.breached_step()).alias("outlier")
    return train_df.select(
        "mp_id", "stat_cycle", is_outlier, all_zero().alias("all_zero")
    )


def per_meter_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fences per meter, so small consumers don't determine the bounds for large ones."""
    return fit_meter_fences(read_table(spark, data_dir, "meter_day_train"))


def meter_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by cleaning per meter and reason, to find meters absent from training."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return count_rejections_by_meter(train_df, fit_sequential_fences(train_df))


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows and meters remaining after each of the seven preprocessing stages."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return build_preparation_funnel(train_df, fit_sequential_fences(train_df))
