"""Data quality queries on the raw files: distributions, codes, drift, duplicates and conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.layout import MEASURE_COLUMNS, METER_DAY_KEYS
from loadcast.operators.fences import (
    APPROXIMATE_RANK_ERROR,
    fit_independent_fences,
    fit_sequential_fences,
)
from loadcast.operators.meter_days import deduplicate_with_counts, keep_most_complete
from loadcast.operators.profiling import audit_codes, measure_drift, profile_columns
from loadcast.runtime import new_scratch_path, write_table
from loadcast.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training measure: null and zero counts, range, mean and standard deviation."""
    return profile_columns(read_table(spark, data_dir, "meter_day_train"))


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and interquartile range of each measure in the training data."""
    fences = fit_independent_fences(
        read_table(spark, data_dir, "meter_day_train"), MEASURE_COLUMNS
    )
    return fences.quartile_table(spark).selectExpr(
        "column_name", "n_values", "q1", "q3", "q3 - q1 AS iqr"
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's approximate quartiles (0.1% rank error) and outlier fences."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    fences = fit_independent_fences(
        train_df, MEASURE_COLUMNS, rank_error=APPROXIMATE_RANK_ERROR
    )
    return fences.quartile_table(spark)


def category_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the area, day class and usage codes in both datasets against the models' code list."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return audit_codes(train_df, read_table(spark, data_dir, "meter_day_test"))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring column's drift relative to the training median and outlier fences."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    scoring_df = read_table(spark, data_dir, "meter_day_test")
    return measure_drift(train_df, scoring_df, fit_sequential_fences(train_df))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training data and count the occurrences of each distinct row."""
    return deduplicate_with_counts(read_table(spark, data_dir, "meter_day_train"))


def resolve_conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete row for each meter-day and write a conflict report."""
    output_dir = new_scratch_path(spark, "resolved")
    train_df = read_table(spark, data_dir, "meter_day_train")
    resolved_df = write_table(keep_most_complete(train_df), f"{output_dir}/meter_days")
    conflicts_df = resolved_df.filter(F.col("n_versions") > 1).select(
        *METER_DAY_KEYS, "n_rows", "n_versions"
    )
    write_table(conflicts_df, f"{output_dir}/conflicts")
    return resolved_df
