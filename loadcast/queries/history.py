"""Queries that reconstruct and audit each meter's load history from readings and lagged copies."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.curves import flatten_curves, pack_blocks
from loadcast.layout import LOAD_BLOCKS
from loadcast.operators import history, history_audits
from loadcast.operators.fences import fit_sequential_fences
from loadcast.operators.meter_days import filter_valid_dates, deduplicate_meter_days
from loadcast.plans.preparation import settling
from loadcast.runtime import new_scratch_path, write_table
from loadcast.sources.tables import read_table


def impute_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete meter-days after imputation, labelled with next-day loads. Outliers are kept.

    Rows with unparseable dates or conflicting meter-days are quarantined in a separate table.
    """
    output_dir = new_scratch_path(spark, "labelling")
    with settling(
        read_table(spark, data_dir, "meter_day_train"), f"{output_dir}/set_aside"
    ) as deduplicated_df:
        return write_table(history.label(deduplicated_df), f"{output_dir}/labelled")


def repair_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing loads from lagged copies, keeping meter-days that remain incomplete."""
    return history.repair_history(_read_deduplicated_meter_days(spark, data_dir))


def redate_lag_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each row's four load blocks into one row per block, with its reading date."""
    valid_df = filter_valid_dates(read_table(spark, data_dir, "meter_day_train"))
    return flatten_curves(
        history.unpivot_blocks_by_date(pack_blocks(valid_df, LOAD_BLOCKS))
    )


def reconstruct_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each meter's hourly history, including missing days, with hour counts per source."""
    return flatten_curves(
        history.reconstruct_history(_read_deduplicated_meter_days(spark, data_dir))
    )


def rebuild_lag_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the day, week and month lag blocks from the original training and scoring readings."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    scoring_df = read_table(spark, data_dir, "meter_day_test")
    return history.rebuild_lags(
        deduplicate_meter_days(train_df.unionByName(scoring_df))
    )


def lag_copy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each meter's lagged copies and the original readings."""
    return history_audits.audit_lag_consistency(
        _read_deduplicated_meter_days(spark, data_dir)
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's date gaps and count the missing days recoverable from lagged copies."""
    return history_audits.find_gaps(_read_deduplicated_meter_days(spark, data_dir))


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each labelled row's features and labels became available, as imputation looks ahead."""
    return history_audits.audit_lookahead(
        _read_deduplicated_meter_days(spark, data_dir)
    )


def area_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned and imputed readings into hourly load per area."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return history.aggregate_area_load(
        deduplicate_meter_days(fit_sequential_fences(train_df).clean(train_df))
    )


def _read_deduplicated_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_meter_days(read_table(spark, data_dir, "meter_day_train"))
