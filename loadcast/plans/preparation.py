"""Preprocess a meter-day file and write the result to a folder.

Output folder contents:

``prepared``
    The prepared table as 105 flat columns.
``shape.json``
    Its row and column count.
``set_aside/rows``, ``set_aside/meter_days``
    Input rows quarantined for unparseable dates or conflicting meter-days, and their summary.
``preparation.json``
    For a training file: the fitted outlier fences, scaling and weather components.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import flatten_curves, pack_blocks
from loadcast.operators.features import Preprocessor, fit_preprocessor_with_fences
from loadcast.operators.fences import FENCE_MODES, Fences
from loadcast.operators.history import label
from loadcast.operators.meter_days import (
    select_rejected_meter_days,
    group_meter_days,
    select_valid_meter_days,
    with_stat_date,
)
from loadcast.runtime import cached, meanwhile, compute_num_partitions, write_table
from loadcast.sources.files import write_document

_PREPARED_BLOCKS = ["dload", "load", "tload"]
_PARTITION_ROWS = 80_000


@contextmanager
def settling(
    rows: DataFrame, set_aside: str, fences: Fences | None = None
) -> Iterator[DataFrame]:
    """Yield deduplicated meter-days from flat rows, quarantining rejected rows in the background.

    With ``fences``, only rows that pass cleaning are considered. Rejected rows are looked up first
    and cleaned afterwards, to avoid applying the fences to the whole file a second time.
    """
    clean = fences.clean if fences else lambda df: df
    # Spark doesn't resize cached partitions. Partitioning by meter also suits the imputation step.
    n_partitions = compute_num_partitions(rows, _PARTITION_ROWS)
    with cached(
        group_meter_days(clean(rows)).repartition(n_partitions, "mp_id")
    ) as grouped_df:
        # Writing the keys gives Spark size statistics: it broadcasts them if they are small, and
        # can otherwise split a skewed meter-day across many tasks.
        rejected_keys_df = write_table(
            select_rejected_meter_days(grouped_df), f"{set_aside}/meter_days"
        ).alias("keys")
        join_condition = F.expr(
            "rows.mp_id = keys.mp_id AND rows.stat_date <=> keys.stat_date"
        )
        matched_df = (
            with_stat_date(rows).alias("rows").join(rejected_keys_df, join_condition)
        )
        rejected_df = clean(matched_df.select("reason", "rows.*"))
        with meanwhile(
            rows.sparkSession, lambda: write_table(rejected_df, f"{set_aside}/rows")
        ):
            yield select_valid_meter_days(grouped_df)


def prepare_training(
    rows: DataFrame, folder: str, fence_mode: str = "sequential"
) -> DataFrame:
    """Fit and save the preprocessor, and return the fully labelled prepared rows."""
    spark = rows.sparkSession
    fences = FENCE_MODES[fence_mode](rows)
    with (
        meanwhile(
            spark, lambda: fit_preprocessor_with_fences(rows, fences)
        ) as fit_future,
        settling(rows, f"{folder}/set_aside", fences) as deduplicated_df,
    ):
        preprocessor = fit_future.result()
        preprocessor.save(spark, f"{folder}/preparation.json")
        return _write_prepared(preprocessor.encode(label(deduplicated_df)), folder)


def prepare_scoring(
    rows: DataFrame, preparation: Preprocessor, folder: str
) -> DataFrame:
    """Apply a fitted preprocessor, keeping the days whose labels aren't known yet."""
    with settling(rows, f"{folder}/set_aside", preparation.fences) as deduplicated_df:
        return _write_prepared(
            preparation.encode(label(deduplicated_df, require_labels=False)), folder
        )


def load_preparation(spark: SparkSession, folder: str) -> Preprocessor:
    """Load the preprocessor saved by :func:`prepare_training`."""
    return Preprocessor.load(spark, f"{folder}/preparation.json")


def read_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prepared table in ``folder``, packing its load blocks into curve arrays."""
    return pack_blocks(spark.read.parquet(f"{folder}/prepared"), _PREPARED_BLOCKS)


def _write_prepared(prepared_df: DataFrame, folder: str) -> DataFrame:
    flat_df = write_table(flatten_curves(prepared_df), f"{folder}/prepared")
    shape = {"n_rows": flat_df.count(), "n_columns": len(flat_df.columns)}
    write_document(flat_df.sparkSession, f"{folder}/shape.json", shape)
    return pack_blocks(flat_df, _PREPARED_BLOCKS)
