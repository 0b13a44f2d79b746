"""Label a directory of CSV files, preserving extra columns outside the standard schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.layout import LABELLED_VALUE_COLUMNS, METER_DAY_KEYS, PACKED_VALUE_COLUMNS
from loadcast.operators.csv_lines import accepted_rows, check_lines, rejected_lines
from loadcast.operators.history import is_usable, repair_history
from loadcast.operators.meter_days import (
    select_rejected_meter_days,
    group_packed_meter_days,
    select_valid_meter_days,
)
from loadcast.runtime import cached, write_table
from loadcast.sources.uploads import number_lines, read_landing, skipped_files


def label_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extra_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write repaired, labelled meter-days to ``labelled`` in ``output_dir`` and return them.

    Extra columns may differ between files. Those in ``extra_columns`` (all by default) are stored
    as strings in ``extra_names`` and ``extra_values`` and included in conflict detection. A row
    with a null extra value is dropped from the output but still used for history lookups.

    Rejected ``lines``, conflicting ``meter_days`` and ``skipped_files`` are quarantined under
    ``set_aside``. The ``files`` table maps each upload ID to its file path.
    """
    write_table(
        skipped_files(spark, input_dir, any_name=True),
        f"{output_dir}/set_aside/skipped_files",
    )
    raw_df = read_landing(spark.read, input_dir, any_name=True)
    write_table(
        raw_df.select("upload_id", "file_path").distinct(), f"{output_dir}/files"
    )
    with cached(check_lines(number_lines(raw_df))) as validated_df:
        write_table(rejected_lines(validated_df), f"{output_dir}/set_aside/lines")
        accepted_df = accepted_rows(validated_df, "extras")
        if extra_columns is not None:
            selected_names = [name.strip().lower() for name in extra_columns]
            accepted_df = accepted_df.withColumn(
                "extras", F.filter("extras", lambda e: e["name"].isin(selected_names))
            )
        with cached(
            group_packed_meter_days(accepted_df, [*PACKED_VALUE_COLUMNS, "extras"])
        ) as grouped_df:
            write_table(
                select_rejected_meter_days(grouped_df),
                f"{output_dir}/set_aside/meter_days",
            )
            extras_not_null = F.forall("extras.value", lambda value: value.isNotNull())
            usable_df = repair_history(
                select_valid_meter_days(grouped_df), "extras"
            ).filter(is_usable() & extras_not_null)
            extra_exprs = ["extras.name AS extra_names", "extras.value AS extra_values"]
            labelled_df = usable_df.selectExpr(
                *METER_DAY_KEYS, *LABELLED_VALUE_COLUMNS, *extra_exprs
            )
            return write_table(labelled_df, f"{output_dir}/labelled")
