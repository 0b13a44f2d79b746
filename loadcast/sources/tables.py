"""Readers for the input tables.

A data directory holds five Parquet tables, each a file or directory named ``<table>.parquet``:

``meter_day_train``, ``meter_day_test``
    The training and scoring datasets: flat meter-day rows.
``meter_day_feed``
    Deliveries from the collectors: flat meter-day rows with an ID and an arrival timestamp.
``csv_uploads``
    Uploaded meter files, one per row.
``outside_forecasts``
    Day-ahead forecasts issued by external forecasters.
"""

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.csv_text import MEASURE_PATTERN
from loadcast.functions.curves import flatten_curves
from loadcast.layout import COLUMN_TYPES, FLAT_COLUMNS, hourly_columns
from loadcast.runtime import materialise
from loadcast.sources.corrected_table import CORRECTIONS_DIR, CorrectedTable
from loadcast.sources.files import list_dir, first_data_file

FEED_COLUMNS = ["delivery_id", "received_at", *FLAT_COLUMNS]

TABLE_COLUMNS = {
    "meter_day_train": FLAT_COLUMNS,
    "meter_day_test": FLAT_COLUMNS,
    "meter_day_feed": FEED_COLUMNS,
    "csv_uploads": ["upload_id", "received_at", "file_name", "body"],
    "outside_forecasts": [
        "forecast_id",
        "mp_id",
        "target_day",
        "forecaster",
        "issued_at",
    ]
    + hourly_columns("fc"),
}


class MissingColumnsError(ValueError):
    """Raised when required input columns are missing or duplicated."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the five input tables from ``data_dir``."""
    return read_parquet_as(spark, table_path(data_dir, table), table)


def read_parquet_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from ``path`` and conform it to the schema of the given input table."""
    return conform_to_schema(spark.read.parquet(path), TABLE_COLUMNS[table])


def conform_to_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by case-insensitive name and cast them to their standard types."""
    if df.dtypes == [(name, COLUMN_TYPES[name]) for name in columns]:
        return df
    resolved = _resolve_columns(df, columns)
    return df.selectExpr(
        *(f"CAST({resolved[c]} AS {COLUMN_TYPES[c]}) AS {c}" for c in columns)
    )


def read_meter_csv(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read flat meter-day rows from CSV files, resolving columns against each file's header.

    ``extra_columns`` (lowercase names) are kept as strings; other unknown columns are ignored.
    IDs and codes are truncated to integers. A malformed line fails the job, so use
    :mod:`loadcast.plans.ingestion`, which tolerates bad records, for untrusted files.
    """

    def read_file_group(files: list[str]) -> DataFrame:
        raw = spark.read.csv(
            files, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
        resolved = _resolve_columns(raw, [*FLAT_COLUMNS, *extra_columns])
        casts = [
            f"{_parse_cell_sql(name, resolved[name])} AS {name}"
            for name in FLAT_COLUMNS
        ]
        return raw.selectExpr(
            *casts, *(f"{resolved[name]} AS `{name}`" for name in extra_columns)
        )

    return reduce(
        DataFrame.union, map(read_file_group, _group_files_by_header(spark, path))
    )


def read_meter_days(spark: SparkSession, path: str) -> DataFrame:
    """Read flat meter-day rows from CSV with a header, flat Parquet, or a packed loadcast table.

    CSV is materialised as a scratch table first, because jobs scan their input several times.
    """
    if not _is_parquet(spark, path):
        return materialise(read_meter_csv(spark, path), "csv-input")
    df = spark.read.parquet(path)
    if list_dir(spark, f"{path}/{CORRECTIONS_DIR}"):
        df = CorrectedTable(spark, path, df.schema.toDDL()).read()
    if "stat_date" in df.columns and "stat_cycle" not in df.columns:
        df = df.withColumn("stat_cycle", F.col("stat_date").cast("string"))
    if "load_curve" in df.columns:
        df = flatten_curves(df)
    return conform_to_schema(df, FLAT_COLUMNS)


def read_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table as is, or meter-day CSV with all its columns in header order."""
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    columns = [
        name.strip().lower() for name in spark.read.csv(path, header=True).columns
    ]
    df = read_meter_csv(
        spark, path, [name for name in columns if name not in FLAT_COLUMNS]
    )
    return materialise(df.select([f"`{name}`" for name in columns]), "csv-input")


def compute_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum of the names, sizes and modification times of the data files at ``path``.

    This detects input changes from a file listing, without scanning the data.
    """
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    hashes = F.xxhash64("path", "length", "modificationTime")
    n_files, checksum = files.agg(F.count("*"), F.bit_xor(hashes)).first()
    return f"{n_files}:{checksum}"


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return any(
        name.endswith(".parquet") for name in (path, first_data_file(spark, path) or "")
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Return glob patterns for the files at ``path``, grouped by header line."""
    lines = spark.read.text(path).filter("_metadata.file_block_start = 0")
    lines = lines.selectExpr(
        "_metadata.file_path", "value", "monotonically_increasing_id() AS at"
    )
    headers = lines.groupBy("file_path").agg(
        F.min_by(F.xxhash64("value"), "at").alias("header")
    )
    groups = headers.groupBy("header").agg(F.collect_list("file_path")).collect()
    if len(groups) < 2:
        return [[path]]
    return [
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
        for _, uris in groups
    ]


def _resolve_columns(df: DataFrame, required: Sequence[str]) -> dict[str, str]:
    """Map each required column to its quoted name in ``df``, ignoring case and padding."""
    columns = df.columns
    normalised = [name.strip().lower() for name in columns]
    unresolved = [name for name in required if normalised.count(name) != 1]
    if unresolved:
        raise MissingColumnsError(
            f"required columns missing or repeated: {', '.join(unresolved)}"
        )
    return {name: f"`{columns[normalised.index(name)]}`" for name in required}


def _parse_cell_sql(name: str, cell: str) -> str:
    """Build SQL that casts a CSV cell to its column type, failing on bad input in any ANSI mode."""
    data_type = COLUMN_TYPES[name]
    if data_type == "string":
        return f"coalesce({cell}, '')"
    value_expr = rf"regexp_replace({cell}, r'\.[0-9]* *$', '')"
    if data_type == "double":
        # Accept the same numeric formats as ingestion, plus the infinities exports may contain.
        pattern = rf"\A *(?:{MEASURE_PATTERN}|[+-]?(?i:inf|infinity)) *\z"
        value_expr = f"if({cell} RLIKE r'{pattern}', {cell}, NULL)"
    error_expr = (
        f"raise_error(concat('bad value in column {name}: ', coalesce({cell}, '')))"
    )
    if name != "mp_id":
        error_expr = f"if(trim({cell}) != '', {error_expr}, NULL)"
    return f"coalesce(try_cast({value_expr} AS {data_type}), {error_expr})"
