"""Exports for downstream consumers. Each overwrites its output directory and reads it back."""

from pyspark.sql import DataFrame

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write flat rows as CSV with a header, without rounding numbers or trimming whitespace."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)


def export_json(report: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON Lines, one record per row."""
    report.write.mode("overwrite").json(path, ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(path)
