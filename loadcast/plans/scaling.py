"""Scale selected columns of a file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from loadcast.functions.values import finite_or_null
from loadcast.layout import MEASURE_COLUMNS
from loadcast.operators.scaling import scale_columns
from loadcast.runtime import write_table
from loadcast.sources.tables import MissingColumnsError, read_all_columns


def scale_file(
    spark: SparkSession,
    input_path: str,
    columns: Sequence[str],
    mode: str,
    output_path: str,
) -> DataFrame:
    """Scale the input's ``columns`` by their own statistics and overwrite ``output_path``.

    Preserves all rows and columns and their order. NaN and infinities become null in every measure.
    """
    df = read_all_columns(spark, input_path)
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if invalid_columns := [name for name in columns if name not in numeric_columns]:
        raise MissingColumnsError(
            f"columns missing or not numeric: {', '.join(invalid_columns)}"
        )
    unscaled_measures = [
        name
        for name in numeric_columns
        if name.lower() in MEASURE_COLUMNS and name not in columns
    ]
    scaled_df = scale_columns(df, list(dict.fromkeys(columns)), mode)
    return write_table(
        scaled_df.withColumns(
            {name: finite_or_null(name) for name in unscaled_measures}
        ),
        output_path,
    )
