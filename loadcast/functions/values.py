"""Expressions for numeric measures and missing-value handling.

Wide expressions (around a hundred columns) are built as SQL strings, because constructing them
through the ``Column`` API costs more than running them on a small file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_literal_sql(value: float) -> str:
    """Return a SQL double literal that preserves the exact floating-point value."""
    return f"double('{float(value)!r}')"


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that rejects infinities and NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def finite_sql(value: str) -> str:
    """Return a SQL expression that replaces NaN and infinities in ``value`` with null."""
    return f"if({is_finite_sql(value)}, {value}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities in the column with null."""
    return F.expr(finite_sql(column))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into one ``array<double>``."""
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot into rows of column ``position`` and ``value``. Non-finite values become null.

    Grouping the result by position is much faster than running hundreds of per-column aggregates.
    """
    unpivoted_df = df.select(
        F.posexplode(to_double_array(columns)).alias("position", "value")
    )
    return unpivoted_df.withColumn("value", finite_or_null("value"))


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression the optimizer won't inline into downstream filters.

    A one-row explode blocks predicate pushdown. The value is computed first so it uses codegen.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def code_label(column: str) -> Column:
    """Format a category code as a decimal string, or ``'missing'`` if it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("missing"))
