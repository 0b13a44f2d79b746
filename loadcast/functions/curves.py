"""Functions on load curves: arrays of 24 hourly values, with null for a missing hour."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.values import finite_sql
from loadcast.layout import N_HOURS, curve, flat_column_names, hourly_columns

ALL_HOURS_MASK = (1 << N_HOURS) - 1


def _hours() -> Column:
    return F.sequence(F.lit(0), F.lit(N_HOURS - 1))


def pack_curve(block: str) -> Column:
    """Pack a block's 24 flat columns into a curve, replacing NaN and infinities with null."""
    return F.expr(
        f"array({', '.join(map(finite_sql, hourly_columns(block)))}) AS {curve(block)}"
    )


def empty_curve() -> Column:
    """Return a curve of 24 nulls."""
    return F.array_repeat(F.lit(None).cast("double"), N_HOURS)


def is_complete(values: Column | str) -> Column:
    """Return whether an array is non-null and contains no null or NaN elements."""
    # With no match, array_contains returns null rather than false if the array contains a null.
    # Unlike a higher-order function, it supports code generation.
    return F.array_contains(values, float("nan")).eqNullSafe(False)


def coalesce_curves(curves: Sequence[str]) -> Column:
    """Return the first non-null value across the curves for each hour. Whole curves may be null."""
    coalesced = F.transform(
        _hours(), lambda hour: F.coalesce(*(F.col(c)[hour] for c in curves))
    )
    return F.when(is_complete(curves[0]), F.col(curves[0])).otherwise(coalesced)


def hourly_source_tags(tags: Mapping[str, int]) -> Column:
    """Return the tag of the curve that :func:`coalesce_curves` selects for each hour."""

    def get_source_tag(hour: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col(c)[hour].isNotNull(), tag) for c, tag in tags.items())
        )

    return F.transform(_hours(), get_source_tag)


def hours_mask(column: str) -> Column:
    """Return a bitmask with one bit per hour, set where the curve's value is non-null."""
    bits = F.aggregate(
        column, F.lit(0), lambda mask, load: mask * 2 + load.isNotNull().cast("int")
    )
    return F.when(is_complete(column), ALL_HOURS_MASK).otherwise(bits)


def pack_blocks(df: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Replace each block's flat columns with a curve at the position of its first hourly column.

    Produces the same values as :func:`pack_curve`, but loops over the hours. On tables of up to 100
    columns, Spark would fuse several ``pack_curve`` calls into a method too large to JIT-compile.
    """
    curve_exprs = {
        hourly_columns(block)[
            0
        ]: f"transform(array({', '.join(hourly_columns(block))}), "
        f"value -> {finite_sql('value')}) AS {curve(block)}"
        for block in blocks
    }
    dropped_columns = {name for block in blocks for name in hourly_columns(block)[1:]}
    selected_columns = [name for name in df.columns if name not in dropped_columns]
    return df.selectExpr(
        *(curve_exprs.get(name, f"`{name}`") for name in selected_columns)
    )


def flatten_curves(df: DataFrame) -> DataFrame:
    """Expand every ``*_curve`` column into its 24 flat columns, preserving column order."""
    exprs = []
    for column in df.columns:
        names = flat_column_names(column)
        if names == [column]:
            exprs.append(f"`{column}`")
        else:
            exprs += [
                f"get({column}, {hour}) AS {name}" for hour, name in enumerate(names)
            ]
    return df.selectExpr(*exprs)


def explode_by_hour(
    df: DataFrame, keep: Sequence[Column | str], **curves: str
) -> DataFrame:
    """Explode each row into one row per ``hour_no``, with that hour's value from each curve."""
    values = [
        F.col(column)[F.col("hour_no")].alias(name) for name, column in curves.items()
    ]
    return df.withColumn("hour_no", F.explode(_hours())).select(
        *keep, "hour_no", *values
    )
