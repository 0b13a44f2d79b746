"""Column scaling, fitted in one aggregation. Missing values are ignored and remain missing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.values import (
    unpivot_columns,
    double_literal_sql,
    finite_sql,
    is_finite_sql,
)
from loadcast.sources.fitted import FittedParams


@dataclass(frozen=True)
class MinMaxScaling(FittedParams):
    """Scales each column's fitted range to [0, 1]. Columns constant at fit time map to 0."""

    minima: dict[str, float | None]
    maxima: dict[str, float | None]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return rows.withColumns(
            {
                name: _scale_column(
                    name,
                    minimum,
                    None if minimum is None else self.maxima[name] - minimum,
                )
                for name, minimum in self.minima.items()
            }
        )


@dataclass(frozen=True)
class ZScoreScaling(FittedParams):
    """Scales each column to zero mean and unit variance. Columns constant at fit time map to 0."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return rows.withColumns(
            {
                name: _scale_column(name, mean, self.deviations[name])
                for name, mean in self.means.items()
            }
        )


def fit_min_max(rows: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
    """Compute each column's minimum and maximum."""
    return MinMaxScaling(*_compute_column_stats(rows, columns, [F.min, F.max]))


def fit_z_score(
    rows: DataFrame, columns: Sequence[str], sample: bool = False
) -> ZScoreScaling:
    """Compute each column's mean and population (or ``sample``) standard deviation."""

    def compute_stddev(value: Column) -> Column:
        # Rounding errors can give a constant column a tiny stddev, which scaling would amplify.
        stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
        return F.when(F.min(value) == F.max(value), 0.0).otherwise(stddev)

    return ZScoreScaling(*_compute_column_stats(rows, columns, [F.avg, compute_stddev]))


SCALING_MODES = {"max-min": fit_min_max, "z-score": fit_z_score}


def scale_columns(rows: DataFrame, columns: Sequence[str], mode: str) -> DataFrame:
    """Fit one of the ``SCALING_MODES`` on ``columns`` and apply it to the same rows."""
    if mode not in SCALING_MODES:
        raise ValueError(
            f"unknown scaling mode {mode!r}; choose from {', '.join(SCALING_MODES)}"
        )
    return SCALING_MODES[mode](rows, columns).transform(rows)


def _compute_column_stats(
    rows: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Callable[[Column], Column]],
) -> list[dict]:
    """Return one dict per aggregate, mapping column names to aggregated values."""
    grouped = unpivot_columns(rows, columns).groupBy("position")
    stats = [dict.fromkeys(columns) for _ in aggregates]
    for position, *values in grouped.agg(
        *(agg(F.col("value")) for agg in aggregates)
    ).collect():
        for stat_by_column, value in zip(stats, values):
            stat_by_column[columns[position]] = value
    return stats


def _scale_column(column: str, offset: float | None, scale: float | None) -> Column:
    if not scale:
        return F.expr(f"if({is_finite_sql(column)}, 0D, NULL)")
    return F.expr(
        f"({finite_sql(column)} - {double_literal_sql(offset)}) / {double_literal_sql(scale)}"
    )
