"""Outlier removal for flat rows, using interquartile range (IQR) fences pooled over all meters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.values import (
    double_literal_sql,
    is_finite_sql,
    with_pushdown_barrier,
)
from loadcast.layout import LOAD_COLUMNS, hourly_columns
from loadcast.operators.quantiles import (
    QUARTILES,
    Quantiles,
    BoundsFunction,
    compute_column_quantiles,
    ranked_blocks,
    refine_quantiles,
)
from loadcast.runtime import create_local_df
from loadcast.sources.fitted import FittedParams

# Columns checked for outliers, in filtering order. Rainfall is excluded: it is mostly zero, so any
# rain would count as an outlier.
FENCED_COLUMNS = [
    "windspeed",
    "lapserate",
    "airpressure",
    "humidity",
    *hourly_columns("mload"),
    *hourly_columns("wload"),
    *hourly_columns("dload"),
    *hourly_columns("load"),
]
APPROXIMATE_RANK_ERROR = 0.001

_PARTITION_CELLS = 4_000_000
_LIMITS_SCHEMA = "q1 double, q3 double, lower_fence double, upper_fence double"


@dataclass(frozen=True)
class FenceRule:
    """IQR multipliers that set how far a value may lie below q1 and above q3.

    The default upper multiplier is larger to preserve genuine demand peaks.
    """

    below: float = 1.5
    above: float = 3.0

    def limits(self, q1, q3) -> tuple:
        """Return the lower and upper bounds. Accepts scalars or columns."""
        return q1 - self.below * (q3 - q1), q3 + self.above * (q3 - q1)


DEFAULT_FENCE_RULE = FenceRule()


@dataclass(frozen=True)
class Fence:
    """One column's quartiles and outlier bounds, all None if it had no values.

    ``n_dropped`` counts the rows that this fence removed during a sequential fit.
    """

    column: str
    n_values: int = 0
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None
    n_dropped: int = 0

    def breach_sql(self) -> str:
        """Return a SQL predicate that matches finite values strictly outside the bounds."""
        if self.lower is None:
            return "false"
        column = self.column
        lower = double_literal_sql(self.lower)
        upper = double_literal_sql(self.upper)
        return f"({column} < {lower} OR {column} > {upper}) AND {is_finite_sql(column)}"


@dataclass(frozen=True)
class Fences(FittedParams):
    """Fitted fences in filtering order. Applying them is a plain filter without a shuffle."""

    steps: list[Fence]

    @classmethod
    def from_document(cls, document: dict) -> Self:
        return cls([Fence(**fence) for fence in document["steps"]])

    def breached_step(self) -> Column:
        """Return the 1-based index of the first fence a row breaches, or null if there is none."""
        return self._at_first_breach(
            [str(step) for step in range(1, len(self.steps) + 1)]
        )

    def breaching_value(self) -> Column:
        """Return a row's first out-of-bounds value, or null if there is none."""
        return self._at_first_breach([fence.column for fence in self.steps])

    def column_of(self, step: Column) -> Column:
        """Return the name of the column checked at the given 1-based ``step``."""
        names = ", ".join(f"'{fence.column}'" for fence in self.steps)
        return F.get(F.expr(f"array({names})"), step - 1)

    def drop_outliers(self, rows: DataFrame) -> DataFrame:
        """Drop rows that breach any fence. Bounds are inclusive, and missing values pass."""
        return _filter_without_pushdown(rows, self.breached_step().isNull())

    def clean(self, rows: DataFrame) -> DataFrame:
        """Drop meter-day rows that are outliers or whose loads are all zero."""
        return _filter_without_pushdown(
            rows, self.breached_step().isNull() & ~all_zero()
        )

    def quartile_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its value count, quartiles and bounds."""
        rows = [
            (f.column, f.n_values, f.q1, f.q3, f.lower, f.upper) for f in self.steps
        ]
        return create_local_df(
            spark, rows, f"column_name string, n_values bigint, {_LIMITS_SCHEMA}"
        )

    def step_table(self, spark: SparkSession, n_rows: int) -> DataFrame:
        """Summarise each step of a sequential fit on ``n_rows``, with input and dropped counts."""
        rows = []
        for step, f in enumerate(self.steps, start=1):
            rows.append(
                (step, f.column, n_rows, f.q1, f.q3, f.lower, f.upper, f.n_dropped)
            )
            n_rows -= f.n_dropped
        schema = f"step int, column_name string, n_before bigint, {_LIMITS_SCHEMA}"
        return create_local_df(spark, rows, f"{schema}, n_dropped bigint")

    def _at_first_breach(self, results: Sequence[str]) -> Column:
        cases = (
            f"WHEN {f.breach_sql()} THEN {result}"
            for f, result in zip(self.steps, results)
        )
        return F.expr(f"CASE {' '.join(cases)} END")


def all_zero() -> Column:
    """Return whether all 96 loads of a flat row are 0, indicating a dead meter. Never null."""
    return F.expr(
        f"array({', '.join(LOAD_COLUMNS)}) = array_repeat(0D, {len(LOAD_COLUMNS)})"
    )


def fit_sequential_fences(
    rows: DataFrame,
    columns: Sequence[str] = FENCED_COLUMNS,
    rule: FenceRule = DEFAULT_FENCE_RULE,
) -> Fences:
    """Fit exact fences, each on the rows that passed all preceding fences.

    Fitting one column at a time would take hundreds of passes, so this uses fixed-point iteration.
    Each pass filters the rows with the current fence estimates and re-estimates all quartiles at
    once. A fixed point equals the sequential result by induction: the first column depends on no
    estimate, so its fence is exact, so the second column gets the correct rows, and so on. The same
    argument guarantees termination. Because a fence has little effect on later quartiles,
    convergence usually takes four to six passes.
    """
    with ranked_blocks(rows, columns, _PARTITION_CELLS) as blocks:
        initial = [Quantiles()] * len(columns)
        estimates = refine_quantiles(blocks, initial, QUARTILES, _screen_by_block(rule))
        while True:
            refined = refine_quantiles(
                blocks, estimates, QUARTILES, _screen_by_estimate(rule, estimates)
            )
            unchanged = all(
                new.values == old.values for new, old in zip(refined, estimates)
            )
            if unchanged and not any(q.uncertain_ranks for q in refined):
                return _build_fences(columns, refined, rule)
            estimates = refined


def fit_independent_fences(
    rows: DataFrame,
    columns: Sequence[str] = FENCED_COLUMNS,
    rule: FenceRule = DEFAULT_FENCE_RULE,
    rank_error: float = 0.0,
) -> Fences:
    """Fit each fence on all rows, using quartiles accurate to within ``rank_error``."""
    return _build_fences(
        columns, compute_column_quantiles(rows, columns, QUARTILES, rank_error), rule
    )


FENCE_MODES = {
    "sequential": fit_sequential_fences,
    "independent": fit_independent_fences,
    "approximate": partial(fit_independent_fences, rank_error=APPROXIMATE_RANK_ERROR),
}


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    # The optimizer rewrites a filter for every combination of aliased or cast columns in it. With
    # a hundred such columns, query planning would effectively hang.
    return (
        with_pushdown_barrier(rows, "is_kept", condition)
        .filter("is_kept")
        .drop("is_kept")
    )


def _screen_by_block(rule: FenceRule) -> BoundsFunction:
    """Return a bounds function for the initial estimate, using each block's local quartiles."""

    def compute_bounds(
        _: int, values: np.ndarray, counts: np.ndarray
    ) -> tuple[float, float]:
        ranks = counts.sum() * np.array([1, 3]) // 4
        return rule.limits(
            *values[np.searchsorted(counts.cumsum(), ranks, side="right")]
        )

    return compute_bounds


def _screen_by_estimate(
    rule: FenceRule, estimates: Sequence[Quantiles]
) -> BoundsFunction:
    bounds = [
        rule.limits(*q.values) if q.values else (-math.inf, math.inf) for q in estimates
    ]
    return lambda column_idx, *_: bounds[column_idx]


def _build_fences(
    columns: Sequence[str], quartiles: Sequence[Quantiles], rule: FenceRule
) -> Fences:
    return Fences(
        [
            (
                Fence(
                    column, q.n_values, *q.values, *rule.limits(*q.values), q.n_screened
                )
                if q.values
                else Fence(column)
            )
            for column, q in zip(columns, quartiles)
        ]
    )
