"""Forecast error metrics over *pairs*: rows with a non-null ``forecast`` and ``actual``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.values import code_label

_ERROR_SUM_COLUMNS = ["n_pairs", "squared", "absolute"]


def compute_error_metrics(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``rmse`` and ``mae`` for each group."""
    return _sums_to_metrics(_aggregate_error_sums(pairs_df, keys))


def average_over_hours(hourly_metrics_df: DataFrame, key: str) -> DataFrame:
    """Macro-average the hourly metrics. Unlike pooling, this weights every hour equally."""
    return hourly_metrics_df.groupBy(key).agg(
        F.count("*").cast("int").alias("n_hours"),
        F.sum("n_pairs").alias("n_pairs"),
        F.avg("rmse").alias("avg_rmse"),
        F.avg("mae").alias("avg_mae"),
    )


def compute_segment_metrics(
    pairs_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute metrics per ``key`` for each attribute code, plus an overall ``'all'`` segment."""
    segments = [
        *(code_label(name).alias(name) for name in attributes),
        F.lit("all").alias("all"),
    ]
    return _sums_to_metrics(
        _aggregate_error_sums(pairs_df, [key, *attributes])
        .unpivot([key, *_ERROR_SUM_COLUMNS], segments, "attribute", "code")
        .groupBy(key, "attribute", "code")
        .agg(*(F.sum(name).alias(name) for name in _ERROR_SUM_COLUMNS))
    )


def top_meters_by_mae(pairs_df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` meters with the highest MAE per ``key``, ranked in ``position``."""
    # Spark applies the rank limit in every partition before the window's shuffle.
    rank_window = Window.partitionBy(key).orderBy(F.desc("mae"), "mp_id")
    return (
        compute_error_metrics(pairs_df, [key, "mp_id"])
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(key, "position", "mp_id", "n_pairs", "mae", "rmse")
    )


def compute_error_quantiles(
    pairs_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate the named quantiles of actual minus forecast per group, using mergeable sketches."""
    # Reserve half of the error tolerance for merging the sketches.
    sketch = F.percentile_approx(
        F.col("actual") - F.col("forecast"),
        list(quantiles.values()),
        math.ceil(2 / rank_error),
    )
    quantile_columns = [
        sketch[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return pairs_df.groupBy(*keys).agg(F.count("*").alias("n_pairs"), *quantile_columns)


def _aggregate_error_sums(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    error = F.col("forecast") - F.col("actual")
    return pairs_df.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        F.sum(error * error).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
    )


def _sums_to_metrics(sums_df: DataFrame) -> DataFrame:
    metrics = {
        "rmse": F.expr("sqrt(squared / n_pairs)"),
        "mae": F.expr("absolute / n_pairs"),
    }
    return sums_df.withColumns(metrics).drop("squared", "absolute")
