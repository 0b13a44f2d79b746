"""Per-meter outlier fences, computed from each meter's hourly readings.

A typical meter has a few thousand readings, which are sorted as one array after a single shuffle.
A faulty collector can skew the data by assigning a large share of all rows to one meter. These
*heavy* meters are detected first, aggregated to counts per distinct value and range-partitioned so
that ranking is spread over many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import pack_curve
from loadcast.operators.fences import DEFAULT_FENCE_RULE, FenceRule
from loadcast.operators.quantiles import QUARTILES, contains_quantile_rank
from loadcast.runtime import materialise

_RESULT_COLUMNS = [
    "mp_id",
    "n_values",
    "q1",
    "q3",
    "lower_fence",
    "upper_fence",
    "n_low",
    "n_high",
]
_METER_RANGE_KEY = ["mp_id", "range_no"]


def fit_meter_fences(
    df: DataFrame, rule: FenceRule = DEFAULT_FENCE_RULE, heavy_rows: int = 10_000
) -> DataFrame:
    """Compute each meter's exact quartiles of ``load0..23``, its fences and its outlier counts.

    Meters with more than ``heavy_rows`` rows are handled as skewed keys, which bounds the size of
    every array. The threshold affects only the query plan, not the result.
    """
    row_counts_df = df.groupBy("mp_id").count()
    heavy_meters_df = materialise(
        row_counts_df.filter(F.col("count") > heavy_rows).select("mp_id"),
        "heavy-meters",
    )
    curves_df = df.select("mp_id", pack_curve("load"))
    if heavy_meters_df.isEmpty():
        return _fences_from_arrays(curves_df, rule)
    regular_fences_df = _fences_from_arrays(
        curves_df.join(heavy_meters_df, "mp_id", "anti"), rule
    )
    range_fences_df = _fences_from_ranges(
        curves_df.join(heavy_meters_df, "mp_id", "semi"), rule
    )
    heavy_fences_df = heavy_meters_df.join(range_fences_df, "mp_id", "left").fillna(
        0, ["n_values", "n_low", "n_high"]
    )
    return regular_fences_df.unionByName(heavy_fences_df)


def _with_fences(quartiles_df: DataFrame, rule: FenceRule) -> DataFrame:
    lower, upper = rule.limits(F.col("q1"), F.col("q3"))
    return quartiles_df.withColumns({"lower_fence": lower, "upper_fence": upper})


def _quartiles(
    n_values: Column, get_value_at_rank: Callable[[Column], Column]
) -> list[Column]:
    """Build the q1 and q3 expressions from a function returning the value at a zero-based rank."""
    quartiles = []
    for name, probability in zip(("q1", "q3"), QUARTILES):
        position = (n_values - 1) * probability
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        fraction = position % 1
        quartiles.append(
            F.when(low == high, low)
            .otherwise(low * (1 - fraction) + high * fraction)
            .alias(name)
        )
    return quartiles


def _fences_from_arrays(curves_df: DataFrame, rule: FenceRule) -> DataFrame:
    readings = F.sort_array(F.array_compact(F.flatten(F.collect_list("load_curve"))))
    n_values = F.size("readings").cast("long")
    quartiles_df = (
        curves_df.groupBy("mp_id")
        .agg(readings.alias("readings"))
        .select(
            "*",
            n_values.alias("n_values"),
            *_quartiles(n_values, lambda rank: F.get("readings", rank.cast("int"))),
        )
    )
    low_outliers = F.filter("readings", lambda value: value < F.col("lower_fence"))
    high_outliers = F.filter("readings", lambda value: value > F.col("upper_fence"))
    outlier_counts = {
        "n_low": F.size(low_outliers).cast("long"),
        "n_high": F.size(high_outliers).cast("long"),
    }
    return (
        _with_fences(quartiles_df, rule)
        .withColumns(outlier_counts)
        .select(_RESULT_COLUMNS)
    )


def _fences_from_ranges(curves_df: DataFrame, rule: FenceRule) -> DataFrame:
    # Range boundaries are sampled, so materialise the result to keep them stable across reuses.
    value_counts_df = materialise(
        curves_df.select("mp_id", F.explode_outer("load_curve").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("mp_id", "value")
        .agg(F.count("*").alias("n"))
        .repartitionByRange("mp_id", "value")
        .withColumn("range_no", F.spark_partition_id()),
        "heavy-meter-values",
    )
    meter_window = Window.partitionBy("mp_id")
    ranges_df = (
        value_counts_df.groupBy(_METER_RANGE_KEY)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "before", F.sum("n").over(meter_window.orderBy("range_no")) - F.col("n")
        )
        .withColumn("total", F.sum("n").over(meter_window))
    )
    offset_in_range = F.sum("n").over(
        Window.partitionBy(_METER_RANGE_KEY).orderBy("value")
    ) - F.col("n")
    quartile_values_df = (
        value_counts_df.join(
            ranges_df.filter(contains_quantile_rank(QUARTILES)).drop("n"),
            _METER_RANGE_KEY,
        )
        .withColumn("before", F.col("before") + offset_in_range)
        .filter(contains_quantile_rank(QUARTILES))
        .withColumnRenamed("total", "n_values")
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= rank, F.col("value")))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    quartiles_df = quartile_values_df.groupBy("mp_id", "n_values").agg(
        *_quartiles(F.col("n_values"), get_value_at_rank)
    )
    fences_df = _with_fences(quartiles_df, rule)
    return (
        value_counts_df.join(
            ranges_df.select(_METER_RANGE_KEY).join(fences_df, "mp_id"),
            _METER_RANGE_KEY,
        )
        .groupBy(fences_df.columns)
        .agg(
            count_where(F.col("value") < F.col("lower_fence")).alias("n_low"),
            count_where(F.col("value") > F.col("upper_fence")).alias("n_high"),
        )
    )
