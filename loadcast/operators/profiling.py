"""Data quality reports on flat meter-day rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.days import parse_date
from loadcast.functions.values import code_label, unpivot_columns
from loadcast.layout import (
    CATEGORY_COLUMNS,
    KNOWN_CATEGORY_CODES,
    MEASURE_COLUMNS,
    METER_DAY_KEYS,
    PACKED_VALUE_COLUMNS,
)
from loadcast.operators.fences import Fences, all_zero
from loadcast.operators.history import (
    REPAIR_LOOKUPS,
    is_usable,
    repaired_curves,
    with_lookups,
)
from loadcast.operators.meter_days import count_versions
from loadcast.operators.quantiles import compute_column_quantiles
from loadcast.runtime import run_concurrently, create_local_df


def profile_columns(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute per-column missing and zero counts, range, mean and population standard deviation."""
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.count_if(F.col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    profile_df = names_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(0, ["n_rows", "n_missing", "n_zero"])


def audit_codes(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Count rows per dataset and distinct meters across both for each observed or known code."""
    combined_df = training_df.select(
        "mp_id", *CATEGORY_COLUMNS, F.lit(True).alias("in_training")
    ).union(scoring_df.select("mp_id", *CATEGORY_COLUMNS, F.lit(False)))
    labels = [code_label(name).alias(name) for name in CATEGORY_COLUMNS]
    observed_codes_df = (
        combined_df.groupBy("mp_id", *CATEGORY_COLUMNS)
        .agg(
            F.count_if("in_training").alias("n_train"),
            F.count_if(~F.col("in_training")).alias("n_test"),
        )
        .unpivot(["mp_id", "n_train", "n_test"], labels, "attribute", "code")
        .groupBy("attribute", "code")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            F.count_distinct("mp_id").alias("n_meters"),
        )
    )
    known_codes_df = create_local_df(
        training_df.sparkSession,
        [
            (name, str(code), True)
            for name, codes in KNOWN_CATEGORY_CODES.items()
            for code in codes
        ],
        "attribute string, code string, listed boolean",
    )
    return (
        known_codes_df.join(observed_codes_df, ["attribute", "code"], "full")
        .fillna(False)
        .fillna(0)
    )


def measure_drift(
    training_df: DataFrame, scoring_df: DataFrame, fences: Fences
) -> DataFrame:
    """Compare medians and count scoring values outside the training fences, per fenced column."""
    spark = training_df.sparkSession
    columns = [fence.column for fence in fences.steps]

    def compute_medians(df: DataFrame) -> list[float | None]:
        return [
            q.values[0] if q.values else None
            for q in compute_column_quantiles(df, columns, [0.5])
        ]

    training_medians, scoring_medians = run_concurrently(
        spark, compute_medians, [training_df, scoring_df], at_once=2
    )
    column_stats_df = create_local_df(
        spark,
        [
            (
                i,
                fence.lower,
                fence.upper,
                fence.column,
                training_medians[i],
                scoring_medians[i],
            )
            for i, fence in enumerate(fences.steps)
        ],
        "position int, lower double, upper double, "
        "column_name string, train_median double, test_median double",
    )
    counts_df = (
        unpivot_columns(scoring_df, columns)
        .join(F.broadcast(column_stats_df), "position")
        .groupBy("position")
        .agg(
            F.count("value").alias("n_test_values"),
            F.count_if(F.col("value") < F.col("lower")).alias("n_below"),
            F.count_if(F.col("value") > F.col("upper")).alias("n_above"),
        )
    )
    report_df = column_stats_df.join(counts_df, "position", "left").drop(
        "position", "lower", "upper"
    )
    return report_df.fillna(0, ["n_test_values", "n_below", "n_above"])


def count_rejections_by_meter(df: DataFrame, fences: Fences) -> DataFrame:
    """Count rejected and retained rows per meter and find the column causing most rejections."""
    is_outlier = F.col("step").isNotNull()
    outcome_conditions = {
        "n_outlier": is_outlier,
        "n_all_zero": ~is_outlier & F.col("all_zero"),
        "n_kept": ~is_outlier & ~F.col("all_zero"),
    }
    top_step = F.max_by("step", F.when(is_outlier, F.struct("count", -F.col("step"))))
    return (
        df.select(
            "mp_id", fences.breached_step().alias("step"), all_zero().alias("all_zero")
        )
        .groupBy("mp_id", "step", "all_zero")
        .count()
        .groupBy("mp_id")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.sum(F.col("count") * cond.cast("int")).alias(name)
                for name, cond in outcome_conditions.items()
            ),
            fences.column_of(top_step).alias("top_column"),
        )
    )


def build_preparation_funnel(df: DataFrame, fences: Fences) -> DataFrame:
    """Count the rows and meters remaining after each preparation stage."""
    flags_df = df.select(
        "mp_id",
        fences.breached_step().isNull().alias("inside"),
        (~all_zero()).alias("alive"),
        parse_date().isNotNull().alias("readable"),
    )
    row_stages_df = flags_df.groupBy("mp_id").agg(
        F.count("*").alias("raw"),
        F.count_if("inside").alias("within_fences"),
        F.count_if(F.expr("inside AND alive")).alias("not_all_zero"),
        F.count_if(F.expr("inside AND alive AND readable")).alias("readable_day"),
    )
    # Keep conflicting meter-days for the counts, but null their values so lookups can't use them.
    unique_version = F.when(F.count("*") == 1, F.first(F.struct(*PACKED_VALUE_COLUMNS)))
    meter_days_df = (
        count_versions(fences.clean(df))
        .groupBy(METER_DAY_KEYS)
        .agg(F.count("*").alias("n_versions"), unique_version.alias("cells"))
        .select(*METER_DAY_KEYS, "n_versions", "cells.*")
    )
    day_stages_df = (
        with_lookups(meter_days_df, REPAIR_LOOKUPS)
        .withColumns(repaired_curves())
        .select("mp_id", "n_versions", is_usable().alias("usable"))
        .groupBy("mp_id")
        .agg(
            F.sum("n_versions").alias("distinct"),
            F.count_if(F.col("n_versions") == 1).alias("no_conflict"),
            F.count_if("usable").alias("complete"),
        )
    )
    totals = _compute_stage_totals(
        row_stages_df.unionByName(day_stages_df, allowMissingColumns=True)
    )
    input_counts = [n_rows for _, n_rows, _ in totals[:1] + totals]
    return create_local_df(
        df.sparkSession,
        [
            (index + 1, stage, n_rows, n_meters, input_counts[index] - n_rows)
            for index, (stage, n_rows, n_meters) in enumerate(totals)
        ],
        "stage_no int, stage string, n_rows bigint, n_meters bigint, n_removed bigint",
    )


def _compute_stage_totals(meter_counts_df: DataFrame) -> list[tuple[str, int, int]]:
    """Return ``(stage, n_rows, n_meters)`` tuples, given one row count column per stage."""
    stages = meter_counts_df.drop("mp_id").columns
    agg_exprs = [
        F.array(F.zeroifnull(F.sum(s)), F.count_if(F.col(s) > 0)) for s in stages
    ]
    return [
        (stage, *counts)
        for stage, counts in zip(stages, meter_counts_df.agg(*agg_exprs).first())
    ]
