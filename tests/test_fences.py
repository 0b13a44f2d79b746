from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcast.layout import LOAD_COLUMNS
from loadcast.operators.fences import (
    FenceRule,
    Fences,
    all_zero,
    fit_independent_fences,
    fit_sequential_fences,
)
from loadcast.operators.meter_fences import fit_meter_fences
from loadcast.operators.quantiles import refine_quantiles
from loadcast.plans.cleaning import clean
from loadcast.queries.cleaning import approx_outlier_filter
from loadcast.queries.cleaning_sql import PER_METER_FENCES
from loadcast.sources.files import is_file
from loadcast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import INF, NAN, make_df, reading


def make_df_from_columns(spark, **columns):
    arrays = {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def kept(fences, df, column):
    return Counter(row[column] for row in fences.drop_outliers(df).collect())


def test_sequential_fit_excludes_rows_dropped_by_earlier_fences(spark):
    df = make_df_from_columns(
        spark, a=[1, 2, 3, 4, 5, 100, None], b=[10, 11, 12, 13, 30, 40, None]
    )
    sequential = fit_sequential_fences(df, ["a", "b"])
    assert [(f.q1, f.q3, f.n_dropped) for f in sequential.steps] == [
        (2.25, 4.75, 1),
        (11, 13, 1),
    ]
    assert kept(sequential, df, "a") == Counter([1, 2, 3, 4, None])
    independent = fit_independent_fences(df, ["a", "b"])
    assert kept(independent, df, "a") == Counter([1, 2, 3, 4, 5, None])


def test_default_upper_fence_is_wider_and_inclusive(spark):
    df = make_df_from_columns(spark, a=[5, 10, 11, 12, 13, 14, 22.5])
    default = fit_sequential_fences(df, ["a"])
    assert kept(default, df, "a") == Counter([10, 11, 12, 13, 14, 22.5])
    symmetric = fit_sequential_fences(df, ["a"], FenceRule(below=2, above=2))
    assert kept(symmetric, df, "a") == Counter([5, 10, 11, 12, 13, 14])


def test_column_with_no_remaining_finite_values_drops_no_rows(spark):
    df = make_df_from_columns(spark, a=[1, 1, 1, 1, 50], b=[None, NAN, INF, None, 3])
    fences = fit_sequential_fences(df, ["a", "b"])
    assert (fences.steps[1].q1, fences.steps[1].upper) == (None, None)
    assert (
        fences.drop_outliers(
            make_df_from_columns(spark, a=[1, INF, NAN], b=[1e9] * 3)
        ).count()
        == 3
    )


@pytest.mark.parametrize("n_rows", [9, 60, 30_000])
def test_sequential_fit_matches_column_by_column_reference(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    values = np.sort(rng.lognormal(size=n_rows)) * (
        2 + rng.standard_t(2, size=(25, n_rows))
    )
    values[rng.random(values.shape) < 0.05] = np.nan
    columns = {f"c{index}": column for index, column in enumerate(values)}
    fences = fit_sequential_fences(
        make_df_from_columns(spark, **columns), list(columns)
    )

    inlier_mask = np.ones(n_rows, dtype=bool)
    for fence, column in zip(fences.steps, values, strict=True):
        q1, q3 = np.nanquantile(column[inlier_mask], [0.25, 0.75])
        outlier_mask = inlier_mask & (
            (column < q1 - 1.5 * (q3 - q1)) | (column > q3 + 3 * (q3 - q1))
        )
        assert (fence.q1, fence.q3) == pytest.approx((q1, q3), rel=1e-14)
        assert fence.n_dropped == outlier_mask.sum()
        inlier_mask &= ~outlier_mask


def test_all_zero_requires_all_96_loads_to_be_zero(spark):
    zeros = dict.fromkeys(LOAD_COLUMNS, 0.0)
    overrides = [
        {},
        {"load3": -0.0},
        {"mload23": None},
        {"wload0": NAN},
        {"dload5": 0.1},
    ]
    df = make_df(
        spark, [reading(**zeros | override) for override in overrides] + [reading()]
    )
    assert [flag for (flag,) in df.select(all_zero()).collect()] == [True, True] + [
        False
    ] * 4


@pytest.mark.parametrize("heavy_rows", [0, 68])
def test_skew_handling_does_not_change_per_meter_fences(spark, awkward_dir, heavy_rows):
    df = read_table(spark, awkward_dir, "meter_day_train")
    fences_df = fit_meter_fences(df, heavy_rows=heavy_rows)
    assert_same_rows(fences_df, run_sql(awkward_dir, PER_METER_FENCES))


def test_approximate_cleaning_flags_and_output_match_saved_fences(
    spark, awkward_dir, tmp_path
):
    fences = clean(
        read_table(spark, awkward_dir, "meter_day_train"), str(tmp_path), "approximate"
    )
    assert Fences.load(spark, f"{tmp_path}/fences.json") == fences

    def compute_flags(row):
        values = [(f, row[f.column]) for f in fences.steps if row[f.column] is not None]
        is_outlier = any(
            np.isfinite(value) and not f.lower <= value <= f.upper
            for f, value in values
        )
        return (
            row["mp_id"],
            row["stat_cycle"],
            is_outlier,
            all(row[name] == 0 for name in LOAD_COLUMNS),
        )

    expected = [
        compute_flags(row)
        for row in run_sql(awkward_dir, "FROM meter_day_train").to_pylist()
    ]
    assert Counter(approx_outlier_filter(spark, awkward_dir).collect()) == Counter(
        expected
    )
    written_rows = (
        spark.read.parquet(f"{tmp_path}/cleaned")
        .select("mp_id", "stat_cycle")
        .collect()
    )
    assert Counter(written_rows) == Counter(
        row[:2] for row in expected if not any(row[2:])
    )


def test_cached_partition_size_is_bounded(spark, monkeypatch):
    max_partition_sizes = []

    def record_partition_sizes(vectors_df, *args):
        sizes_df = vectors_df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(sizes_df.agg(F.max("count")).first()[0])
        return refine_quantiles(vectors_df, *args)

    monkeypatch.setattr("loadcast.operators.fences._PARTITION_CELLS", 500)
    monkeypatch.setattr(
        "loadcast.operators.fences.refine_quantiles", record_partition_sizes
    )
    [fence] = fit_sequential_fences(
        spark.range(6001).selectExpr("double(id) x"), ["x"]
    ).steps
    assert (fence.q1, fence.q3) == (1500, 4500) and max(max_partition_sizes) <= 500


def test_quantile_passes_read_bounded_ranked_blocks_and_clean_up_files(
    spark, monkeypatch
):
    block_sizes, input_files = [], set()

    def record_blocks(blocks_df, *args):
        block_sizes.append([len(row.places) // 2 for row in blocks_df.collect()])
        input_files.update(blocks_df.inputFiles())
        return refine_quantiles(blocks_df, *args)

    monkeypatch.setattr("loadcast.operators.fences._PARTITION_CELLS", 500)
    monkeypatch.setattr("loadcast.operators.fences.refine_quantiles", record_blocks)
    df = spark.range(6001, numPartitions=1).selectExpr("double(id) x")
    [fence] = fit_sequential_fences(df, ["x"]).steps
    assert (fence.q1, fence.q3) == (1500, 4500)
    assert all(sorted(sizes) == [1] + [500] * 12 for sizes in block_sizes)
    assert len(input_files) == 13 and not any(
        is_file(spark, path) for path in input_files
    )
