import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.layout import MEASURE_COLUMNS
from loadcast.operators.quantiles import compute_column_quantiles
from loadcast.queries.accuracy import approx_error_quantiles
from loadcast.queries.accuracy_sql import FORECAST_PAIRS
from loadcast.queries.quality import approx_column_quartiles
from tests.comparison import run_sql

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def assert_rank_error_within(values, estimate, probability, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


@pytest.fixture(scope="module")
def hard_columns():
    rng, n = np.random.default_rng(1), 250_003
    return {
        "normal": rng.normal(size=n),
        "all_magnitudes": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
        "crowded": 1e9 + rng.normal(size=n) * 1e-5,
        "third_equal": np.where(rng.random(n) < 1 / 3, 0.3, rng.random(n)),
        "zeros": rng.choice([0.0, -0.0, 5e-324], n),
        "holes": rng.choice([np.nan, np.inf, -np.inf, 1.0, 2.0], n) * rng.random(n),
    }


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark, hard_columns):
    df = spark.createDataFrame(pa.table(hard_columns))
    result = compute_column_quantiles(df, list(hard_columns), PROBABILITIES)
    for quantiles, values in zip(result, hard_columns.values(), strict=True):
        finite = values[np.isfinite(values)]
        assert quantiles.n_values == len(finite)
        np.testing.assert_allclose(
            quantiles.values, np.quantile(finite, PROBABILITIES), rtol=1e-15
        )


def test_approximate_quantiles_are_within_rank_error(spark, hard_columns):
    df = spark.createDataFrame(pa.table(hard_columns))
    result = compute_column_quantiles(
        df, list(hard_columns), PROBABILITIES, rank_error=0.001
    )
    for quantiles, values in zip(result, hard_columns.values(), strict=True):
        for estimate, probability in zip(quantiles.values, PROBABILITIES):
            assert_rank_error_within(
                values[np.isfinite(values)], estimate, probability, 0.001
            )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(-1e300, 1e300), max_size=12))
def test_exact_quantiles_match_numpy_on_small_columns(spark, values):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    (result,) = compute_column_quantiles(df, ["x"], PROBABILITIES)
    non_null = [value for value in values if value is not None]
    expected = pytest.approx(np.quantile(non_null, PROBABILITIES)) if non_null else None
    assert (result.n_values, result.values) == (len(non_null), expected)


def test_approx_column_quartiles(spark, awkward_dir):
    table = run_sql(awkward_dir, "FROM meter_day_train")
    result = approx_column_quartiles(spark, awkward_dir).collect()
    assert [row.column_name for row in result] == MEASURE_COLUMNS
    for row in result:
        values = table[row.column_name].to_numpy()
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        assert_rank_error_within(values, row.q1, 0.25, 0.001)
        assert_rank_error_within(values, row.q3, 0.75, 0.001)
        iqr = row.q3 - row.q1
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - 1.5 * iqr,
            row.q3 + 3 * iqr,
        )


def test_approx_error_quantiles(spark, sample_dir):
    statement = f"""
        SELECT forecaster, hour_no, list(actual - forecast) FROM {FORECAST_PAIRS} GROUP BY ALL"""
    groups = [tuple(row.values()) for row in run_sql(sample_dir, statement).to_pylist()]
    errors = {
        (forecaster, hour): np.array(values) for forecaster, hour, values in groups
    }
    result = approx_error_quantiles(spark, sample_dir).collect()
    assert len(result) == len(errors)
    for row in result:
        values = errors[row.forecaster, row.hour_no]
        assert row.n_pairs == len(values)
        for estimate, probability in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_rank_error_within(values, estimate, probability, 0.005)


def test_multi_pass_quantiles_read_input_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.range(100_001, numPartitions=1).selectExpr("1e9 + id AS x")
    (result,) = compute_column_quantiles(df.mapInArrow(count_rows, df.schema), ["x"])
    assert result.values == (1e9 + 25_000, 1e9 + 75_000) and n_read.value == 100_001
