import json

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadcast.layout import METER_DAY_KEYS, hourly_columns
from loadcast.operators.encoding import encode_codes, fit_vocabulary, indicator_columns
from loadcast.operators.features import (
    DAY_FEATURES,
    FEATURES,
    fit_preprocessor,
    with_features,
)
from loadcast.operators.pca import fit_principal_axes
from loadcast.operators.scaling import (
    ZScoreScaling,
    fit_min_max,
    fit_z_score,
    scale_columns,
)
from loadcast.plans.preparation import load_preparation, prepare_training
from loadcast.queries import features
from loadcast.runtime import create_local_df
from loadcast.sources.tables import read_meter_days, read_table
from tests.comparison import assert_same_rows, sort_by_meter_day, to_matrix
from tests.expected import expected_for, get_weather_matrix
from tests.made_up import INF, NAN


def column(spark, values, data_type="double"):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


def collect_values(df):
    return [row.x for row in df.collect()]


def test_z_score_and_min_max_scaling(spark):
    values = [2, 4, 4, 4, 5, 5, 7, 9]
    df = column(spark, [*values, None, NAN, INF])
    expected_nulls = [None] * 3
    for mode, offset, scale in [("z-score", 5, 2), ("max-min", 2, 7)]:
        scaled = collect_values(scale_columns(df, ["x"], mode))
        assert scaled == [(x - offset) / scale for x in values] + expected_nulls
    assert fit_z_score(df, ["x"], sample=True).deviations["x"] == pytest.approx(2.13809)
    with pytest.raises(ValueError, match="unknown scaling mode"):
        scale_columns(df, ["x"], "log")


@pytest.mark.parametrize("fit", [fit_min_max, fit_z_score])
def test_scaler_fitted_on_constant_or_all_null_column_returns_zero(spark, fit):
    for training_values in ([0.1] * 7, [None]):
        scaler = fit(column(spark, training_values), ["x"])
        assert collect_values(scaler.transform(column(spark, [0.1, 5.0, None]))) == [
            0,
            0,
            None,
        ]


def test_scaler_save_and_load_preserves_exact_statistics(spark, tmp_path):
    scaler = fit_z_score(column(spark, [0.1, 1 / 3, 1e-7]), ["x"])
    scaler.save(spark, f"{tmp_path}/scaling.json")
    assert ZScoreScaling.load(spark, f"{tmp_path}/scaling.json") == scaler


def test_null_and_unseen_categories_encode_as_all_zeros(spark):
    vocabulary_df = fit_vocabulary(column(spark, [10, 2, None, -1, 2], "int"), ["x"])
    entries = sorted(vocabulary_df.select("position", "name").collect())
    assert entries == list(enumerate(["x_-1", "x_2", "x_10"]))
    df = column(spark, [2, 9, None], "int")
    indicators = df.select(indicator_columns({"x": [-1, 2, 10]})).collect()
    assert indicators == [(0, 1, 0), (0, 0, 0), (0, 0, 0)]
    encoded = {
        row.x: row[1:] for row in encode_codes(df, vocabulary_df, ["x"]).collect()
    }
    assert encoded == {2: ([0, 1, 0], "x_2"), 9: ([0, 0, 0], ""), None: ([0, 0, 0], "")}


def test_vocabulary_supports_high_cardinality(spark):
    vocabulary_df = fit_vocabulary(
        spark.range(-70_000, 80_000).selectExpr("int(id * 3) AS x"), ["x"]
    )
    actual = (
        encode_codes(column(spark, [210_000], "int"), vocabulary_df, ["x"])
        .first()
        .indicators
    )
    assert (len(actual), sum(actual), actual.index(1)) == (150_000, 1, 140_000)


def test_pca_returns_no_components_for_zero_variance_input(spark):
    df = create_local_df(spark, [(0.0, 0.0)] * 3, "a double, b double")
    assert fit_principal_axes(df, ["a", "b"], 2).to_table(spark).isEmpty()


def test_weather_pca_components_match_svd(spark, sample_dir):
    expected = expected_for(sample_dir)
    actual = features.weather_pca_components(spark, sample_dir).toArrow()
    axes, variance_ratios = expected.axes()
    assert actual["component"].to_pylist() == [1, 2, 3]
    assert actual["n_rows"].to_pylist() == [len(expected.complete_weather())] * 3
    np.testing.assert_allclose(get_weather_matrix(actual), axes, atol=1e-9)
    np.testing.assert_allclose(actual["explained_variance_ratio"], variance_ratios)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "query, side",
    [
        (features.prepare_features, "training"),
        (features.prepare_scoring_features, "scoring"),
    ],
)
def test_prepared_tables_match_reference(spark, request, tables, query, side):
    data_dir = request.getfixturevalue(tables)
    expected = expected_for(data_dir)
    expected_rows = getattr(expected, side)
    actual = sort_by_meter_day(query(spark, data_dir))
    passthrough_columns = [*METER_DAY_KEYS, "dload_curve", "load_curve", "tload_curve"]
    assert_same_rows(
        actual.select(passthrough_columns), expected_rows.select(passthrough_columns)
    )
    np.testing.assert_allclose(
        get_weather_matrix(actual),
        expected.scaled(get_weather_matrix(expected_rows)),
        atol=1e-12,
    )
    encoded = np.column_stack([actual[name] for name in DAY_FEATURES])
    np.testing.assert_allclose(
        encoded, expected.features(expected_rows)[:, :26], atol=1e-9
    )


def test_assembled_features_match_reference(spark, awkward_dir):
    expected = expected_for(awkward_dir)
    actual = sort_by_meter_day(features.assemble_features(spark, awkward_dir))
    assert len(FEATURES) == 74
    np.testing.assert_allclose(
        to_matrix(actual["features"]), expected.features(expected.training), atol=1e-9
    )
    np.testing.assert_array_equal(
        to_matrix(actual["labels"]), to_matrix(expected.training["tload_curve"])
    )


def test_null_or_nan_feature_raises(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "meter_day_train")
    prepared_df = fit_preprocessor(df, "approximate").transform(df)
    for invalid_value in (None, NAN):
        with pytest.raises(SparkRuntimeException, match="null or NaN feature"):
            with_features(
                prepared_df.withColumn("pca_2", F.lit(invalid_value).cast("double"))
            ).collect()


def test_parquet_column_case_and_types_do_not_affect_preprocessing(
    spark, tiny_dir, tmp_path
):
    df = read_table(spark, tiny_dir, "meter_day_train")
    downcast_df = df.withColumns(
        {name: F.col(name).cast("float") for name in hourly_columns("mload")}
    )
    downcast_df.toDF(*(name.upper() for name in df.columns)).write.parquet(
        f"{tmp_path}/foreign"
    )
    preprocessor = fit_preprocessor(df, "approximate")
    external_df = read_meter_days(spark, f"{tmp_path}/foreign")
    assert_same_rows(preprocessor.transform(external_df), preprocessor.transform(df))


def test_prepare_training_overwrites_flat_table_and_saves_preprocessor(
    spark, tiny_dir, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/prepared")
    df = read_table(spark, tiny_dir, "meter_day_train")
    prepared_df = prepare_training(df, str(tmp_path))
    shape = json.loads((tmp_path / "shape.json").read_text())
    assert shape == {"n_rows": len(expected_for(tiny_dir).training), "n_columns": 105}
    assert_same_rows(load_preparation(spark, str(tmp_path)).transform(df), prepared_df)
