"""Test full-size model queries against exact least squares and held-out accuracy baselines."""

from datetime import date, timedelta

import numpy as np
import pytest

from loadcast.layout import HOURS, METER_DAY_KEYS, hourly_columns
from loadcast.models.families import FAMILIES, FORECAST_CURVES
from loadcast.models.linear import fit_linear
from loadcast.operators.features import FEATURES
from loadcast.plans.training import train
from loadcast.queries import forecasting
from loadcast.queries.shared_sql import FEED, PACKED_VALUES, parse_date_sql
from loadcast.queries.streams import stream_linear_forecast
from loadcast.queries.streams_sql import STREAM_OUTLIER_SCREEN
from loadcast.runtime import create_local_df
from loadcast.sources.tables import TABLE_COLUMNS, read_table, table_path
from tests.comparison import sort_by_meter_day, to_matrix, run_sql
from tests.expected import expected_for, hourly_rmse
from tests.made_up import write_tables


@pytest.fixture(scope="module")
def sample_run(spark, sample_dir, tmp_path_factory):
    source = table_path(sample_dir, "meter_day_train")
    return train(spark, source, str(tmp_path_factory.mktemp("models")))


@pytest.fixture
def trained_dir(sample_dir, sample_run, monkeypatch):
    """Return the sample data directory, patching `train` to reuse one full training run."""
    monkeypatch.setattr(forecasting, "train", lambda *_, **__: sample_run)
    return sample_dir


def as_matrix(table, column, *sort_keys):
    sorted_table = table.sort_by(
        [(name, "ascending") for name in (*sort_keys, "hour_no")]
    )
    return sorted_table[column].to_numpy().reshape(-1, 24)


def get_training_labels(expected):
    return to_matrix(expected.training["tload_curve"])


def assert_beats_mean_baseline(forecasts, actuals, expected):
    assert np.isfinite(forecasts).all()
    baseline = hourly_rmse(get_training_labels(expected).mean(axis=0), actuals)
    assert hourly_rmse(forecasts, actuals).mean() < baseline.mean()


def build_expected_for_split(data_dir, output_dir, first_test_day, last_test_day):
    """Build reference results for a date-based train/test split of the training table."""
    date_expr = parse_date_sql("stat_cycle")
    split_filters = {
        "meter_day_train": f"{date_expr} < '{first_test_day}'",
        "meter_day_test": f"{date_expr} BETWEEN '{first_test_day}' AND '{last_test_day}'",
    }
    tables = {name: [] for name in TABLE_COLUMNS} | {
        name: run_sql(data_dir, f"FROM meter_day_train WHERE {predicate}").to_pylist()
        for name, predicate in split_filters.items()
    }
    return expected_for(write_tables(output_dir, tables))


@pytest.mark.parametrize("n_rows", [1, 4, 500])
def test_least_squares_with_collinear_constant_and_badly_scaled_features(spark, n_rows):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(n_rows, 3)) * [1e-6, 1, 1e6]
    features = np.column_stack(
        [base, base[:, 1] * 2, np.full(n_rows, 0.3), np.zeros(n_rows)]
    )
    labels = (base / [1e-6, 1, 1e6]) @ rng.normal(size=(3, 24)) + 5
    schema = "features array<double>, tload_curve array<double>"
    models = fit_linear(
        create_local_df(spark, zip(features.tolist(), labels.tolist()), schema)
    )
    np.testing.assert_allclose(models.predict(features), labels, atol=1e-8)


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_linear_forecast_matches_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = expected_for(data_dir)
    result = forecasting.linear_forecast(spark, data_dir).toArrow()
    exact, is_determined = expected.least_squares(expected.scoring)
    forecasts = as_matrix(result, "forecast", *METER_DAY_KEYS)
    assert is_determined.any() and np.isfinite(forecasts).all()
    np.testing.assert_allclose(
        forecasts[is_determined], exact[is_determined], atol=1e-8
    )
    actuals = to_matrix(expected.scoring["tload_curve"])
    np.testing.assert_array_equal(as_matrix(result, "actual", *METER_DAY_KEYS), actuals)


def test_linear_coefficients_reproduce_the_fit_up_to_the_intercept(spark, awkward_dir):
    expected = expected_for(awkward_dir)
    result = forecasting.linear_model_coefficients(spark, awkward_dir).toArrow()
    fitted = expected.features(expected.training) @ as_matrix(
        result, "coefficient", "position"
    )
    exact, _ = expected.least_squares(expected.training)
    assert np.ptp(exact - fitted, axis=0).max() < 1e-8


def test_week_forecast_matches_recursive_least_squares(spark, awkward_dir):
    expected = expected_for(awkward_dir)
    result = forecasting.recursive_week_forecast(spark, awkward_dir).toArrow()
    forecasts = as_matrix(result, "forecast", "days_ahead", "mp_id").reshape(7, -1, 24)
    dates = as_matrix(result, "target_date", "days_ahead", "mp_id")[:, 0].reshape(7, -1)
    latest_indices = {
        meter: i for i, meter in enumerate(expected.scoring["mp_id"].to_pylist())
    }
    table = expected.scoring.take(list(latest_indices.values()))
    for step in range(7):
        exact, is_determined = expected.least_squares(table)
        np.testing.assert_allclose(
            forecasts[step][is_determined], exact[is_determined], atol=1e-7
        )
        np.testing.assert_array_equal(
            dates[step], table["stat_date"].to_numpy() + step + 1
        )
        table = table.drop_columns("dload_curve").rename_columns(
            {"load_curve": "dload_curve"}
        )
        table = table.append_column("load_curve", [exact.tolist()])


def test_streaming_forecasts_use_latest_valid_delivery(spark, awkward_dir):
    required = [
        "windspeed + lapserate + airpressure + humidity + precipitationraninfall"
    ]
    required += hourly_columns("load") + hourly_columns("dload")
    latest_valid = run_sql(
        awkward_dir,
        f"""SELECT mp_id, stat_date + 1 AS target_date, delivery_id, {PACKED_VALUES} FROM {FEED}
        WHERE stat_date IS NOT NULL AND {" + ".join(required)} IS NOT NULL AND delivery_id IN (
            SELECT delivery_id FROM ({STREAM_OUTLIER_SCREEN}) WHERE verdict = 'ok')
        QUALIFY row_number() OVER (
            PARTITION BY mp_id, stat_date ORDER BY received_at DESC, delivery_id DESC) = 1
        ORDER BY delivery_id""",
    )
    result = stream_linear_forecast(spark, awkward_dir).toArrow().sort_by("delivery_id")
    keys = ["mp_id", "target_date", "delivery_id"]
    assert result.select(keys).to_pylist() == latest_valid.select(keys).to_pylist()
    exact, is_determined = expected_for(awkward_dir).least_squares(latest_valid)
    forecasts = np.column_stack([result[name] for name in hourly_columns("lr_tload")])
    np.testing.assert_allclose(
        forecasts[is_determined], exact[is_determined], atol=1e-8
    )


def test_rolling_backtest_trains_only_on_days_before_test_month(
    spark, sample_dir, tmp_path
):
    result = forecasting.rolling_origin_backtest(spark, sample_dir).toArrow()
    assert set(result["month_start"].to_pylist()) == {
        date(2024, 1, 1),
        date(2024, 2, 1),
    }
    expected = build_expected_for_split(
        sample_dir, tmp_path, "2024-02-01", "2024-02-29"
    )
    february = {
        name: as_matrix(result, name, "month_start")[1]
        for name in result.column_names[2:]
    }
    exact, is_determined = expected.least_squares(expected.scoring)
    actuals, today = (
        to_matrix(expected.scoring[name]) for name in ("tload_curve", "load_curve")
    )
    assert is_determined.all()
    assert (february["n_train"][0], february["n_test"][0]) == (
        len(expected.training),
        np.isfinite(actuals).all(axis=1).sum(),
    )
    np.testing.assert_allclose(february["rmse"], hourly_rmse(exact, actuals))
    np.testing.assert_allclose(
        february["persistence_rmse"], hourly_rmse(today, actuals)
    )


@pytest.mark.slow
def test_random_forest_beats_mean_baseline_and_stays_within_label_range(
    spark, trained_dir
):
    expected = expected_for(trained_dir)
    result = forecasting.random_forest_forecast(spark, trained_dir).toArrow()
    forecasts = as_matrix(result, "forecast", *METER_DAY_KEYS)
    labels = get_training_labels(expected)
    assert_beats_mean_baseline(
        forecasts, to_matrix(expected.scoring["tload_curve"]), expected
    )
    assert ((labels.min(axis=0) <= forecasts) & (forecasts <= labels.max(axis=0))).all()


@pytest.mark.slow
def test_boosting_train_rmse_never_increases_and_last_round_matches_full_model(
    spark, trained_dir
):
    expected = expected_for(trained_dir)
    actuals = to_matrix(expected.scoring["tload_curve"])
    result = forecasting.boosted_trees_forecast(spark, trained_dir).toArrow()
    forecasts = as_matrix(result, "forecast", *METER_DAY_KEYS)
    assert_beats_mean_baseline(forecasts, actuals, expected)

    round_errors = forecasting.boosting_round_errors(spark, trained_dir).toArrow()
    train_rmse = as_matrix(round_errors, "train_rmse", "round_no")
    test_rmse = as_matrix(round_errors, "test_rmse", "round_no")
    final_metrics = (
        forecasting.train_job(spark, trained_dir).where("family = 'gbt'").toArrow()
    )
    assert train_rmse.shape == (10, 24) and (np.diff(train_rmse, axis=0) <= 0).all()
    np.testing.assert_allclose(train_rmse[-1:], as_matrix(final_metrics, "train_rmse"))
    np.testing.assert_allclose(test_rmse[-1], hourly_rmse(forecasts, actuals))


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [forecasting.forecast_job, forecasting.backtest_export_job]
)
def test_exported_forecasts_of_every_family_beat_mean_baseline(
    spark, trained_dir, query
):
    result = query(spark, trained_dir).toArrow()
    for name in FORECAST_CURVES.values():
        actuals = to_matrix(result["tload_curve"])
        assert_beats_mean_baseline(
            to_matrix(result[name]), actuals, expected_for(trained_dir)
        )


@pytest.mark.slow
def test_resumed_training_reuses_saved_models_and_reports_expected_metrics(
    spark, tiny_dir
):
    expected = expected_for(tiny_dir)
    result = forecasting.resume_model_training(spark, tiny_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (f, h) for f in FAMILIES for h in HOURS
    )
    labels = get_training_labels(expected)
    ols_rmse = hourly_rmse(expected.least_squares(expected.training)[0], labels)
    for row in result:
        assert row.reused == (
            row.family == "lr" or (row.family == "rf" and row.hour_no < 12)
        )
        assert row.n_rows == len(labels)
        assert (
            row.train_rmse
            <= row.label_std
            == pytest.approx(labels[:, row.hour_no].std())
        )
        assert row.family != "lr" or row.train_rmse == pytest.approx(
            ols_rmse[row.hour_no]
        )


@pytest.mark.slow
def test_evaluation_report_metrics_and_baselines(spark, trained_dir):
    expected = expected_for(trained_dir)
    result = forecasting.evaluation_report_job(spark, trained_dir).toArrow()
    report = {
        name: as_matrix(result, name, "family") for name in result.column_names[2:]
    }
    actuals, today = (
        to_matrix(expected.scoring[name]) for name in ("tload_curve", "load_curve")
    )
    mean = get_training_labels(expected).mean(axis=0)
    assert (report["n_rows"] == np.isfinite(actuals).all(axis=1).sum()).all()
    assert (report["mae"] <= report["rmse"]).all()
    np.testing.assert_allclose(report["avg_rmse"][:, 0], report["rmse"].mean(axis=1))
    np.testing.assert_allclose(report["avg_mae"][:, 0], report["mae"].mean(axis=1))
    np.testing.assert_allclose(report["mean_rmse"], [hourly_rmse(mean, actuals)] * 3)
    np.testing.assert_allclose(
        report["persistence_rmse"], [hourly_rmse(today, actuals)] * 3
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "family, query",
    [
        ("rf", forecasting.random_forest_forecast),
        ("gbt", forecasting.boosted_trees_forecast),
    ],
)
def test_single_family_forecasts_match_full_training_run(
    spark, sample_dir, sample_run, family, query
):
    bank = sample_run.bank
    df = read_table(spark, sample_dir, "meter_day_test")
    full_run = sort_by_meter_day(
        bank.score(bank.preparation().transform(df, False), [family])
    )
    single_family = as_matrix(
        query(spark, sample_dir).toArrow(), "forecast", *METER_DAY_KEYS
    )
    np.testing.assert_allclose(
        single_family, to_matrix(full_run[FORECAST_CURVES[family]])
    )


@pytest.mark.slow
def test_every_family_beats_persistence_baseline_on_large_dataset(spark, large_dir):
    report = (
        forecasting.evaluation_report_job(spark, large_dir)
        .toPandas()
        .groupby("family")
        .mean()
    )
    assert len(report) == 3 and (report.rmse < report.persistence_rmse).all()


@pytest.mark.slow
def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, trained_dir):
    expected = expected_for(trained_dir)
    result = forecasting.forest_feature_importance(spark, trained_dir).toArrow()
    importances = as_matrix(result, "importance", "position")
    is_constant = np.ptp(expected.features(expected.training), axis=0) == 0
    assert list(as_matrix(result, "feature", "position")[:, 0]) == FEATURES
    assert (
        is_constant.any()
        and not importances[is_constant].any()
        and (importances >= 0).all()
    )
    np.testing.assert_allclose(importances.sum(axis=0), 1)


@pytest.mark.slow
def test_selects_family_with_lowest_validation_rmse(spark, sample_dir, tmp_path):
    last_day = date(2024, 2, 29)
    expected = build_expected_for_split(
        sample_dir, tmp_path, last_day - timedelta(days=13), last_day
    )
    result = forecasting.select_family_per_hour(spark, sample_dir).toArrow()
    report = {
        name: as_matrix(result, name, "family") for name in result.column_names[2:]
    }
    actuals = to_matrix(expected.scoring["tload_curve"])
    baseline = hourly_rmse(get_training_labels(expected).mean(axis=0), actuals)
    assert (report["n_train"] == len(expected.training)).all()
    np.testing.assert_allclose(report["mean_rmse"], [baseline] * 3)
    np.testing.assert_array_equal(
        report["chosen"], report["rmse"] == report["rmse"].min(axis=0)
    )
    assert report["rmse"].min(axis=0).mean() < baseline.mean()


@pytest.mark.parametrize(
    "query",
    [
        forecasting.train_job,
        forecasting.resume_model_training,
        forecasting.forecast_job,
        forecasting.backtest_export_job,
        forecasting.evaluation_report_job,
        forecasting.forecast_next_day,
        forecasting.random_forest_forecast,
        forecasting.recursive_week_forecast,
        forecasting.forest_feature_importance,
        forecasting.boosting_round_errors,
        forecasting.select_family_per_hour,
        forecasting.rolling_origin_backtest,
        forecasting.point_in_time_backtest,
        forecasting.retrain_and_promote_job,
        stream_linear_forecast,
    ],
)
def test_empty_training_set_produces_empty_output(spark, untrainable_dir, query):
    assert query(spark, untrainable_dir).collect() == []
