from datetime import date, timedelta

import numpy as np
import pytest

from loadcast.layout import hourly_columns
from loadcast.models.arima import forecast_by_arima
from loadcast.queries.forecasting import (
    arima_errors_by_hour,
    compare_local_and_pooled_models,
    per_meter_arima_forecast,
)
from loadcast.queries.shared_sql import TEST, settled
from tests.comparison import assert_same_rows, sort_by_meter_day, to_matrix, run_sql
from tests.expected import expected_for, hourly_rmse
from tests.made_up import make_df, reading


def forecast_series(spark, loads, n_training_days):
    rows = [
        reading(
            1,
            str(date(2024, 1, 1) + timedelta(day)),
            **dict(zip(hourly_columns("load"), curve)),
        )
        for day, curve in enumerate(loads.tolist())
    ]
    splits = make_df(spark, rows[:n_training_days]), make_df(
        spark, rows[n_training_days:]
    )
    return to_matrix(sort_by_meter_day(forecast_by_arima(*splits))["arima_tload_curve"])


@pytest.fixture(scope="module")
def loads():
    """Return a daily load profile plus hourly AR(1) noise with coefficient 0.8."""
    shocks = np.random.default_rng(3).normal(0, 0.05, 200 * 24)
    noise = np.convolve(shocks, 0.8 ** np.arange(60))[: len(shocks)]
    return 2 + np.sin(np.arange(24) / 4) + noise.reshape(-1, 24)


def test_first_hour_forecast_error_is_near_noise_floor(spark, loads):
    errors = forecast_series(spark, loads, 100)[:-1] - loads[101:]
    assert errors[:, 0].std() < 0.05 * 1.2
    assert errors.std() < 0.8 * (loads[100:-1] - loads[101:]).std()


def test_future_days_do_not_leak_into_forecasts(spark, loads):
    np.testing.assert_allclose(
        forecast_series(spark, loads[:110], 100),
        forecast_series(spark, loads, 100)[:10],
    )


def test_imputation_from_later_row_changes_actuals_but_not_forecast(spark):
    training_df = make_df(
        spark, [reading(1, f"2024/1/{day}", load=day % 3 + 1) for day in range(1, 9)]
    )
    scoring_sets = [
        [reading(1, "2024/1/9"), reading(1, "2024/2/9", mload=lagged_load)]
        for lagged_load in (1, 9)
    ]
    results = [
        min(forecast_by_arima(training_df, make_df(spark, rows)).collect())
        for rows in scoring_sets
    ]
    assert results[0].load_curve != results[1].load_curve
    assert results[0].arima_tload_curve == results[1].arima_tload_curve


def test_single_scoring_day_handles_conflicts_and_short_or_missing_history(
    spark, loads
):
    training_rows = [
        reading(
            meter_id,
            f"2024/1/{day}",
            **dict(zip(hourly_columns("load"), loads[day].tolist())),
        )
        for meter_id in (1, 2)
        for day in (1, 2)
    ]
    scoring_rows = [
        reading(meter_id, "2024/1/3", load=n + 1)
        for n, meter_id in enumerate([1, 1, 2, 3])
    ]
    forecast_df = forecast_by_arima(
        make_df(spark, training_rows), make_df(spark, scoring_rows)
    )
    fits = forecast_df.select("mp_id", "n_train", "fitted").collect()
    assert set(fits) == {(2, 24, True), (3, 0, False)}


def test_new_meter_falls_back_to_its_profile_and_ignores_invalid_readings(spark):
    profile = np.linspace(0.1, 0.9, 24)
    daily_loads = np.array(
        [np.zeros(24), profile, np.full(24, -9999.0), np.full(24, np.nan), profile]
    )
    np.testing.assert_allclose(
        forecast_series(spark, daily_loads, 0), [np.zeros(24)] + [profile] * 4
    )


def test_forecasts_cover_every_scoring_day(spark, sample_dir):
    forecast_df = per_meter_arima_forecast(spark, sample_dir).where("hour_no = 0")
    expected = run_sql(sample_dir, f"SELECT mp_id, stat_date FROM {settled(TEST)}")
    assert_same_rows(forecast_df.select("mp_id", "stat_date"), expected)


def test_forecasts_are_finite_on_dirty_data(spark, awkward_dir):
    forecasts = (
        per_meter_arima_forecast(spark, awkward_dir).toArrow()["forecast"].to_numpy()
    )
    assert len(forecasts) and np.isfinite(forecasts).all()


def test_arima_outperforms_persistence_baseline_on_scoring_data(spark, sample_dir):
    errors = arima_errors_by_hour(spark, sample_dir).toPandas()
    assert errors.rmse.mean() < 0.9 * errors.persistence_rmse.mean()


def test_local_and_pooled_models_are_compared_on_the_same_rows(spark, sample_dir):
    actual = compare_local_and_pooled_models(spark, sample_dir).toPandas()
    errors = actual.pivot(index="hour_no", columns="family", values="rmse")
    expected = expected_for(sample_dir)
    labels = to_matrix(expected.scoring["tload_curve"])
    assert set(actual.n_rows) == {np.isfinite(labels).all(axis=1).sum()}
    ols_predictions, _ = expected.least_squares(expected.scoring)
    np.testing.assert_allclose(errors["lr"], hourly_rmse(ols_predictions, labels))
    assert errors.mean().idxmax() == "persistence"
