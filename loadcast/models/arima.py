"""A seasonal ARIMA model for each meter, fitted on the meter's own hourly history.

With ``B`` the one-hour lag operator, the model is::

    (1 - a1 B - a2 B^2 - a24 B^24 - a168 B^168) (1 - B^24) y = (1 - theta B^24) e

The seasonal difference and moving average subtract an exponentially smoothed daily profile.
The remainder may depend on the last two hours, and on the same hour a day and a week ago. The fit
uses conditional least squares: a regression for the ``a`` coefficients at each ``theta`` in a grid.
The number of lags is selected on each meter's training days by the Bayesian information criterion.

Spark groups the history by meter. A group has one row per day, so the date range bounds its size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import empty_curve
from loadcast.functions.matrices import to_list_array, to_matrix
from loadcast.layout import METER_DAY_KEYS, N_HOURS, build_schema_ddl
from loadcast.operators.history import repair_history
from loadcast.operators.meter_days import group_meter_days, select_valid_meter_days
from loadcast.runtime import TaskTimer

ARIMA_CURVE = "arima_tload_curve"
AR_LAGS = np.array([1, 2, 24, 168])
PARAMETER_TYPES = {
    "n_train": "bigint",
    "fitted": "boolean",
    "theta": "double",
    "ar": "array<double>",
}

_THETAS = np.array([0.3, 0.5, 0.7, 0.8, 0.9, 0.95])
_MEMORY_DAYS = 7
_PASSTHROUGH_COLUMNS = [*METER_DAY_KEYS, "load_curve", "tload_curve"]


class _ArimaFit(NamedTuple):
    n_train: int
    fitted: bool
    theta_index: int
    ar: np.ndarray


def forecast_by_arima(
    training_df: DataFrame, scoring_df: DataFrame, timer: TaskTimer | None = None
) -> DataFrame:
    """Forecast the day after each valid meter-day in ``scoring_df``. Both inputs use the flat schema.

    A meter's parameters are fitted on the ``n_train`` usable hours before its first scoring day. If
    every regression is underdetermined, ``fitted`` is false and the forecast is the smoothed profile.
    Models use only a meter's own readings up to the scoring day, never the copies in later rows.
    ``load_curve`` and ``tload_curve`` are repaired as usual, using later data and including faults.
    """
    df = training_df.withColumn("is_scored", F.lit(False))
    df = df.unionByName(scoring_df.withColumn("is_scored", F.lit(True)))
    meter_days = group_meter_days(df, F.bool_or("is_scored").alias("is_scored"))
    valid_days = select_valid_meter_days(meter_days, "is_scored").withColumn(
        "readings", _mask_invalid_readings("load_curve")
    )
    history = repair_history(valid_days, "is_scored", "readings").select(
        *_PASSTHROUGH_COLUMNS, "is_scored", "readings"
    )
    forecast_fields = [
        f"{ARIMA_CURVE} array<double>",
        *map(" ".join, PARAMETER_TYPES.items()),
    ]
    forecast_fn = timer.timed(_forecast_meter) if timer else _forecast_meter
    return history.groupBy("mp_id").applyInArrow(
        forecast_fn,
        ", ".join([build_schema_ddl(_PASSTHROUGH_COLUMNS), *forecast_fields]),
    )


def _mask_invalid_readings(column: str) -> Column:
    """Null out negative readings and all-zero days. Global outlier bounds would reject large meters."""
    non_negative = F.transform(column, lambda load: F.when(load >= 0, load))
    return F.when(F.array_max(column) > 0, non_negative).otherwise(empty_curve())


def _forecast_meter(meter: pa.Table) -> pa.Table:
    meter = meter.sort_by("stat_date")
    is_scored = meter["is_scored"].to_numpy()
    # Cap date gaps at the model's lookback, beyond which their length makes no difference.
    day_numbers = meter["stat_date"].cast(pa.int32()).to_numpy()
    gaps = np.diff(day_numbers, prepend=day_numbers[0]).clip(max=_MEMORY_DAYS + 1)
    day_indices = _MEMORY_DAYS + gaps.cumsum()
    loads = np.full((day_indices[-1] + 1, N_HOURS), np.nan)
    loads[day_indices] = to_matrix(meter["readings"].combine_chunks())
    profiles, deviations = _smooth_exponentially(loads)
    base_days = day_indices[is_scored]
    fit = _fit_arima(deviations[:, : base_days.min(initial=len(loads))])
    forecasts = _forecast(
        profiles[fit.theta_index], deviations[fit.theta_index], fit.ar, base_days
    )
    scalar_params = [fit.n_train, fit.fitted, _THETAS[fit.theta_index]]
    columns = [
        *meter.select(_PASSTHROUGH_COLUMNS).filter(is_scored).columns,
        to_list_array(forecasts),
        *(np.full(len(base_days), value) for value in scalar_params),
        to_list_array(np.tile(fit.ar, (len(base_days), 1))),
    ]
    return pa.table(
        columns, names=[*_PASSTHROUGH_COLUMNS, ARIMA_CURVE, *PARAMETER_TYPES]
    )


def _forecast(
    profiles, deviations, ar: np.ndarray, base_days: np.ndarray
) -> np.ndarray:
    """Forecast the next day's curve for each base day, from days-by-hours matrices."""
    lookback_days = base_days[:, None] + np.arange(1 - _MEMORY_DAYS, 1)
    series = deviations[lookback_days].reshape(len(base_days), _MEMORY_DAYS * N_HOURS)
    series = np.hstack([np.nan_to_num(series), np.zeros((len(series), N_HOURS))])
    for hour in range(-N_HOURS, 0):
        series[:, hour] = series[:, hour - AR_LAGS] @ ar
    return profiles[base_days] + series[:, -N_HOURS:]


def _smooth_exponentially(loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per theta, each day's smoothed profile and its load's deviation from the prior profile.

    An hour's first reading initialises its profile, and a missing reading leaves it unchanged.
    """
    is_observed = ~np.isnan(loads)
    is_first = is_observed & (is_observed.cumsum(axis=0) == 1)
    weights = np.where(is_first, 1, is_observed * (1 - _THETAS[:, None, None]))
    profiles = weights * np.nan_to_num(loads)
    decay = 1 - weights
    for day in range(1, len(loads)):
        profiles[:, day] += decay[:, day] * profiles[:, day - 1]
    return profiles, np.where(is_first, np.nan, loads) - np.roll(profiles, 1, axis=1)


def _fit_arima(deviations: np.ndarray) -> _ArimaFit:
    """Select the theta and number of lags with the lowest BIC among the full-rank regressions.

    A missing lagged value is imputed with its expectation, 0, as it is when forecasting.
    """
    series = deviations.reshape(len(_THETAS), -1)
    observed_hours = np.flatnonzero(~np.isnan(series[0]))
    lag_matrix = np.nan_to_num(series).take(
        observed_hours[:, None] - np.append(0, AR_LAGS), axis=1
    )
    gram_matrix = lag_matrix.mT @ lag_matrix
    n = len(observed_hours)
    best_fit = _ArimaFit(n, False, len(_THETAS) // 2, np.zeros(len(AR_LAGS)))
    best_bic = np.inf
    for n_lags in range(1, min(len(AR_LAGS) + 1, n)):
        lags = slice(1, n_lags + 1)
        xtx = gram_matrix[:, lags, lags]
        xty = gram_matrix[:, lags, :1]
        if np.linalg.matrix_rank(xtx, rtol=1e-10, hermitian=True).min() < n_lags:
            break
        coefficients = np.linalg.solve(xtx, xty)
        rss = gram_matrix[:, 0, 0] - (coefficients * xty).sum(axis=(1, 2))
        bic = n * np.log(max(rss.min(), np.finfo(float).tiny)) + n_lags * np.log(n)
        if bic < best_bic:
            ar = np.pad(coefficients[rss.argmin(), :, 0], (0, len(AR_LAGS) - n_lags))
            best_fit = _ArimaFit(n, True, rss.argmin(), _stabilise_ar_coefficients(ar))
            best_bic = bic
    return best_fit


def _stabilise_ar_coefficients(ar: np.ndarray) -> np.ndarray:
    """Shrink explosive roots of lags 1 and 2 to the unit circle, since forecasts feed back into them."""
    max_modulus = np.abs(np.roots([1, -ar[0], -ar[1]])).max(initial=1)
    return ar / [max_modulus, max_modulus**2, 1, 1]
