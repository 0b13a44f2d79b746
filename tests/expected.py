"""Reference implementations of data preparation and the linear models in DuckDB and NumPy."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from loadcast.layout import KNOWN_CATEGORY_CODES, WEATHER_COLUMNS
from loadcast.queries.forecasting_sql import WITH_LABELLED_FILES
from tests.comparison import sort_by_meter_day, to_matrix, run_sql


def get_weather_matrix(table):
    return np.column_stack([table[name].to_numpy() for name in WEATHER_COLUMNS])


def hourly_rmse(forecasts, actuals):
    is_labelled = ~np.isnan(actuals).any(axis=1)
    return np.sqrt(np.square(forecasts - actuals)[is_labelled].mean(axis=0))


@dataclass
class ExpectedData:
    """Labelled training and scoring rows sorted by meter-day, plus training weather statistics."""

    training: pa.Table
    scoring: pa.Table
    cleaned_weather: np.ndarray

    def scaled(self, weather):
        mins = np.nanmin(self.cleaned_weather, 0)
        maxs = np.nanmax(self.cleaned_weather, 0)
        return (weather - mins) / (maxs - mins)

    def complete_weather(self):
        return self.scaled(
            self.cleaned_weather[~np.isnan(self.cleaned_weather).any(axis=1)]
        )

    def axes(self):
        """Return the top three principal components as rows, and their explained variance ratios."""
        weather = self.complete_weather()
        _, singular_values, components = np.linalg.svd(
            weather - weather.mean(0), full_matrices=False
        )
        signs = np.sign(components[np.arange(5), np.abs(components).argmax(axis=1)])
        return (components * signs[:, None])[:3], (
            singular_values**2 / (singular_values**2).sum()
        )[:3]

    def features(self, table):
        one_hot = [
            table[c].to_numpy() == code
            for c in KNOWN_CATEGORY_CODES
            for code in KNOWN_CATEGORY_CODES[c]
        ]
        centred = self.scaled(get_weather_matrix(table)) - self.complete_weather().mean(
            0
        )
        loads = [to_matrix(table["dload_curve"]), to_matrix(table["load_curve"])]
        return np.column_stack([*one_hot, centred @ self.axes()[0].T, *loads])

    def least_squares(self, table):
        """Return exact forecasts and a mask of the rows where all least-squares solutions agree."""
        x_train, x_score = (
            np.column_stack([np.ones(len(rows)), self.features(rows)])
            for rows in (self.training, table)
        )
        pseudoinverse = np.linalg.pinv(x_train, rcond=1e-10)
        is_estimable = (
            np.abs(x_score @ pseudoinverse @ x_train - x_score).max(axis=1) < 1e-6
        )
        return (
            x_score @ pseudoinverse @ to_matrix(self.training["tload_curve"]),
            is_estimable,
        )


@cache
def expected_for(data_dir):
    training, scoring, cleaned = (
        run_sql(data_dir, f"{WITH_LABELLED_FILES} FROM {name}")
        for name in ("training", "scoring", "cleaned")
    )
    return ExpectedData(
        sort_by_meter_day(training),
        sort_by_meter_day(scoring),
        get_weather_matrix(cleaned),
    )
