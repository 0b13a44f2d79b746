"""A common interface for the three pooled model families.

A family fits one model per hour. It writes large artifacts to a model directory and describes each
model with a small metadata dict, which it later uses to load all 24 models as one predictor.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loadcast.layout import curve
from loadcast.models.binning import LABEL_COLUMNS, TreeTrainingSet
from loadcast.models.growth import Ensembles, grow_boosted, grow_forests
from loadcast.models.linear import LinearModels, fit_linear
from loadcast.models.trees import (
    TreeEnsembles,
    importances,
    load_ensembles,
    save_ensemble,
)
from loadcast.runtime import run_concurrently

# Forecast column for each model family, ordered from simplest to most complex.
FORECAST_CURVES = {
    "lr": curve("lr_tload"),
    "rf": curve("rf_p_tload"),
    "gbt": curve("gbt_p_tload"),
}
FAMILIES = tuple(FORECAST_CURVES)

_CONCURRENT_SAVES = 8

OnSaved = Callable[[int, dict], None]


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration that, together with the input data, fully determines the models.

    ``tree_partitions`` does not affect the models. It is the minimum partition count when deep
    forest levels coalesce their input to shuffle fewer histograms. If it is 0, a new run uses one
    partition per four cores (at least two) and saves that value with its other settings.
    """

    fence_mode: str = "sequential"
    forest_trees: int = 20
    forest_depth: int = 8
    boosted_trees: int = 10
    boosted_depth: int = 5
    boosting_step: float = 0.1
    seed: int = 66
    tree_partitions: int = 0

    def __post_init__(self) -> None:
        if min(self.forest_trees, self.boosted_trees) < 1:
            raise ValueError("an ensemble needs at least one tree")
        if min(self.forest_depth, self.boosted_depth) < 0:
            raise ValueError("a tree's depth can't be negative")
        if not 0 < self.boosting_step <= 1:
            raise ValueError("the boosting step must be above 0 and at most 1")

    def or_partitions(self, n_partitions: int) -> Self:
        """Return a copy with ``tree_partitions`` defaulting to ``n_partitions`` if unset."""
        return replace(self, tree_partitions=self.tree_partitions or n_partitions)


DEFAULT_SETTINGS = TrainingSettings()


class ModelFamily(Protocol):
    """Interface for fitting and loading one type of model."""

    def fit(
        self,
        train_data: DataFrame | TreeTrainingSet,
        hours: Sequence[int],
        model_dir: str,
        on_saved: OnSaved,
    ) -> None:
        """Fit the given hours, calling ``on_saved(hour, metadata)`` after each model is persisted."""

    def load(
        self, spark: SparkSession, model_dir: str, hourly_metadata: Sequence[dict]
    ) -> LinearModels | TreeEnsembles:
        """Load all hourly models as a single predictor."""


class LinearFamily:
    """Least-squares regression. Each model is stored entirely in its metadata."""

    def fit(
        self,
        train_data: DataFrame,
        hours: Sequence[int],
        model_dir: str,
        on_saved: OnSaved,
    ) -> None:
        models = fit_linear(train_data)
        for hour in hours:
            intercept = models.intercepts[hour]
            coefficients = models.coefficients[hour]
            on_saved(
                hour, {"intercept": intercept, "coefficients": coefficients.tolist()}
            )

    def load(
        self, spark: SparkSession, model_dir: str, hourly_metadata: Sequence[dict]
    ) -> LinearModels:
        return LinearModels(
            np.array([metadata["intercept"] for metadata in hourly_metadata]),
            np.array([metadata["coefficients"] for metadata in hourly_metadata]),
        )


@dataclass(frozen=True)
class TreeFamily:
    """Tree ensembles, trained for all hours together and saved in MLlib's format with ``params``."""

    grow: Callable[[TreeTrainingSet, Sequence[int]], Ensembles]
    params: dict
    averaged: bool

    def fit(
        self,
        train_data: TreeTrainingSet,
        hours: Sequence[int],
        model_dir: str,
        on_saved: OnSaved,
    ) -> None:
        ensembles = self.grow(train_data, hours)
        model_class = (
            "RandomForestRegressionModel" if self.averaged else "GBTRegressionModel"
        )

        def save_hourly_model(hour: int) -> None:
            trees = ensembles[hour]
            params = self.params | {"labelCol": LABEL_COLUMNS[hour]}
            save_ensemble(
                train_data,
                hour,
                trees,
                model_path(model_dir, hour),
                model_class,
                params,
            )
            feature_importances = importances(
                trees, len(train_data.borders), self.averaged
            )
            on_saved(
                hour,
                {
                    "weights": [tree.weight for tree in trees],
                    "importances": feature_importances,
                },
            )

        run_concurrently(
            train_data.blocks.sparkSession, save_hourly_model, hours, _CONCURRENT_SAVES
        )

    def load(
        self, spark: SparkSession, model_dir: str, hourly_metadata: Sequence[dict]
    ) -> TreeEnsembles:
        return load_ensembles(
            spark,
            [model_path(model_dir, hour) for hour in range(len(hourly_metadata))],
            [metadata["weights"] for metadata in hourly_metadata],
            self.params["maxDepth"],
            self.averaged,
        )


def model_path(model_dir: str, hour: int) -> str:
    """Return the path of an hour's model within a family's model directory."""
    return f"{model_dir}/hour_{hour:02d}"


def make_family(name: str, settings: TrainingSettings) -> ModelFamily:
    """Create the named model family (one of ``FAMILIES``) from ``settings``."""
    rf_params = {"numTrees": settings.forest_trees, "maxDepth": settings.forest_depth}
    gbt_params = {
        "maxIter": settings.boosted_trees,
        "maxDepth": settings.boosted_depth,
        "stepSize": float(settings.boosting_step),
    }
    common_params = {"seed": settings.seed, "impurity": "variance"}
    train_rf = partial(
        grow_forests,
        n_trees=settings.forest_trees,
        depth=settings.forest_depth,
        seed=settings.seed,
        n_parts=settings.tree_partitions,
    )
    train_gbt = partial(
        grow_boosted,
        n_trees=settings.boosted_trees,
        depth=settings.boosted_depth,
        step=settings.boosting_step,
        n_parts=settings.tree_partitions,
    )
    families = {
        "lr": LinearFamily(),
        "rf": TreeFamily(train_rf, rf_params | common_params, averaged=True),
        "gbt": TreeFamily(train_gbt, gbt_params | common_params, averaged=False),
    }
    return families[name]
