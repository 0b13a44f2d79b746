"""Fitted preprocessing and the feature vectors shared by all pooled models."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import is_complete
from loadcast.layout import LABELLED_VALUE_COLUMNS, WEATHER_COLUMNS, hourly_columns
from loadcast.operators.encoding import KNOWN_INDICATOR_COLUMNS, indicator_columns
from loadcast.operators.fences import FENCE_MODES, Fences
from loadcast.operators.history import label
from loadcast.operators.meter_days import deduplicate_meter_days
from loadcast.operators.pca import PrincipalAxes, fit_principal_axes
from loadcast.operators.scaling import MinMaxScaling, fit_min_max
from loadcast.runtime import cached
from loadcast.sources.fitted import FittedParams

WEATHER_PCA_COLUMNS = ["pca_1", "pca_2", "pca_3"]
DAY_FEATURES = [*KNOWN_INDICATOR_COLUMNS, *WEATHER_PCA_COLUMNS]
FEATURES = [*DAY_FEATURES, *hourly_columns("dload"), *hourly_columns("load")]


@dataclass(frozen=True)
class Preprocessor(FittedParams):
    """Preprocessing parameters fitted on a training file before any model is trained."""

    fences: Fences
    scaling: MinMaxScaling
    axes: PrincipalAxes

    @classmethod
    def from_document(cls, document: dict) -> Self:
        return cls(
            Fences.from_document(document["fences"]),
            MinMaxScaling.from_document(document["scaling"]),
            PrincipalAxes.from_document(document["axes"]),
        )

    def encode(self, packed_df: DataFrame) -> DataFrame:
        """Scale the weather columns, add their principal components and one-hot encode codes."""
        keys = [
            name for name in packed_df.columns if name not in LABELLED_VALUE_COLUMNS
        ]
        label_columns = ["tload_curve"] if "tload_curve" in packed_df.columns else []
        return self.scaling.transform(packed_df).select(
            *keys,
            *WEATHER_COLUMNS,
            "dload_curve",
            "load_curve",
            *indicator_columns(),
            *self.axes.scores(),
            *label_columns,
        )

    def transform(self, df: DataFrame, require_labels: bool = True) -> DataFrame:
        """Clean, deduplicate, repair, label and encode flat rows to produce *prepared* rows."""
        return self.encode(
            label(deduplicate_meter_days(self.fences.clean(df)), require_labels)
        )


def fit_preprocessor(df: DataFrame, fence_mode: str = "sequential") -> Preprocessor:
    """Fit outlier fences on all flat rows, then scaling and weather PCA on the cleaned rows."""
    return fit_preprocessor_with_fences(df, FENCE_MODES[fence_mode](df))


def fit_preprocessor_with_fences(df: DataFrame, fences: Fences) -> Preprocessor:
    """Clean flat rows with the given fences, then fit scaling and weather PCA on the result."""
    with cached(fences.clean(df).select(WEATHER_COLUMNS)) as weather_df:
        scaling = fit_min_max(weather_df, WEATHER_COLUMNS)
        axes = fit_principal_axes(
            scaling.transform(weather_df), WEATHER_COLUMNS, len(WEATHER_PCA_COLUMNS)
        )
    return Preprocessor(fences, scaling, axes)


def with_features(prepared_df: DataFrame) -> DataFrame:
    """Assemble ``FEATURES`` into a ``features`` array. Any null or NaN value fails the job."""
    vector_sql = f"concat(array({', '.join(DAY_FEATURES)}), dload_curve, load_curve)"
    error = F.raise_error(F.concat(F.lit("null or NaN feature for meter "), "mp_id"))
    validated = F.when(is_complete("features"), F.col("features")).otherwise(error)
    return prepared_df.withColumn("features", F.expr(vector_sql)).withColumn(
        "features", validated
    )
