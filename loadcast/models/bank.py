"""The model bank: a folder with a training run's preprocessor and one model per family and hour.

``run.json`` identifies the run. An artifact is complete only if its metadata card, which is written
after the artifact itself, contains that run's ID. Partial writes and stale artifacts from earlier
runs are therefore never used, and are simply overwritten.

Retrained banks are stored in subfolders. The latest complete record in ``promotions`` selects the
serving bank.
"""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour, empty_curve
from loadcast.functions.matrices import map_matrix
from loadcast.layout import HOURS
from loadcast.models.binning import TreeTrainingSet, build_tree_training_set
from loadcast.models.families import (
    FAMILIES,
    FORECAST_CURVES,
    TrainingSettings,
    make_family,
    model_path,
)
from loadcast.models.linear import LinearModels
from loadcast.models.trees import TreeEnsembles
from loadcast.operators.features import Preprocessor, with_features
from loadcast.runtime import TaskTimer, run_concurrently
from loadcast.sources.files import list_dir, read_json_or_none, write_document


class IncompleteBankError(FileNotFoundError):
    """Raised when the bank is missing its preprocessor or a required model."""


def with_predictions(
    prepared_df: DataFrame, **predictors: Callable | None
) -> DataFrame:
    """Apply each predictor to the feature matrix and add its output as an array column.

    A predictor is None if its models had no training rows. In that case the result is empty.
    """
    if not all(predictors.values()):
        return prepared_df.limit(0).withColumns(
            dict.fromkeys(predictors, empty_curve())
        )
    predictions = {
        name: map_matrix(predictor, "features")
        for name, predictor in predictors.items()
    }
    return with_features(prepared_df).withColumns(predictions).drop("features")


@dataclass(frozen=True)
class LabelSummary:
    """The number of training rows, and each hour's label mean and population standard deviation."""

    n_rows: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def of(cls, prepared_df: DataFrame) -> Self:
        """Summarise the labels of preprocessed training rows."""
        labels_by_hour = explode_by_hour(prepared_df, [], label="tload_curve").groupBy(
            "hour_no"
        )
        stats = sorted(
            labels_by_hour.agg(
                F.count("*"), F.avg("label"), F.stddev_pop("label")
            ).collect()
        )
        return cls(
            stats[0][1] if stats else 0,
            [row[2] for row in stats],
            [row[3] for row in stats],
        )


@dataclass(frozen=True)
class ModelBank:
    """Reads and writes the artifacts of one training run in a model folder."""

    spark: SparkSession
    folder: str
    run_id: str
    input_fingerprint: str
    settings: TrainingSettings

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        folder: str,
        input_fingerprint: str,
        settings: TrainingSettings,
    ) -> Self:
        """Start a new run in ``folder``, invalidating all artifacts previously saved there."""
        settings = settings.or_partitions(
            max(2, spark.sparkContext.defaultParallelism // 4)
        )
        run = {"run_id": uuid.uuid4().hex, "input_fingerprint": input_fingerprint}
        write_document(
            spark, f"{folder}/run.json", run | {"settings": asdict(settings)}
        )
        return cls.open(spark, folder)

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Self | None:
        """Return the latest run started in ``folder``, or None if there is none."""
        run = read_json_or_none(spark, f"{folder}/run.json")
        if run is None:
            return None
        settings = TrainingSettings(**run["settings"])
        return cls(spark, folder, run["run_id"], run["input_fingerprint"], settings)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Return the latest run started in ``folder``, or raise :class:`IncompleteBankError`."""
        bank = cls.find(spark, folder)
        if bank is None:
            raise IncompleteBankError(f"{folder} holds no training run")
        return bank

    @classmethod
    def serving(cls, spark: SparkSession, folder: str) -> Self:
        """Return the bank to score with: the root bank, unless another has since been promoted."""
        root_bank = cls.open(spark, folder)
        for name in reversed(list_dir(spark, f"{folder}/promotions")):
            if promotion := root_bank._find_card(
                f"{folder}/promotions/{name.removesuffix('.json')}"
            ):
                return cls.open(spark, folder + promotion["serving"])
        return root_bank

    def put_in_service(self, bank: Self, error_metrics: dict) -> None:
        """Promote this bank, or one in a subfolder, to serving and record the supporting metrics."""
        sequence_number = len(list_dir(self.spark, f"{self.folder}/promotions"))
        promotion = {
            "serving": bank.folder.removeprefix(self.folder),
            "errors": error_metrics,
        }
        self._write_card(f"{self.folder}/promotions/{sequence_number:06d}", promotion)

    def save_preparation(
        self, preprocessor: Preprocessor, labels: LabelSummary
    ) -> None:
        """Save the preprocessor and label summary, once the training rows are ready for fitting."""
        card = {"preparation": asdict(preprocessor), "labels": asdict(labels)}
        self._write_card(f"{self.folder}/training_set", card)

    def has_preparation(self) -> bool:
        """Return whether this run has saved its preprocessor."""
        return self._find_card(f"{self.folder}/training_set") is not None

    def preparation(self) -> Preprocessor:
        """Load the preprocessor used in training: outlier bounds, scaling and weather components."""
        return Preprocessor.from_document(
            self._card(f"{self.folder}/training_set")["preparation"]
        )

    def labels(self) -> LabelSummary:
        """Load the summary of the training labels. Without training rows the bank has no models."""
        return LabelSummary(**self._card(f"{self.folder}/training_set")["labels"])

    def missing_hours(self, family: str) -> list[int]:
        """Return the hours for which this run has yet to complete the family's model."""
        paths = {hour: self.model_path(family, hour) for hour in self._hours()}
        return [hour for hour, path in paths.items() if not self._find_card(path)]

    def fit(
        self, prepared_df: DataFrame, hours_by_family: Mapping[str, Sequence[int]]
    ) -> None:
        """Fit and save each family's models for the given hours on the preprocessed training rows.

        Families are fitted concurrently, and the tree families share one binned training set.
        """
        pending_families = [
            family
            for family in hours_by_family
            if hours_by_family[family] and self.labels().n_rows
        ]
        examples = with_features(prepared_df)
        binned = (
            build_tree_training_set(examples)
            if set(pending_families) - {"lr"}
            else None
        )

        def fit_family(family: str) -> None:
            self._fit_family(
                family, examples if family == "lr" else binned, hours_by_family[family]
            )

        run_concurrently(self.spark, fit_family, pending_families, len(FAMILIES))

    def seconds(self, family: str) -> float:
        """Return the family's training time in seconds over this run's completed :meth:`fit` calls."""
        card = self._find_card(self._family_folder(family))
        return card["seconds"] if card else 0.0

    def model_path(self, family: str, hour: int) -> str:
        """Return the path where a model is saved. Its card has the same path plus ``.json``."""
        return model_path(self._family_folder(family), hour)

    def cards(self, family: str) -> list[dict]:
        """Return the family's model cards in hour order, or an empty list if training had no rows."""
        return [self._card(self.model_path(family, hour)) for hour in self._hours()]

    def load(self, family: str) -> LinearModels | TreeEnsembles | None:
        """Load the family's saved models as one predictor, or return None if training had no rows."""
        cards = self.cards(family)
        loader = make_family(family, self.settings)
        return (
            loader.load(self.spark, self._family_folder(family), cards)
            if cards
            else None
        )

    def scorer(
        self,
        families: Sequence[str] = FAMILIES,
        timers: Mapping[str, TaskTimer] | None = None,
    ) -> Callable[[DataFrame], DataFrame]:
        """Load the models eagerly and return a function that adds forecast curves to preprocessed rows.

        All families are scored in one pass, and each is timed separately if ``timers`` is given.
        """

        def load_predictor(family: str) -> Callable | None:
            models = self.load(family)
            return models and (
                timers[family].timed(models.predict) if timers else models.predict
            )

        predictors = {
            FORECAST_CURVES[family]: load_predictor(family) for family in families
        }
        return lambda prepared_df: with_predictions(prepared_df, **predictors)

    def score(
        self, prepared_df: DataFrame, families: Sequence[str] = FAMILIES
    ) -> DataFrame:
        """Add each family's forecast curve to preprocessed rows."""
        return self.scorer(families)(prepared_df)

    def _fit_family(
        self, family: str, examples: DataFrame | TreeTrainingSet, hours: Sequence[int]
    ) -> None:
        def on_saved(hour: int, card: dict) -> None:
            self._write_card(self.model_path(family, hour), card)

        start_time = time.perf_counter()
        folder = self._family_folder(family)
        make_family(family, self.settings).fit(examples, hours, folder, on_saved)
        self._write_card(
            folder, {"seconds": self.seconds(family) + time.perf_counter() - start_time}
        )

    def _hours(self) -> Sequence[int]:
        return HOURS if self.labels().n_rows else []

    def _family_folder(self, family: str) -> str:
        return f"{self.folder}/models/{family}"

    def _write_card(self, artifact_path: str, card: dict) -> None:
        write_document(
            self.spark, f"{artifact_path}.json", {"run_id": self.run_id} | card
        )

    def _find_card(self, artifact_path: str) -> dict | None:
        card = read_json_or_none(self.spark, f"{artifact_path}.json")
        return card if card and card["run_id"] == self.run_id else None

    def _card(self, artifact_path: str) -> dict:
        card = self._find_card(artifact_path)
        if card is None:
            raise IncompleteBankError(
                f"{artifact_path} is missing or unfinished; resume the training"
            )
        return card
