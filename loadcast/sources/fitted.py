"""Saving and loading of fitted statistics."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from loadcast.sources.files import read_json_document, write_document


class FittedParams:
    """Base class for dataclasses that hold fitted parameters, each saved as one JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to ``path``, overwriting any existing file. Numbers keep full precision."""
        write_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load parameters written by :meth:`save`."""
        return cls.from_document(read_json_document(spark, path))

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Build an instance from parsed JSON. Subclasses with nested dataclasses override this."""
        return cls(**document)
