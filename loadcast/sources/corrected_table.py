"""A merge-on-read table with one row per meter and day, where updates write only changed rows.

The first version of a meter-day goes to a date-partitioned base table. Later versions are appended
to a second table in its ``_corrections`` subdirectory, and reads return the latest version. Updates
never overwrite files, so an interrupted write loses no data. Other Parquet readers see corrections
only after :meth:`CorrectedTable.compact` has merged them into the base table.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.calendars import build_meter_calendars, filter_by_calendars
from loadcast.operators.latest import get_latest_rows
from loadcast.runtime import cached, materialise
from loadcast.sources.day_table import DayTable, count_rows_by_day

CORRECTIONS_DIR = "_corrections"


class CorrectedTable:
    """A merge-on-read table with a DDL ``schema``, keyed by ``mp_id`` and date column ``day``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: str = "stat_date"
    ):
        self.spark = spark
        self.path = path
        self.key = ["mp_id", day]
        self._first = DayTable(spark, path, schema, day)
        self._later = DayTable(
            spark, f"{path}/{CORRECTIONS_DIR}", f"{schema}, version int", day
        )

    def days(self) -> set[date]:
        """Return the dates that have a partition directory."""
        return self._first.days()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the latest version of each row for ``days``, or for all days by default."""
        requested_days = self.days() if days is None else set(days)
        base = self._first.read(requested_days)
        corrected_days = requested_days & self._later.days()
        if not corrected_days:
            return base
        corrections = self._later.read(corrected_days)
        unchanged = base.join(corrections.select(self.key), self.key, "anti").select(
            base.columns
        )
        return unchanged.unionByName(self._newest(corrections).drop("version"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, including its corrections."""
        self._first.overwrite(df)

    def overwrite_days(self, df: DataFrame, days: set[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Must be rerun if interrupted."""
        self._forget_corrections(days)
        self._first.overwrite_days(df, days)

    def upsert(self, df: DataFrame) -> set[date]:
        """Upsert ``df`` by key and return its partition dates."""
        return self.merge(df, lambda existing, incoming: incoming)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[date]:
        """Merge ``df`` into the table and return its partition dates.

        Rows with new keys are inserted. Matched rows are updated with the result of
        ``merge_fn(existing, incoming)``, which receives only keys present on both sides.
        Unchanged rows are skipped, so repeating a merge writes nothing.
        """
        with cached(df):
            row_counts = count_rows_by_day(df, self._first.day)
            if not self.days().isdisjoint(row_counts):
                calendars = build_meter_calendars(df, self._first.day)
                existing = filter_by_calendars(
                    self.read(row_counts), calendars, day=self._first.day
                )
                existing = materialise(existing, "stored-rows")
                merged = merge_fn(existing, df.join(existing, self.key, "semi"))
                changed = merged.select(existing.columns).exceptAll(existing)
                version = (
                    self._later.read(row_counts).agg(F.max("version")).first()[0] or 0
                )
                self._later.append(
                    changed.withColumn("version", F.lit(version + 1)), row_counts
                )
                df = df.join(existing, self.key, "anti")
            self._first.append(df, row_counts)
        return set(row_counts)

    def compact(self) -> None:
        """Merge corrections into the base table. An interruption does not change read results."""
        corrections = self._later.read()
        # Keep only the latest version per key, so a stale one can't resurface during cleanup.
        days = self._later.merge(
            corrections.select(self.key), lambda df, _: self._newest(df)
        )
        self._first.upsert(self._later.read().drop("version"), self.key)
        self._forget_corrections(days)

    def _newest(self, corrections: DataFrame) -> DataFrame:
        return get_latest_rows(corrections, self.key, ["version"])

    def _forget_corrections(self, days: set[date]) -> None:
        if corrected_days := days & self._later.days():
            self._later.overwrite_days(self._later.read([]), corrected_days)
