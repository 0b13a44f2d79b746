"""Date-partitioned Parquet tables with idempotent write operations.

Any Parquet reader can read these tables. Writes touch only the affected partitions and, apart from
a plain append, are safe to rerun. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loadcast.runtime import cached, create_local_df
from loadcast.sources.files import (
    list_dir,
    read_json_or_none,
    staging_folder,
    write_document,
)

_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_SMALL_DAY_ROWS = 50_000


def count_rows_by_day(
    df: DataFrame, column: str = "stat_date"
) -> dict[date | None, int]:
    """Return the row count per date. Safe to collect, as the number of distinct dates is small."""
    return dict(df.groupBy(column).count().collect())


def is_in_days(days: Iterable[date], column: str = "stat_date") -> Column:
    """Return a predicate that checks whether ``column`` is one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals or 'NULL'})")


@dataclass(frozen=True)
class DayTable:
    """A Parquet table at ``path`` with a DDL ``schema``, partitioned by the date column ``day``."""

    spark: SparkSession
    path: str
    schema: str
    day: str = "stat_date"

    def days(self) -> set[date | None]:
        """Return the dates that have a partition directory, with None for the null partition."""
        entries = (name.partition("=") for name in list_dir(self.spark, self.path))
        values = (value for column, _, value in entries if column == self.day)
        return {
            None if value == _NO_DAY else date.fromisoformat(value) for value in values
        }

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all by default) without listing files in the others.

        Partitions that an interrupted :meth:`merge` was overwriting are read from staging.
        """
        staged = self._staged()
        if staged is None:
            return self._read_folders(self._folders(days))
        requested_days = self.days() | staged.days() if days is None else set(days)
        unchanged = self._read_folders(self._folders(requested_days - staged.days()))
        return unchanged.unionByName(staged.read(requested_days))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(self._by_day(df), "static").parquet(self.path)

    def overwrite_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``days``.

        An interruption can leave partitions incomplete, so use this only for recomputable data.
        """
        self._publish_staged()
        with cached(df):
            row_counts = count_rows_by_day(df, self.day)
            self._writer(self._by_day(df, row_counts), "dynamic").parquet(self.path)
        for partition_path in self._folders(set(days) - set(row_counts)):
            self._read_folders([]).drop(self.day).write.mode("overwrite").parquet(
                partition_path
            )

    def append(self, df: DataFrame, row_counts: dict | None = None) -> None:
        """Append ``df``, using ``row_counts`` (upper bounds per date) to guide the file layout."""
        self._publish_staged()
        self._by_day(df, row_counts).write.parquet(self.path, "append", self.day)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> set[date | None]:
        """Append rows whose key is not yet in their partition, and return all dates in ``df``.

        Keys must be unique within ``df``. Key comparison is null-safe.
        """
        self._publish_staged()
        with cached(df):
            row_counts = count_rows_by_day(df, self.day)
            existing_keys = self.read(row_counts).select(
                F.struct(*keys).alias("stored_key")
            )
            new_rows = df.join(
                existing_keys, F.struct(*keys) == F.col("stored_key"), "anti"
            )
            self.append(new_rows, row_counts)
        return set(row_counts)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> set[date]:
        """Upsert ``df`` on ``keys``, which must include the partition column."""

        def replace_matching(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.join(incoming, list(keys), "anti").unionByName(incoming)

        return self.merge(df, replace_matching)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[date]:
        """Overwrite the affected partitions with ``merge_fn(existing, df)`` and return their dates.

        The result is staged first, so an interrupted overwrite loses no data and is completed by
        the next write. If none of the partitions exist yet, ``df`` is written directly.
        """
        self._publish_staged()
        with cached(df):
            row_counts = count_rows_by_day(df, self.day)
            if partition_paths := self._folders(row_counts):
                merged = merge_fn(self._read_folders(partition_paths), df)
                with staging_folder(self.spark, f"{self.path}/_staged") as staging_path:
                    self._writer(self._by_day(merged), "static").parquet(staging_path)
                    write_document(
                        self.spark, self._pending_path, {"staged": staging_path}
                    )
                    self._publish_staged()
            else:
                self._writer(self._by_day(df, row_counts), "dynamic").parquet(self.path)
        return set(row_counts)

    def _staged(self) -> Self | None:
        """Return the fully written staging table of a pending :meth:`merge`, if there is one."""
        pending = read_json_or_none(self.spark, self._pending_path)
        return replace(self, path=pending["staged"]) if pending else None

    def _publish_staged(self) -> None:
        if staged := self._staged():
            self._writer(staged.read(), "dynamic").parquet(self.path)
            write_document(self.spark, self._pending_path, {})

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_pending.json"

    def _folders(self, days: Iterable[date | None] | None) -> list[str]:
        existing_days = self.days() if days is None else self.days().intersection(days)
        return sorted(
            f"{self.path}/{self.day}={day or _NO_DAY}" for day in existing_days
        )

    def _read_folders(self, partition_paths: Sequence[str]) -> DataFrame:
        empty_df = create_local_df(self.spark, [], self.schema)
        if not partition_paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(empty_df.columns)

    def _by_day(self, df: DataFrame, row_counts: dict | None = None) -> DataFrame:
        """Cluster rows by date before writing.

        A rebalance splits large partitions but coalesces small ones, reducing write parallelism,
        so repartition explicitly when all partitions are small.
        """
        if row_counts and max(row_counts.values()) <= _SMALL_DAY_ROWS:
            cores = self.spark.sparkContext.defaultParallelism
            return df.repartition(min(len(row_counts), cores), self.day)
        return df.hint("rebalance", self.day)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.partitionBy(self.day).mode("overwrite")
        return writer.option("partitionOverwriteMode", overwrite_mode)
