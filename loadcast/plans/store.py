"""The meter-day store: the current version of every meter-day, kept up to date from deliveries."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.days import parse_date
from loadcast.layout import METER_DAY_KEYS, PACKED_VALUE_COLUMNS, build_schema_ddl
from loadcast.operators.deliveries import (
    as_initial_rows,
    merge_deliveries,
    build_merged_schema,
    deduplicate_deliveries,
    merge_cells,
)
from loadcast.operators.meter_days import filter_valid_dates
from loadcast.plans.preparation import settling
from loadcast.sources.corrected_table import CorrectedTable
from loadcast.sources.day_table import DayTable

DELIVERY_COLUMNS = [
    "delivery_id",
    "received_at",
    "mp_id",
    "stat_cycle",
    *PACKED_VALUE_COLUMNS,
]
DELIVERY_SCHEMA = f"received_date date, {build_schema_ddl(DELIVERY_COLUMNS)}"


class MeterDayStore:
    """A folder with the date-partitioned ``meter_days`` table and the ``set_aside`` quarantine.

    ``columns`` selects the packed columns to store and defaults to all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = PACKED_VALUE_COLUMNS,
    ):
        self.folder = folder
        self.columns = columns
        self.table = CorrectedTable(
            spark, f"{folder}/meter_days", build_merged_schema(columns)
        )
        self.unreadable = DayTable(
            spark, f"{folder}/set_aside/deliveries", DELIVERY_SCHEMA, "received_date"
        )

    def initialise(self, df: DataFrame) -> None:
        """Overwrite the store with the deduplicated meter-days of a flat file."""
        with settling(df, f"{self.folder}/set_aside") as deduplicated_df:
            self.table.overwrite(as_initial_rows(deduplicated_df, self.columns))

    def merge(self, deliveries_df: DataFrame) -> set[date]:
        """Merge deliveries with valid dates cell by cell, and return those dates.

        The merge is idempotent and independent of delivery order and batching.
        """
        updates_df = merge_deliveries(filter_valid_dates(deliveries_df), self.columns)
        return self.table.merge(updates_df, partial(merge_cells, columns=self.columns))

    def set_aside_unreadable(self, deliveries_df: DataFrame) -> None:
        """Deduplicate and quarantine deliveries that :meth:`merge` skips for unparseable dates."""
        invalid_df = deduplicate_deliveries(deliveries_df.filter(parse_date().isNull()))
        self.unreadable.append_new(invalid_df, ["delivery_id"])

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read current rows with their ``origin`` (store, feed, both) and ``last_delivery_id``."""
        return self.table.read(days).selectExpr(
            *METER_DAY_KEYS,
            "origin",
            "last_delivery.delivery_id AS last_delivery_id",
            *self.columns,
        )
