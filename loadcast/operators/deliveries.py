"""Merge the deliveries for each meter-day, keeping the latest non-null value of each cell.

A merged row tracks each cell's source delivery in ``cell_stamps``, or only in ``last_delivery`` if
there was a single delivery. This makes the merge idempotent and independent of order and batching.
A late-arriving delivery can fill nulls and overwrite older values, but never newer ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.values import finite_sql
from loadcast.layout import (
    COLUMN_TYPES,
    METER_DAY_KEYS,
    N_HOURS,
    PACKED_VALUE_COLUMNS,
    flat_column_names,
    build_schema_ddl,
)
from loadcast.operators.meter_days import pack_rows

_STAMP_TYPE = "struct<received_at: timestamp_ntz, delivery_id: bigint>"
_VERSION_TYPE = (
    f"struct<cells: array<double>, origin: string, last_delivery: {_STAMP_TYPE}, "
    f"cell_stamps: array<{_STAMP_TYPE}>>"
)


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Pack and deduplicate flat deliveries, adding the ``received_date`` that duplicates share."""
    packed_df = pack_rows(deliveries_df).dropDuplicates(["delivery_id"])
    return packed_df.withColumn("received_date", F.to_date("received_at"))


def build_merged_schema(columns: Sequence[str] = PACKED_VALUE_COLUMNS) -> str:
    """Return the DDL schema for merged rows with the given packed columns."""
    lineage_ddl = (
        f"origin string, last_delivery {_STAMP_TYPE}, cell_stamps array<{_STAMP_TYPE}>"
    )
    return f"{build_schema_ddl([*METER_DAY_KEYS, *columns])}, {lineage_ddl}"


def as_initial_rows(
    df: DataFrame, columns: Sequence[str] = PACKED_VALUE_COLUMNS
) -> DataFrame:
    """Convert deduplicated rows to merged rows with null stamps, so deliveries take precedence."""
    return df.selectExpr(
        *METER_DAY_KEYS,
        *columns,
        "'store' AS origin",
        f"CAST(NULL AS {_STAMP_TYPE}) AS last_delivery",
        f"CAST(NULL AS array<{_STAMP_TYPE}>) AS cell_stamps",
    )


def merge_deliveries(
    deliveries_df: DataFrame,
    columns: Sequence[str] = PACKED_VALUE_COLUMNS,
    group_size: int = 1000,
    keys: Sequence[str] = METER_DAY_KEYS,
) -> DataFrame:
    """Merge dated flat deliveries into one row per meter-day, or per finer-grained ``keys``.

    Groups are limited to roughly ``group_size`` deliveries. If the hottest key has more, deliveries
    are pre-aggregated in salted groups, over as many rounds as needed.
    """
    cells_sql = ", ".join(
        f"double({name})" for column in columns for name in flat_column_names(column)
    )
    version = _build_version_struct(
        F.expr(f"transform(array({cells_sql}), cell -> {finite_sql('cell')})"),
        F.lit("feed"),
        F.struct("received_at", "delivery_id"),
        F.lit(None),
    )
    versions_df = deliveries_df.select(*keys, version.alias("version"))
    max_per_key = (
        deliveries_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    )
    while max_per_key > group_size:
        max_per_key = math.ceil(max_per_key / group_size)
        salt = F.pmod(
            F.xxhash64("version.last_delivery", F.lit(max_per_key)), max_per_key
        )
        versions_df = _reduce_versions(versions_df, salt)
    return _versions_to_rows(_reduce_versions(versions_df), columns)


def merge_cells(
    stored: DataFrame, arrived: DataFrame, columns: Sequence[str] = PACKED_VALUE_COLUMNS
) -> DataFrame:
    """Upsert ``arrived`` into ``stored`` by meter-day, cell by cell. Both hold merged rows."""
    arrays = [
        column if column.endswith("_curve") else F.array(column) for column in columns
    ]
    version = _build_version_struct(
        F.concat(*arrays), "origin", "last_delivery", "cell_stamps"
    )
    versions_df = stored.unionByName(arrived).select(
        *METER_DAY_KEYS, version.alias("version")
    )
    return _versions_to_rows(_reduce_versions(versions_df), columns)


def _build_version_struct(*fields: Column | str) -> Column:
    return F.struct(*fields).cast(_VERSION_TYPE)


def _reduce_versions(versions_df: DataFrame, *salt: Column) -> DataFrame:
    """Merge versions into one per key and salt. Duplicates are dropped before the shuffle."""
    remaining = F.slice("versions", 2, F.size("versions"))
    merged = F.aggregate(
        remaining, F.col("versions")[0].cast(_VERSION_TYPE), _merge_version_pair
    )
    keys = versions_df.drop("version").columns
    grouped_df = versions_df.groupBy(*keys, *salt).agg(
        F.collect_set("version").alias("versions")
    )
    return grouped_df.select(*keys, merged.alias("version"))


def _merge_version_pair(one: Column, other: Column) -> Column:
    def get_stamp(version: Column, i: Column) -> Column:
        stamps = version["cell_stamps"]
        return F.when(stamps.isNull(), version["last_delivery"]).otherwise(stamps[i])

    def should_update(cell: Column, i: Column) -> Column:
        is_newer = get_stamp(one, i).isNull() | (
            get_stamp(other, i) > get_stamp(one, i)
        )
        return other["cells"][i].isNotNull() & (cell.isNull() | is_newer)

    def resolve_cell(cell: Column, i: Column) -> Column:
        return F.when(should_update(cell, i), other["cells"][i]).otherwise(cell)

    def resolve_stamp(cell: Column, i: Column) -> Column:
        return F.when(should_update(cell, i), get_stamp(other, i)).when(
            cell.isNotNull(), get_stamp(one, i)
        )

    return _build_version_struct(
        F.transform(one["cells"], resolve_cell),
        F.when(one["origin"] == other["origin"], one["origin"]).otherwise("both"),
        F.greatest(one["last_delivery"], other["last_delivery"]),
        F.transform(one["cells"], resolve_stamp),
    )


def _versions_to_rows(versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    flat_columns = [name for column in columns for name in flat_column_names(column)]
    value_exprs = []
    for column in columns:
        start = flat_columns.index(flat_column_names(column)[0])
        if column.endswith("_curve"):
            value_exprs.append(f"slice(cells, {start + 1}, {N_HOURS}) AS {column}")
        else:
            value_exprs.append(
                f"CAST(cells[{start}] AS {COLUMN_TYPES[column]}) AS {column}"
            )
    keys = versions_df.drop("version").columns
    expanded_df = versions_df.select(*keys, "version.*")
    return expanded_df.selectExpr(
        *keys, *value_exprs, "origin", "last_delivery", "cell_stamps"
    )
