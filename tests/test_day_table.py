from datetime import date

import pytest

from loadcast.runtime import create_local_df
from loadcast.sources import day_table
from loadcast.sources.day_table import DayTable
from tests.comparison import list_data_files
from tests.sessions import SimulatedCrash, crash_after

SCHEMA = "mp_id bigint, stat_date date, load double"
KEY = ["mp_id", "stat_date"]
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))
STORED_ROWS = {(1, MON, 1.0), (2, MON, 2.0), (1, TUE, 3.0)}


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, rows, tmp_path):
    table = DayTable(spark, f"{tmp_path}/table", SCHEMA)
    table.overwrite(rows(*STORED_ROWS))
    return table


def content(table, days=None):
    records = table.read(days).collect()
    assert len(records) == len(set(records))
    return set(records)


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert content(DayTable(spark, f"{tmp_path}/absent", SCHEMA)) == set()


def test_read_scans_only_requested_partitions(table):
    assert content(table, [TUE, WED]) == {(1, TUE, 3.0)}
    assert all(str(TUE) in path for path in table.read([TUE, WED]).inputFiles())


def test_upsert_rewrites_only_affected_partitions_and_cleans_up_staging(
    spark, table, rows, tmp_path
):
    tuesday_files = {name for name in list_data_files(table.path) if str(TUE) in name}
    assert table.upsert(rows((1, MON, 9.0), (1, WED, 4.0)), KEY) == {MON, WED}
    assert content(table) == {
        (1, MON, 9.0),
        (2, MON, 2.0),
        (1, TUE, 3.0),
        (1, WED, 4.0),
    }
    assert tuesday_files < list_data_files(table.path)
    assert not list((tmp_path / "table/_staged").iterdir())
    assert spark.read.parquet(table.path).count() == 4


def test_crash_during_partition_overwrite_loses_no_rows(spark, table, rows):
    with crash_after(day_table, "write_document"), pytest.raises(SimulatedCrash):
        table.upsert(rows((1, MON, 9.0)), KEY)
    # Simulate the worst case: the old partition is deleted before its replacement is in place.
    rows().drop("stat_date").write.mode("overwrite").parquet(
        f"{table.path}/stat_date={MON}"
    )
    assert content(table) == {(1, MON, 9.0), (2, MON, 2.0), (1, TUE, 3.0)}
    table.upsert(rows((3, MON, 5.0)), KEY)
    assert content(table, [MON]) == {(1, MON, 9.0), (2, MON, 2.0), (3, MON, 5.0)}
    assert spark.read.parquet(table.path).count() == 4


def test_append_new_skips_existing_keys_including_nulls(table, rows):
    new_rows = {(None, MON, 7.0), (5, None, 8.0)}
    for _ in range(2):
        table.append_new(rows((1, MON, 9.0), *new_rows), ["mp_id"])
    assert content(table) == STORED_ROWS | new_rows


def test_overwrite_days_clears_partitions_without_new_rows(table, rows):
    table.overwrite_days(rows((7, WED, 7.0)), [MON, WED])
    assert content(table) == {(1, TUE, 3.0), (7, WED, 7.0)}
