from datetime import date

import pyarrow.parquet as pq
import pytest

from loadcast.layout import METER_DAY_KEYS
from loadcast.operators.deliveries import merge_deliveries
from loadcast.operators.history import label
from loadcast.operators.meter_days import filter_valid_dates, deduplicate_meter_days
from loadcast.plans.labels import (
    backfill,
    open_labelled_table,
    get_affected_meter_days,
    refresh_labels,
)
from loadcast.plans.store import MeterDayStore
from loadcast.queries.store_sql import UPSERT_FEED_INTO_STORE
from loadcast.sources.day_table import DayTable
from loadcast.sources.tables import read_meter_days, read_table
from tests.comparison import assert_same_rows, list_data_files, run_sql
from tests.made_up import NAN, make_delivery, make_df, reading
from tests.sessions import SimulatedCrash, crash_after


def feed(spark, *deliveries):
    return make_df(spark, deliveries, "meter_day_feed")


def make_january_readings(spark, days):
    return make_df(
        spark, [reading(1, f"2024/1/{day}", load=day, dload=day - 1) for day in days]
    )


def test_out_of_order_delivery_fills_nulls_and_overwrites_only_older_values(
    spark, tmp_path
):
    store = MeterDayStore(spark, str(tmp_path))
    store.initialise(make_df(spark, [reading(load0=0.1, load1=0.1, load2=0.1)]))
    store.merge(
        feed(spark, make_delivery(1, "2024-01-09", reading(load0=0.9, load1=NAN)))
    )
    store.merge(
        feed(
            spark,
            make_delivery(2, "2024-01-06", reading(load0=0.6, load1=0.6, load3=0.6)),
        )
    )
    (row,) = store.read().collect()
    assert (row.origin, row.last_delivery_id) == ("both", 1)
    assert row.load_curve[:5] == [0.9, 0.6, 0.1, 0.6, None]


def test_salted_merge_of_hot_key_matches_unsalted_merge(spark):
    deliveries = [
        make_delivery(i, f"2024-01-{6 + i % 3:02}", reading(**{f"load{i % 20}": i}))
        for i in range(90)
    ]
    df = filter_valid_dates(feed(spark, *deliveries, *deliveries[:1] * 40))
    (salted,) = merge_deliveries(df, group_size=4).collect()
    assert salted == merge_deliveries(df).first()
    latest_loads = [
        max(range(hour, 90, 20), key=lambda n: (n % 3, n)) for hour in range(20)
    ]
    assert salted.load_curve == latest_loads + [None] * 4


def test_deliveries_with_invalid_dates_are_quarantined_once(spark, tmp_path):
    store = MeterDayStore(spark, str(tmp_path))
    invalid = make_delivery(1, "2024-01-06", reading(day="2024/2/30"))
    for _ in range(2):
        store.set_aside_unreadable(
            feed(spark, invalid, invalid, make_delivery(2, "2024-01-06", reading()))
        )
    assert [row.stat_cycle for row in store.unreadable.read().collect()] == [
        "2024/2/30"
    ]


def test_merging_in_overlapping_batches_equals_merging_once(
    spark, awkward_dir, tmp_path
):
    store = MeterDayStore(spark, str(tmp_path))
    store.initialise(read_table(spark, awkward_dir, "meter_day_train"))
    deliveries_df = read_table(spark, awkward_dir, "meter_day_feed")
    for predicate in [
        "received_at > '2024-02-18'",
        "delivery_id > 500",
        "received_at < '2024-02-22'",
    ]:
        store.merge(deliveries_df.filter(predicate))
    expected = run_sql(awkward_dir, UPSERT_FEED_INTO_STORE)
    assert_same_rows(store.read().drop("last_delivery_id"), expected)


def count_parquet_rows(base_dir, files):
    return sum(pq.read_metadata(f"{base_dir}/{name}").num_rows for name in files)


def test_merge_writes_only_changed_rows_and_compaction_preserves_data(spark, tmp_path):
    store = MeterDayStore(spark, str(tmp_path))
    rows = [
        reading(meter, f"2024/1/{day}", load=0.1)
        for meter in range(20)
        for day in (1, 2, 3)
    ]
    store.initialise(make_df(spark, rows))
    files_before = list_data_files(store.table.path)
    for i, load in enumerate([0.5, 0.5, 0.7]):
        late_rows = [reading(meter, "2024/1/2", load0=load) for meter in (3, 99)]
        store.merge(
            feed(
                spark,
                *(
                    make_delivery(int(10 * load), "2024-02-01", row)
                    for row in late_rows
                ),
            )
        )
        files_after = list_data_files(store.table.path)
        assert files_before < files_after
        assert (
            count_parquet_rows(store.table.path, files_after - files_before)
            == [2, 2, 4][i]
        )

    snapshot = store.table.read().toArrow()
    assert read_meter_days(spark, store.table.path).filter("load0 = 0.7").count() == 2
    with crash_after(DayTable, "upsert"), pytest.raises(SimulatedCrash):
        store.table.compact()
    columns = [*METER_DAY_KEYS, "origin", "load_curve"]
    assert_same_rows(store.table.read().select(columns), snapshot.select(columns))
    store.table.compact()
    assert_same_rows(
        spark.read.parquet(store.table.path).select(columns), snapshot.select(columns)
    )
    assert count_parquet_rows(store.table.path, list_data_files(store.table.path)) == 61


def test_label_refresh_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    store = MeterDayStore(spark, str(tmp_path))
    table = open_labelled_table(spark, f"{tmp_path}/labelled")
    store.initialise(make_january_readings(spark, range(1, 9)))
    table.overwrite(label(store.read()))
    files_before = list_data_files(table.path)
    deliveries_df = feed(
        spark,
        make_delivery(1, "2024-02-01", reading(1, "2024/1/4", load0=0.5, load1=4.0)),
        make_delivery(2, "2024-02-01", reading(1, "2024/2/9", mload=9.0)),
    )

    def refresh():
        refresh_labels(store, table, deliveries_df, f"{tmp_path}/changes")
        return spark.read.parquet(f"{tmp_path}/changes").collect()

    assert sorted(
        (row.stat_date.day, row.change, row.n_changed_cells) for row in refresh()
    ) == [
        (3, "update", 1),
        (4, "update", 1),
        (8, "insert", None),
    ]
    assert_same_rows(table.read(), label(store.read()))
    files_after = list_data_files(table.path)
    assert (
        files_before < files_after
        and count_parquet_rows(table.path, files_after - files_before) == 3
    )
    assert get_affected_meter_days(deliveries_df).count() == 20
    assert refresh() == []
    assert list_data_files(table.path) == files_after


def test_backfill_resumes_after_crash_and_skips_completed_months(
    spark, tiny_dir, tmp_path
):
    df = read_table(spark, tiny_dir, "meter_day_train")
    table = open_labelled_table(spark, str(tmp_path))
    assert backfill(df, table, max_months=1) == ["2023-12"]
    december_files = list_data_files(tmp_path)
    with crash_after(DayTable, "overwrite_days"), pytest.raises(SimulatedCrash):
        backfill(df, table)
    assert backfill(df, table) == ["2024-01", "2024-02"]
    assert backfill(df, table) == []
    assert december_files < list_data_files(tmp_path)
    assert_same_rows(table.read(), label(deduplicate_meter_days(df)))


def test_backfill_completes_and_overwrites_only_requested_date_range(spark, tmp_path):
    table = open_labelled_table(spark, str(tmp_path))

    def get_stored_days():
        return sorted(row.stat_date.day for row in table.read().collect())

    backfill(
        make_january_readings(spark, range(1, 8)),
        table,
        date(2024, 1, 2),
        date(2024, 1, 3),
    )
    assert get_stored_days() == [2, 3]
    backfill(make_january_readings(spark, range(1, 8)), table)
    assert get_stored_days() == [1, 2, 3, 4, 5, 6]
    backfill(
        make_january_readings(spark, [4, 5]),
        table,
        date(2024, 1, 3),
        date(2024, 1, 5),
        rewrite=True,
    )
    assert get_stored_days() == [1, 2, 4, 6]
