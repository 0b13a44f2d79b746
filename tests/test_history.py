from collections import Counter
from datetime import date

import pytest

from loadcast.operators.history import label, rebuild_lags, reconstruct_history
from loadcast.operators.history_audits import audit_lookahead, find_gaps
from loadcast.operators.meter_days import keep_most_complete, deduplicate_meter_days
from loadcast.plans.preparation import settling
from loadcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.made_up import NAN, make_df, reading


@pytest.fixture(scope="module")
def february(spark):
    rows = [
        reading(1, "2023/2/1"),
        reading(1, "2023/2/2", load=2.0, dload=1.3),
        reading(1, "2023/2/7", load=7.0, dload=6.0, wload=0.9),
        reading(1, "2023/2/8", load=8.0, dload=7.5, wload=1.2),
        reading(1, "2023/3/4", load=9.0, dload=8.5, mload=1.1, mload5=None),
        reading(2, "2023/2/3", load=3.0, dload=2.5),
    ]
    return deduplicate_meter_days(make_df(spark, rows))


def test_each_hour_uses_highest_priority_source(february):
    feb_1, feb_7 = label(february).orderBy("stat_date").collect()
    assert (feb_1.stat_date, feb_7.stat_date) == (date(2023, 2, 1), date(2023, 2, 7))
    assert feb_1.load_curve == [1.1] * 5 + [1.2] + [1.1] * 18
    assert (feb_1.dload_curve, feb_1.tload_curve) == ([0.9] * 24, [2.0] * 24)
    assert (feb_7.dload_curve[0], feb_7.load_curve[0], feb_7.tload_curve[0]) == (
        6,
        7,
        8,
    )


def test_keeps_unlabelled_rows_for_forecasting_without_cross_meter_leakage(february):
    rows = {
        (row.mp_id, row.stat_date.day): row for row in label(february, False).collect()
    }
    assert len(rows) == 6
    assert rows[1, 2].tload_curve == [None] * 24


def test_history_covers_days_that_were_never_delivered(february):
    history_df = reconstruct_history(february).filter("mp_id = 1")
    rows_by_date = {row.reading_date: row for row in history_df.collect()}
    assert rows_by_date[date(2023, 1, 31)].load_curve == [0.9] * 24
    assert rows_by_date[date(2023, 2, 1)][-4:] == (0, 23, 1, 0)
    assert date(2023, 1, 25) not in rows_by_date


def test_missing_lags_are_not_forward_filled(february):
    rows = {
        row.stat_date.day: row
        for row in rebuild_lags(february).filter("mp_id = 1").collect()
    }
    assert (rows[8].dload_curve, rows[7].dload_curve) == ([7.0] * 24, [None] * 24)


def test_finds_gaps_and_counts_restorable_days(february):
    assert sorted(find_gaps(february).collect()) == [
        (1, date(2023, 2, 3), date(2023, 2, 6), 4, 1),
        (1, date(2023, 2, 9), date(2023, 3, 3), 23, 1),
    ]


def test_lookahead_audit_reports_latest_source_date(february):
    assert sorted(audit_lookahead(february).collect()) == [
        (1, date(2023, 2, 1), date(2023, 3, 4), date(2023, 2, 2), 48),
        (1, date(2023, 2, 7), date(2023, 2, 7), date(2023, 2, 8), 0),
    ]


def test_row_with_missing_weather_is_dropped_but_still_supplies_labels(spark):
    rows = [reading(1, f"2024/1/{day}", load=day, dload=0.5) for day in (1, 2, 3)]
    rows[1]["humidity"] = NAN
    (row,) = label(deduplicate_meter_days(make_df(spark, rows))).collect()
    assert (row.stat_date.day, row.tload_curve) == (1, [2.0] * 24)


def test_deduplication_quarantines_conflicts_and_invalid_dates(spark, tmp_path):
    rows = [
        reading(1, "2024/1/5", load0=0.0, load1=NAN),
        reading(1, "2024-01-05", load0=-0.0),
        *[reading(2, load0=1.0)] * 2,
        reading(2, load1=1.0),
        reading(1, "2024/2/30"),
    ]
    with settling(make_df(spark, rows), str(tmp_path)) as deduplicated_df:
        assert [row.mp_id for row in deduplicated_df.collect()] == [1]
    quarantined = (
        spark.read.parquet(f"{tmp_path}/rows").select("mp_id", "reason").collect()
    )
    assert Counter(quarantined) == {(2, "conflict"): 3, (1, "unreadable_day"): 1}


def test_conflict_resolution_prefers_most_complete_row_then_lowest_values(spark):
    rows = [
        reading(load0=0.1),
        reading(load1=0.1, load2=0.1),
        reading(load0=0.9, load2=0.9),
        *[reading(load0=0.8, load3=5.0)] * 2,
    ]
    (best,) = keep_most_complete(make_df(spark, rows)).collect()
    assert (best.n_rows, best.n_versions, best.load_curve[:4]) == (
        5,
        4,
        [0.8, None, None, 5.0],
    )


def test_labels_do_not_depend_on_row_order_or_partitioning(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "meter_day_train")
    reordered_df = df.repartition(5).sortWithinPartitions("load7")
    assert_same_rows(
        label(deduplicate_meter_days(reordered_df)), label(deduplicate_meter_days(df))
    )
