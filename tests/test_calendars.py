from datetime import date
from unittest.mock import patch

from loadcast.operators.calendars import build_meter_calendars, filter_by_calendars
from loadcast.operators.history import label
from loadcast.plans import labels
from loadcast.plans.store import MeterDayStore
from loadcast.runtime import create_local_df
from tests.made_up import make_delivery, make_df, reading
from tests.sessions import configured


def test_filters_rows_by_per_meter_calendar(spark):
    keys = [
        (meter_id, date(2024, 1, day)) for meter_id in (1, 2) for day in range(1, 9)
    ]
    df = create_local_df(spark, keys, "mp_id long, stat_date date")
    calendars_df = build_meter_calendars(
        df.filter("mp_id = 1 AND day(stat_date) IN (3, 8)")
    )
    matched_rows = filter_by_calendars(df, calendars_df, [0, 2]).collect()
    assert calendars_df.count() == 1
    assert sorted((meter_id, day.day) for meter_id, day in matched_rows) == [
        (1, 1),
        (1, 3),
        (1, 6),
        (1, 8),
    ]


def test_label_refresh_shuffles_once_by_meter_with_broadcast_disabled(spark, tmp_path):
    store = MeterDayStore(spark, str(tmp_path))
    table = labels.open_labelled_table(spark, f"{tmp_path}/labelled")
    store.initialise(
        make_df(spark, [reading(1, f"2024/1/{d}", load=d, dload=0) for d in (1, 2)])
    )
    row = reading(1, "2024/1/3", load=3)
    late_df = make_df(spark, [make_delivery(1, "2024-01-09", row)], "meter_day_feed")
    with (
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(labels, "label", wraps=label) as label_spy,
    ):
        labels.refresh_labels(store, table, late_df)
        plan = (
            label(*label_spy.call_args.args)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning(mp_id") == 1
    assert sorted(row.tload_curve[0] for row in table.read().collect()) == [2, 3]
