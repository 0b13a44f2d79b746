"""Test area forecasts and historical replay against simple reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from loadcast.functions.curves import explode_by_hour
from loadcast.layout import METER_DAY_KEYS
from loadcast.plans.area_forecasts import open_area_table, forecast_areas
from loadcast.plans.replay import replay_forecasts
from loadcast.plans.training import train
from loadcast.queries.quality_sql import RESOLVE_CONFLICTING_ROWS
from loadcast.queries.shared_sql import FEED, merge_deliveries_sql
from loadcast.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows, sort_by_meter_day, run_sql
from tests.made_up import make_df, reading
from tests.sessions import SimulatedCrash


@pytest.fixture(scope="module")
def bank(spark, awkward_dir, tmp_path_factory):
    source = table_path(awkward_dir, "meter_day_train")
    return train(
        spark, source, str(tmp_path_factory.mktemp("models")), families=["lr"]
    ).bank


def scored(bank, df):
    return bank.score(bank.preparation().transform(df, require_labels=False), ["lr"])


def test_area_forecasts_count_each_reporting_meter_once(
    spark, bank, awkward_dir, tmp_path
):
    forecasts = scored(bank, read_table(spark, awkward_dir, "meter_day_test")).collect()
    forecasts = {(row.mp_id, row.stat_date): row.lr_tload_curve for row in forecasts}
    latest_loads = {}
    groups = defaultdict(lambda: ([], [], []))
    resolved = run_sql(
        awkward_dir, RESOLVE_CONFLICTING_ROWS.replace("day_train", "day_test")
    )
    for row in sort_by_meter_day(resolved).to_pylist():
        meter, day = row["mp_id"], row["stat_date"]
        for hour, load in enumerate(row["load_curve"]):
            if load is not None and load >= 0:
                latest_loads[meter, hour] = load
            model, fallback, uncovered = groups[
                row["area_no"], day + timedelta(1), hour
            ]
            if (meter, day) in forecasts:
                model.append(forecasts[meter, day][hour])
            elif (meter, hour) in latest_loads:
                fallback.append(latest_loads[meter, hour])
            else:
                uncovered.append(meter)

    output = f"{tmp_path}/areas"
    area_df = forecast_areas(
        spark, table_path(awkward_dir, "meter_day_test"), bank.folder, output
    )
    assert {row[:3]: row[3:] for row in area_df.collect()} == {
        key: pytest.approx((len(a), len(b), len(c), sum(a), sum(b), sum(a + b)))
        for key, (a, b, c) in groups.items()
    }
    make_df(spark, [reading(day="2030/1/1")]).write.parquet(f"{tmp_path}/later")
    forecast_areas(spark, f"{tmp_path}/later", bank.folder, output)
    assert open_area_table(spark, output).read().count() == len(groups) + 24


def test_replay_matches_scoring_on_point_in_time_data(
    spark, bank, awkward_dir, tmp_path
):
    feed_path = table_path(awkward_dir, "meter_day_feed")
    replay_df = replay_forecasts(spark, feed_path, bank.folder, str(tmp_path))
    day = date(2024, 2, 20)
    as_of_filter = (
        f"stat_date <= '{day}' AND received_at::DATE <= '{day + timedelta(1)}'"
    )
    views = {
        "live": (as_of_filter, f"stat_date = '{day}'"),
        "hindsight": ("true", "true"),
    }
    for view, (feed_filter, day_filter) in views.items():
        merged = merge_deliveries_sql(f"(FROM {FEED} WHERE {feed_filter})")
        merged = run_sql(
            awkward_dir, f"SELECT *, stat_date::TEXT AS stat_cycle FROM {merged}"
        )
        curves = {
            "load": "load_curve",
            "dload": "dload_curve",
            "forecast": "lr_tload_curve",
        }
        curves = {f"{view}_{name}": column for name, column in curves.items()}
        scored_df = scored(bank, make_df(spark, merged.to_pylist())).filter(day_filter)
        expected = explode_by_hour(scored_df, METER_DAY_KEYS, **curves).toArrow()
        assert len(expected)
        assert_same_rows(
            replay_df.filter(day_filter).select(expected.column_names).dropna(),
            expected,
        )
    assert spark.read.json(f"{tmp_path}/errors").count() == 48
    assert spark.read.json(f"{tmp_path}/coverage").first().n_hindsight_only > 0


def test_meter_forecasts_are_never_broadcast(spark, bank, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "meter_day_test")
    with patch(
        "loadcast.plans.area_forecasts.materialise", side_effect=SimulatedCrash
    ) as mock:
        with pytest.raises(SimulatedCrash):
            forecast_areas(spark, source, bank.folder, str(tmp_path))
    plan = mock.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
