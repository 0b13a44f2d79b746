"""Test physical plan properties that affect performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loadcast.operators.fences import Fence, Fences
from loadcast.operators.meter_days import group_meter_days
from loadcast.plans import preparation
from loadcast.queries import accuracy, cleaning, days, history, quality
from loadcast.sources.tables import read_table, table_path
from tests.made_up import make_df, reading
from tests.sessions import configured

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query, n_scans, n_shuffles",
    [
        (days.reading_day_keys, 1, 0),
        (history.redate_lag_blocks, 1, 0),
        (cleaning.single_pass_outlier_filter, 1, 0),
        (cleaning.per_meter_fences, 1, 1),
        (quality.drop_duplicate_rows, 1, 1),
        (history.repair_load_curves, 1, 2),
        (history.reconstruct_load_history, 1, 2),
        (history.lag_copy_disagreement, 1, 2),
        (history.missing_day_gaps, 1, 2),
        (history.lookahead_audit, 1, 2),
        (accuracy.forecast_errors_by_hour, 2, 4),
    ],
)
def test_scan_and_shuffle_counts(spark, tiny_dir, query, n_scans, n_shuffles):
    with configured(spark, NO_BROADCASTS):
        plan = get_executed_plan(query(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (n_scans, n_shuffles)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_all_repairs_share_one_window(spark, tiny_dir):
    assert (
        get_executed_plan(history.repair_load_curves(spark, tiny_dir)).count("Window ")
        == 1
    )


def test_calendar_queries_prune_unused_columns(spark, tiny_dir):
    plan = get_executed_plan(days.shift_months(spark, tiny_dir))
    assert "ReadSchema: struct<mp_id:bigint,stat_cycle:string>" in plan


def test_duplicates_are_partially_aggregated_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        group_meter_days(read_table(spark, tiny_dir, "meter_day_train"))
    )
    assert "partial_min" in plan.split("Exchange ")[1]


def test_attach_forecasts_uses_skew_join_for_hot_key(spark, tiny_dir, tmp_path):
    hot_df = make_df(spark, [reading()]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(4000)))
    )
    df = read_table(spark, tiny_dir, "meter_day_test").unionByName(hot_df.drop("copy"))
    df = df.withColumn("load0", F.rand(1))
    df.repartition(8).write.parquet(table_path(tmp_path, "meter_day_test"))
    forecasts_df = read_table(spark, tiny_dir, "outside_forecasts")
    forecasts_df.write.parquet(table_path(tmp_path, "outside_forecasts"))
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_BROADCASTS | skew_conf):
        joined_df = accuracy.attach_forecasts(spark, str(tmp_path))
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_quarantine_reapplies_outlier_filter_only_to_conflicting_rows(spark, tmp_path):
    loads = [(1, 0.1), (1, 0.2), (1, 9.0), (2, 0.1), (2, 9.0)]
    df = make_df(spark, [reading(meter, load=load) for meter, load in loads])
    fences = Fences([Fence("load0", lower=0.0, upper=1.0)])
    with patch.object(
        preparation, "write_table", wraps=preparation.write_table
    ) as write_spy:
        with preparation.settling(df, str(tmp_path), fences) as deduplicated_df:
            assert [row.mp_id for row in deduplicated_df.collect()] == [2]
    quarantined_df = spark.read.parquet(f"{tmp_path}/rows").select(
        "reason", "mp_id", "load0"
    )
    assert sorted(quarantined_df.collect()) == [
        ("conflict", 1, 0.1),
        ("conflict", 1, 0.2),
    ]
    after_join, before_join = get_executed_plan(write_spy.call_args.args[0]).split(
        "Join "
    )
    assert "is_kept" in after_join and "is_kept" not in before_join


def test_cached_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(preparation, "_PARTITION_ROWS", 50)
    df = make_df(spark, [reading(meter) for meter in range(1600)])
    with preparation.settling(df, str(tmp_path)) as deduplicated_df:
        sizes = dict(
            deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(sizes) == 1600 and max(sizes) < 100
