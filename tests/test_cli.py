import pytest

from loadcast.cli import main
from loadcast.models.bank import ModelBank
from loadcast.operators.history import label
from loadcast.plans.labels import open_labelled_table
from loadcast.plans.store import MeterDayStore
from loadcast.queries.days_sql import SHIFT_MONTHS
from loadcast.queries.streams_sql import STREAM_OUTLIER_SCREEN
from loadcast.sources.tables import table_path
from tests.comparison import assert_same_rows, run_sql


def run(command, *args, **options):
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "worst_forecast_meters\n    The 20 meters" in capsys.readouterr().out


def test_query_writes_parquet(spark, tiny_dir, tmp_path):
    run("query", "shift_months", data=tiny_dir, output=tmp_path / "result")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(tiny_dir, SHIFT_MONTHS)
    )


def test_train_saves_settings_and_reusable_preprocessor(spark, tiny_dir, tmp_path):
    training_path, scoring_path = (
        table_path(tiny_dir, f"meter_day_{name}") for name in ("train", "test")
    )
    run(
        "train",
        "--fence-mode=approximate",
        input=training_path,
        models=tmp_path,
        families="lr",
    )
    bank = ModelBank.open(spark, str(tmp_path))
    assert bank.settings.fence_mode == "approximate" and not bank.missing_hours("lr")
    run("prepare", input=scoring_path, output=tmp_path / "scoring", like=tmp_path)
    assert len(spark.read.parquet(f"{tmp_path}/scoring/prepared").columns) == 105


def test_merge_keeps_backfilled_table_in_sync_with_store(spark, tiny_dir, tmp_path):
    training_path, feed_path = (
        table_path(tiny_dir, f"meter_day_{name}") for name in ("train", "feed")
    )
    store_path = f"{tmp_path}/store"
    labelled_path = f"{tmp_path}/labelled"
    run("create-store", input=training_path, store=store_path)
    run("backfill", input=training_path, output=labelled_path)
    run("merge", feed=feed_path, store=store_path, labelled=labelled_path)
    expected = label(MeterDayStore(spark, store_path).read())
    assert_same_rows(open_labelled_table(spark, labelled_path).read(), expected)
    expected = expected.toArrow()
    for _ in range(2):
        run("compact", store=store_path, labelled=labelled_path)
    assert_same_rows(
        spark.read.parquet(labelled_path).select(expected.column_names), expected
    )


def test_stream_screen_uses_fences_saved_by_clean(spark, tiny_dir, tmp_path):
    training_path, feed_path = (
        table_path(tiny_dir, f"meter_day_{name}") for name in ("train", "feed")
    )
    run("clean", input=training_path, output=tmp_path)
    run(
        "stream-screen",
        feed=feed_path,
        fences=tmp_path / "fences.json",
        output=tmp_path / "live",
    )
    expected = run_sql(tiny_dir, f"FROM ({STREAM_OUTLIER_SCREEN}) WHERE verdict = 'ok'")
    passed_df = spark.read.parquet(f"{tmp_path}/live/passed")
    assert_same_rows(passed_df.select(expected.column_names), expected)
