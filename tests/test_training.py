"""Tests for the training and scoring jobs, using small ensembles on the edge-case tables."""

import json
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

from loadcast.functions.curves import pack_blocks
from loadcast.layout import FLAT_COLUMNS, HOURS, METER_DAY_KEYS
from loadcast.models.bank import IncompleteBankError, ModelBank
from loadcast.models.families import FAMILIES, FORECAST_CURVES, TrainingSettings
from loadcast.operators.features import with_features
from loadcast.plans import scoring
from loadcast.plans.comparison import compare_with_arima
from loadcast.plans.training import ResumeError, train
from loadcast.sources.tables import (
    MissingColumnsError,
    compute_input_fingerprint,
    read_table,
    table_path,
)
from tests.comparison import sort_by_meter_day, to_matrix, run_sql
from tests.expected import expected_for, hourly_rmse
from tests.made_up import to_csv_text, reading

SMALL_MODEL_SETTINGS = TrainingSettings(
    forest_trees=3, forest_depth=3, boosted_trees=2, boosted_depth=2
)
BLOCKS = ["tload", "lr_tload", "rf_p_tload", "gbt_p_tload"]


@pytest.fixture(scope="module")
def training_file(awkward_dir):
    return table_path(awkward_dir, "meter_day_train")


@pytest.fixture(scope="module")
def scoring_file(awkward_dir):
    return table_path(awkward_dir, "meter_day_test")


@pytest.fixture(scope="module")
def run(spark, training_file, tmp_path_factory):
    return train(
        spark,
        training_file,
        str(tmp_path_factory.mktemp("models")),
        SMALL_MODEL_SETTINGS,
    )


@pytest.fixture
def bank_copy(spark, run, tmp_path):
    ignore_checksums = shutil.ignore_patterns("*.crc")
    folder = shutil.copytree(
        run.bank.folder, tmp_path / "copy", ignore=ignore_checksums
    )
    return ModelBank.open(spark, str(folder))


def read_report(folder):
    lines = [
        line
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    return {record["family"]: record for record in map(json.loads, lines)}


def modification_times(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_training_saves_every_model_and_reports_duration(run):
    assert run.fitted == {family: list(HOURS) for family in FAMILIES}
    assert run.bank.settings.tree_partitions == 2
    report = read_report(f"{run.bank.folder}/training_report")
    assert all(report[family]["seconds"] > 0 for family in FAMILIES)


@pytest.mark.parametrize(
    "family, model_class",
    [("rf", RandomForestRegressionModel), ("gbt", GBTRegressionModel)],
)
def test_tree_forecasts_match_saved_mllib_models(run, family, model_class):
    scored_df = with_features(run.bank.score(run.prepared, [family]))
    vector_df = scored_df.withColumn("features", array_to_vector("features"))
    for hour in (0, 9, 23):
        predictions_df = model_class.load(run.bank.model_path(family, hour)).transform(
            vector_df
        )
        actual, expected = (
            predictions_df.select(FORECAST_CURVES[family], "prediction")
            .toArrow()
            .columns
        )
        np.testing.assert_allclose(to_matrix(actual)[:, hour], expected, rtol=1e-13)


def test_resume_refits_only_incomplete_models_and_reproduces_forecasts(
    spark, run, bank_copy, training_file
):
    # Simulate an interrupted run: one model metadata file is truncated, another has a stale run ID.
    Path(f"{bank_copy.model_path('rf', 3)}.json").write_text('{"run_id": "')
    Path(f"{bank_copy.model_path('gbt', 5)}.json").write_text('{"run_id": "older"}')
    unchanged_paths = [f"{bank_copy.folder}/prepared", bank_copy.model_path("rf", 4)]
    mtimes_before = list(map(modification_times, unchanged_paths))

    resumed = train(
        spark, training_file, bank_copy.folder, SMALL_MODEL_SETTINGS, resume=True
    )
    assert resumed.fitted == {"lr": [], "rf": [3], "gbt": [5]}
    assert list(map(modification_times, unchanged_paths)) == mtimes_before
    forecasts = [
        sort_by_meter_day(bank.score(run.prepared)) for bank in (run.bank, resumed.bank)
    ]
    assert forecasts[0].equals(forecasts[1])
    resumed_again = train(
        spark, training_file, bank_copy.folder, SMALL_MODEL_SETTINGS, resume=True
    )
    assert not any(resumed_again.fitted.values())


def test_retraining_on_repartitioned_input_produces_identical_trees(run, tmp_path):
    retrained_bank = ModelBank.start(
        run.bank.spark, str(tmp_path), "another layout", run.bank.settings
    )
    retrained_bank.save_preparation(run.bank.preparation(), run.bank.labels())
    retrained_bank.fit(run.prepared.repartition(7), {"rf": HOURS})
    forecasts = [
        sort_by_meter_day(bank.score(run.prepared, ["rf"]))
        for bank in (run.bank, retrained_bank)
    ]
    assert forecasts[0].equals(forecasts[1])


def test_load_rejects_trees_saved_by_different_spark_version(bank_copy):
    [metadata_path] = Path(bank_copy.model_path("rf", 2), "metadata").glob("part-*")
    metadata_path.write_text('{"sparkVersion": "9.0.0"}')
    with pytest.raises(ValueError, match="Spark 9.0.0"):
        bank_copy.load("rf")


def test_comparison_report_includes_arima_and_all_families(
    spark, run, training_file, scoring_file, tmp_path
):
    compare_with_arima(
        spark, training_file, scoring_file, run.bank.folder, str(tmp_path)
    )
    report = read_report(f"{tmp_path}/report")
    assert set(report) == {*FAMILIES, "arima"}
    assert len({metrics["n_rows"] for metrics in report.values()}) == 1
    assert all(
        metrics["seconds"] > 0 and len(metrics["rmse"]) == 24
        for metrics in report.values()
    )
    parameters = spark.read.parquet(f"{tmp_path}/arima_parameters").toPandas()
    assert parameters.mp_id.is_unique and parameters.fitted.any()


def test_resume_rejects_changed_input_or_settings(
    spark, bank_copy, training_file, scoring_file
):
    with pytest.raises(ResumeError, match="another input"):
        train(spark, scoring_file, bank_copy.folder, SMALL_MODEL_SETTINGS, resume=True)
    with pytest.raises(ResumeError, match="other settings"):
        train(
            spark,
            training_file,
            bank_copy.folder,
            replace(SMALL_MODEL_SETTINGS, seed=1),
            resume=True,
        )


def test_new_run_invalidates_previous_models_and_scoring_rejects_incomplete_bank(
    spark, bank_copy, scoring_file, tmp_path
):
    bank = train(
        spark, scoring_file, bank_copy.folder, SMALL_MODEL_SETTINGS, max_models=25
    ).bank
    assert [len(bank.missing_hours(family)) for family in FAMILIES] == [0, 23, 24]
    with pytest.raises(IncompleteBankError, match="rf/hour_01"):
        scoring.forecast(spark, scoring_file, bank.folder, f"{tmp_path}/output")


def test_fingerprint_changes_when_file_is_modified_or_added(spark, tmp_path):
    fingerprints = []
    for name, load in [("a.csv", 0.5), ("a.csv", 0.7), ("b.csv", 0.7)]:
        (tmp_path / name).write_text(to_csv_text([reading(load0=load)]))
        fingerprints += [
            compute_input_fingerprint(spark, str(tmp_path)) for _ in range(2)
        ]
    assert fingerprints[::2] == fingerprints[1::2] and len(set(fingerprints)) == 3


def test_missing_column_fails_training_and_preserves_existing_models(
    spark, bank_copy, tmp_path
):
    columns = [name for name in FLAT_COLUMNS if name != "wload7"]
    (tmp_path / "input.csv").write_text(to_csv_text([reading()], columns))
    with pytest.raises(MissingColumnsError, match="wload7"):
        train(spark, f"{tmp_path}/input.csv", bank_copy.folder)
    assert not ModelBank.open(spark, bank_copy.folder).missing_hours("rf")


def test_forecast_from_csv_exports_forecasts_and_report(
    spark, run, awkward_dir, tmp_path
):
    rows = run_sql(
        awkward_dir, "FROM meter_day_test WHERE chr(10) NOT IN stat_cycle"
    ).to_pylist()
    (tmp_path / "input.csv").write_text(to_csv_text(rows, FLAT_COLUMNS[::-1]))
    spark.range(3).write.csv(f"{tmp_path}/output/forecasts")
    mtimes_before = modification_times(run.bank.folder)
    export_df = scoring.forecast(
        spark, f"{tmp_path}/input.csv", run.bank.folder, f"{tmp_path}/output"
    )

    expected = expected_for(awkward_dir)
    exported = sort_by_meter_day(pack_blocks(export_df, BLOCKS))
    assert (
        exported.select(METER_DAY_KEYS).to_pylist()
        == expected.scoring.select(METER_DAY_KEYS).to_pylist()
    )
    actuals = to_matrix(expected.scoring["tload_curve"])
    np.testing.assert_array_equal(to_matrix(exported["tload_curve"]), actuals)
    report = read_report(f"{tmp_path}/output/report")
    for family, column in FORECAST_CURVES.items():
        rmse = hourly_rmse(to_matrix(exported[column]), actuals)
        np.testing.assert_allclose(report[family]["rmse"], rmse)
        assert report[family]["avg_rmse"] == pytest.approx(rmse.mean())
        assert (
            0 < report[family]["avg_mae"] < rmse.mean()
            and report[family]["seconds"] > 0
        )
    assert modification_times(run.bank.folder) == mtimes_before


def test_next_day_forecasts_upsert_and_preserve_other_rows(
    spark, run, awkward_dir, scoring_file, tmp_path
):
    input_df = read_table(spark, awkward_dir, "meter_day_test")
    output_path = f"{tmp_path}/table"
    forecast_rows = scoring.forecast_latest(
        spark, scoring_file, run.bank.folder, output_path
    ).collect()

    scored = sort_by_meter_day(
        run.bank.score(run.bank.preparation().transform(input_df, False))
    )
    latest_by_meter = {row["mp_id"]: row for row in scored.to_pylist()}
    curve_columns = ["load_curve", *FORECAST_CURVES.values()]
    assert len(forecast_rows) == 24 * len(latest_by_meter)
    for meter, hour, target_date, *values in forecast_rows:
        assert target_date == latest_by_meter[meter]["stat_date"] + timedelta(days=1)
        assert values == pytest.approx(
            [latest_by_meter[meter][name][hour] for name in curve_columns]
        )

    input_df.where("mp_id = 1").write.parquet(f"{tmp_path}/one_meter")
    scoring.forecast_latest(
        spark, f"{tmp_path}/one_meter", run.bank.folder, output_path
    )
    stored_rows = scoring.open_next_day_table(spark, output_path).read().collect()
    assert sorted(row[:3] for row in stored_rows) == sorted(
        row[:3] for row in forecast_rows
    )
