import pytest
from pyspark.errors import SparkRuntimeException

from loadcast.layout import FLAT_COLUMNS
from loadcast.operators.meter_days import pack_rows
from loadcast.plans.file_labels import label_files
from loadcast.plans.scaling import scale_file
from loadcast.runtime import create_local_df
from loadcast.sources.exports import export_csv
from loadcast.sources.tables import read_meter_csv, read_meter_days, read_table
from tests.comparison import assert_same_rows
from tests.made_up import to_csv_text, reading
from tests.sessions import configured


def test_csv_with_header_round_trips_by_column_name(spark, tiny_dir, tmp_path):
    df = read_table(spark, tiny_dir, "meter_day_train")
    alias_exprs = [f"{name} AS {name.upper()}" for name in reversed(FLAT_COLUMNS)]
    export_csv(
        df.selectExpr("'x' AS remark", *alias_exprs).repartition(3),
        f"{tmp_path}/export",
    )
    assert_same_rows(
        pack_rows(read_meter_days(spark, f"{tmp_path}/export")), pack_rows(df)
    )


def test_export_preserves_numeric_and_string_values(spark, tmp_path):
    values = [
        (0.1 + 0.2, ' a,"b" '),
        (5e-324, "负荷"),
        (1.7976931348623157e308, None),
        (None, "c"),
    ]
    exported_df = export_csv(
        create_local_df(spark, values, "x double, text string"), f"{tmp_path}/export"
    )
    assert set(exported_df.collect()) == set(values)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_reader_truncates_fractions_and_raises_on_invalid_values(
    spark, tmp_path, ansi
):
    (tmp_path / "good.csv").write_text(
        to_csv_text([reading("9007199254740993.9", holiday="2.0")])
    )
    (tmp_path / "bad.csv").write_text(to_csv_text([reading(load3="ERR")]))
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        row = read_meter_csv(spark, f"{tmp_path}/good.csv").first()
        assert (row.mp_id, row.holiday, row.load0) == (9007199254740993, 2, None)
        with pytest.raises(
            SparkRuntimeException, match="bad value in column load3: ERR"
        ):
            read_meter_csv(spark, f"{tmp_path}/bad.csv").collect()


def test_strict_reader_resolves_columns_per_file_and_keeps_requested_extras(
    spark, tmp_path
):
    columns = ["remark", *FLAT_COLUMNS]
    for meter_id, column_order in enumerate([columns, columns[::-1]]):
        text = to_csv_text(
            [reading(meter_id, load0=0.5, remark=f"r{meter_id}")], column_order
        )
        (tmp_path / f"export [{meter_id}] 100%.csv").write_text(text)
    df = read_meter_csv(spark, str(tmp_path), ["remark"]).select(
        "mp_id", "load0", "remark"
    )
    assert sorted(df.collect()) == [(0, 0.5, "r0"), (1, 0.5, "r1")]


def test_strict_reader_raises_on_values_rejected_by_ingestion(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(to_csv_text([reading(load3="0.5d")]))
    with pytest.raises(SparkRuntimeException, match="bad value in column load3: 0.5d"):
        read_meter_csv(spark, f"{tmp_path}/bad.csv").collect()


def test_label_files_uses_only_requested_extra_columns(spark, tmp_path):
    rows = [
        reading(1, f"2024/1/{d}", load=d, dload=0, note=None, desk="A") for d in (1, 2)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/any name.csv").write_text(
        to_csv_text(rows, [*FLAT_COLUMNS, "note", "desk"])
    )
    [row] = label_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", ["DESK"]).collect()
    assert (row.extra_names, row.extra_values, row.tload_curve) == (
        ["desk"],
        ["A"],
        [2.0] * 24,
    )


def test_scale_file_preserves_columns_and_rejects_non_numeric_columns(spark, tmp_path):
    columns = ["remark", *FLAT_COLUMNS[::-1]]
    input_path = tmp_path / "in.csv"
    input_path.write_text(
        to_csv_text([reading(load0=load, remark="x") for load in (1, 2, 5)], columns)
    )
    scaled_df = scale_file(
        spark, str(input_path), ["load0"], "max-min", f"{tmp_path}/out"
    )
    assert scaled_df.columns == columns
    assert sorted(row.load0 for row in scaled_df.collect()) == [0, 0.25, 1]
    with pytest.raises(ValueError, match="not numeric: remark, absent"):
        scale_file(
            spark,
            f"{tmp_path}/out",
            ["remark", "absent"],
            "z-score",
            f"{tmp_path}/again",
        )
