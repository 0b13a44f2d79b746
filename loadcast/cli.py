"""Command-line interface. Cluster settings come from ``spark-submit`` or the Spark config."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from loadcast.models.families import DEFAULT_SETTINGS, FAMILIES, TrainingSettings
from loadcast.operators.fences import FENCE_MODES
from loadcast.operators.scaling import SCALING_MODES
from loadcast.plans import scoring
from loadcast.plans.area_forecasts import forecast_areas
from loadcast.plans.cleaning import clean
from loadcast.plans.comparison import compare_with_arima
from loadcast.plans.file_labels import label_files
from loadcast.plans.ingestion import ingest
from loadcast.plans.labels import backfill, open_labelled_table, refresh_labels
from loadcast.plans.preparation import (
    load_preparation,
    prepare_scoring,
    prepare_training,
)
from loadcast.plans.promotion import retrain_and_promote
from loadcast.plans.replay import replay_forecasts
from loadcast.plans.scaling import scale_file
from loadcast.plans.store import MeterDayStore
from loadcast.plans.training import train
from loadcast.queries.catalog import all_queries
from loadcast.runtime import RECOMMENDED_SETTINGS
from loadcast.sources.tables import read_meter_days, read_parquet_as
from loadcast.streaming import arrivals, forecasts, readings, uploads
from loadcast.streaming.runner import read_feed

Arguments = argparse.Namespace

_PATH_ARG_HELP = {
    "input": "meter-day rows: headed CSV or Parquet, a file or a folder",
    "models": "the model folder",
    "output": "the output folder",
    "earlier": "the meter-day rows that precede the input, usually the training file",
    "landing": "the landing folder, with a file or subfolder named upload_id=<id> per upload",
    "files": "a folder of headed CSV files",
    "register": "a Parquet table with each upload's upload_id and file_name",
    "store": "the meter-day store's folder",
    "feed": "deliveries: a Parquet file or folder",
    "fences": "a fences.json written by the clean command",
    "forecasts": "the Parquet table of outside forecasts",
    "data": "the folder with the five input tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"loadcast {args.command}")
    builder = builder.config(map=RECOMMENDED_SETTINGS)
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadcast", description="Day-ahead load forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        name: str, help_text: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return command

    _add_model_commands(add)
    _add_data_commands(add)
    _add_stream_commands(add)
    command = add("query", "run a ready-made analysis", _run_query, "data")
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    command.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def _add_model_commands(add: Callable) -> None:
    command = add(
        "train",
        "train and save a model per family and hour",
        _run_train,
        "input",
        "models",
    )
    command.add_argument("--families", nargs="+", choices=FAMILIES, default=FAMILIES)
    command.add_argument(
        "--resume", action="store_true", help="keep the last run's finished work"
    )
    command.add_argument(
        "--max-models", type=int, help="stop after fitting this many models"
    )
    for name, default in asdict(DEFAULT_SETTINGS).items():
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            choices=FENCE_MODES if name == "fence_mode" else None,
            help="default: %(default)s",
        )

    def add_scoring(name: str, help_text: str, job: Callable) -> None:
        def run(spark: SparkSession, args: Arguments) -> None:
            job(spark, args.input, args.models, args.output)

        add(name, help_text, run, "input", "models", "output")

    add_scoring("forecast", "export forecasts for every usable day", scoring.forecast)
    add_scoring(
        "next-day", "forecast after each meter's newest day", scoring.forecast_latest
    )
    add_scoring("evaluate", "report each family's hourly errors", scoring.evaluate)
    add_scoring(
        "backtest", "score a file prepared by its own statistics", scoring.backtest
    )
    add_scoring("areas", "forecast each area's total load", forecast_areas)

    def add_job(name: str, help_text: str, job: Callable, path_args: list[str]) -> None:
        add(
            name,
            help_text,
            lambda spark, args: job(spark, *map(vars(args).get, path_args)),
            *path_args,
        )

    common_args = ["earlier", "input", "models"]
    add_job(
        "retrain",
        "retrain, and serve the better bank",
        retrain_and_promote,
        common_args,
    )
    add_job(
        "arima",
        "compare ARIMA with the bank",
        compare_with_arima,
        [*common_args, "output"],
    )
    add_job(
        "replay",
        "redo each past day's run",
        replay_forecasts,
        ["feed", "models", "output"],
    )


def _add_data_commands(add: Callable) -> None:
    add(
        "ingest",
        "validate and store uploaded CSV files",
        _run_ingest,
        "landing",
        "output",
    )

    command = add(
        "clean", "remove outliers and save the fences", _run_clean, "input", "output"
    )
    command.add_argument("--fence-mode", choices=FENCE_MODES, default="sequential")

    command = add(
        "scale", "scale chosen columns of a file", _run_scale, "input", "output"
    )
    command.add_argument("--columns", nargs="+", required=True)
    command.add_argument("--mode", choices=SCALING_MODES, required=True)

    command = add(
        "label",
        "label CSV files with their extra columns",
        _run_label,
        "files",
        "output",
    )
    command.add_argument(
        "--extra-columns", nargs="*", help="those to keep; default: all"
    )

    command = add(
        "prepare", "write a file's prepared table", _run_prepare, "input", "output"
    )
    command.add_argument("--like", help="reuse the preparation saved in this folder")

    command = add(
        "backfill",
        "build the labelled table by month",
        _run_backfill,
        "input",
        "output",
    )
    command.add_argument("--first-day", type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)
    command.add_argument("--max-months", type=int, help="stop after this many months")
    command.add_argument(
        "--rewrite", action="store_true", help="redo finished months too"
    )

    add(
        "create-store",
        "fill a meter-day store from a file",
        _run_create_store,
        "input",
        "store",
    )

    command = add(
        "merge", "merge deliveries into a meter-day store", _merge, "feed", "store"
    )
    command.add_argument(
        "--labelled", help="a labelled table to bring up to date as well"
    )
    command.add_argument(
        "--changes", help="where to list the labelled rows that changed"
    )

    command = add(
        "compact", "fold a store's corrections into its days", _run_compact, "store"
    )
    command.add_argument("--labelled", help="a labelled table to compact as well")


def _add_stream_commands(add: Callable) -> None:
    def add_stream(
        name: str, help_text: str, start_query: Callable, *sources: str
    ) -> None:
        def run(spark: SparkSession, args: Arguments) -> None:
            paths = [getattr(args, source) for source in sources]
            start_query(spark, *paths, args.output, args.every).awaitTermination()

        command = add(f"stream-{name}", help_text, run, *sources, "output")
        command.add_argument(
            "--every", help="keep polling, e.g. '5 minutes'; default: catch up"
        )

    def wrap_feed_job(job: Callable) -> Callable:
        return lambda spark, feed_path, *job_args: job(
            read_feed(spark, feed_path), *job_args
        )

    add_stream(
        "ingest",
        "ingest files as they land",
        uploads.ingest_landing,
        "landing",
        "register",
    )
    for name, help_text, job, *sources in [
        ("distinct", "pass each distinct row on once", readings.deduplicate_feed),
        ("screen", "route outliers to quarantine", readings.screen_feed, "fences"),
        ("upsert", "keep a meter-day store current", readings.upsert_feed),
        ("labels", "keep labelled rows current", readings.label_feed),
        ("forecast", "forecast as readings arrive", forecasts.forecast_feed, "models"),
        (
            "errors",
            "track outside forecasters' errors",
            forecasts.track_errors,
            "forecasts",
        ),
        ("arrivals", "report how promptly meters deliver", arrivals.report_arrivals),
    ]:
        add_stream(name, help_text, wrap_feed_job(job), "feed", *sources)


def _run_train(spark: SparkSession, args: Arguments) -> None:
    settings = TrainingSettings(
        **{name: getattr(args, name) for name in asdict(DEFAULT_SETTINGS)}
    )
    train(
        spark,
        args.input,
        args.models,
        settings,
        args.families,
        args.resume,
        args.max_models,
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    ingest(spark, args.landing, args.output)


def _run_clean(spark: SparkSession, args: Arguments) -> None:
    clean(read_meter_days(spark, args.input), args.output, args.fence_mode)


def _run_scale(spark: SparkSession, args: Arguments) -> None:
    scale_file(spark, args.input, args.columns, args.mode, args.output)


def _run_label(spark: SparkSession, args: Arguments) -> None:
    label_files(spark, args.files, args.output, args.extra_columns)


def _run_prepare(spark: SparkSession, args: Arguments) -> None:
    df = read_meter_days(spark, args.input)
    if args.like:
        prepare_scoring(df, load_preparation(spark, args.like), args.output)
    else:
        prepare_training(df, args.output)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    df = read_meter_days(spark, args.input)
    table = open_labelled_table(spark, args.output)
    backfill(df, table, args.first_day, args.last_day, args.max_months, args.rewrite)


def _run_create_store(spark: SparkSession, args: Arguments) -> None:
    MeterDayStore(spark, args.store).initialise(read_meter_days(spark, args.input))


def _merge(spark: SparkSession, args: Arguments) -> None:
    store = MeterDayStore(spark, args.store)
    feed_df = read_parquet_as(spark, args.feed, "meter_day_feed")
    store.set_aside_unreadable(feed_df)
    if args.labelled:
        refresh_labels(
            store, open_labelled_table(spark, args.labelled), feed_df, args.changes
        )
    else:
        store.merge(feed_df)


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    MeterDayStore(spark, args.store).table.compact()
    if args.labelled:
        open_labelled_table(spark, args.labelled).compact()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
