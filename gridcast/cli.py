"""Command-line interface with one subcommand per batch job and one for the predefined queries."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from gridcast.domain import DEFAULT_PERIOD, MEASURES
from gridcast.forecasting.selection import trace_single_series
from gridcast.forecasting.spec import (
    DEFAULT_LAGS,
    DEFAULT_TEST_SHARE,
    ESTIMATORS,
    Estimator,
)
from gridcast.jobs import end_to_end, ingest, intake, maintain, predict, process, train
from gridcast.operators.grid import HourRange
from gridcast.plans import wide
from gridcast.plans.model_input import select_series
from gridcast.plans.points import point_lines
from gridcast.queries import catalogue
from gridcast.session import build_session
from gridcast.sources.csv_tables import (
    UNREADABLE,
    read_countries,
    read_master,
    read_model_input,
    read_zones,
    write_csv,
)
from gridcast.sources.model_store import ModelStore
from gridcast.sources.point_files import read_point_folder
from gridcast.sources.storage import Storage
from gridcast.workspace import materialize

_OUTPUT_NAMES = [field.name for field in fields(end_to_end.Outputs)]
_OUTPUT_OPTIONS = [f"--{name.replace('_', '-')}" for name in _OUTPUT_NAMES]

_OPTIONS = {
    **dict.fromkeys(
        _OUTPUT_OPTIONS, {"metavar": "PATH", "help": "default: inside output"}
    ),
    "--start": {
        "default": DEFAULT_PERIOD[0],
        "help": "first day (default: %(default)s)",
    },
    "--end": {
        "default": DEFAULT_PERIOD[1],
        "help": "day after the last (default: %(default)s)",
    },
    "--zones": {
        "help": "zone register, CSV or Parquet (default: one zone per country)"
    },
    "--countries": {"help": "country ids, CSV or Parquet (default: the standard nine)"},
    "--output": {"help": "folder for the masters (default: beside the point files)"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a zone that is not registered",
    },
    "--estimator": {"choices": ESTIMATORS, "default": "lasso"},
    "--alpha": {
        "type": float,
        "default": 1.0,
        "help": "penalty (default: %(default)s)",
    },
    "--lags": {
        "type": int,
        "default": DEFAULT_LAGS,
        "help": "hours (default: %(default)s)",
    },
    "--test-share": {
        "type": float,
        "default": DEFAULT_TEST_SHARE,
        "help": "default: %(default)s",
    },
    "--first-hour": {"help": "first hour of all grids (default: that of the data)"},
    "--last-hour": {"help": "last hour of all grids (default: that of the data)"},
    "--green-header": {"help": "name of a green energy column, with {id} or {code}"},
    "--load-header": {"help": "name of a load column, with {id} or {code}"},
    "--first-position": {
        "type": int,
        "default": 0,
        "help": "first key (default: %(default)s)",
    },
    "--first-index": {
        "type": int,
        "default": 1,
        "help": "first key (default: %(default)s)",
    },
    "--batch-id": {"help": "a name for these points, by which a rerun finds its step"},
    "--seed-masters": {
        "nargs": 2,
        "metavar": ("GENERATION", "LOAD"),
        "help": "start the history",
    },
    "zone_id": {"type": int},
    "measure": {"choices": MEASURES},
}


def _resolve_headers(args: argparse.Namespace, defaults: wide.Headers) -> wide.Headers:
    green = args.green_header or defaults.green_energy
    load = args.load_header or defaults.load
    return replace(defaults, green_energy=green, load=load)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw XML responses into point files and the hourly master tables."""
    documents = ingest.read_documents(spark, args.documents)
    zones = read_zones(spark, args.zones)
    ingest.ingest_documents(documents, zones, args.start, args.end, args.output)


def _run_masters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate a folder of point CSV files into the hourly master tables."""
    ingest.ingest_point_folder(
        args.folder, read_zones(spark, args.zones), args.output, args.strict
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import two folders of master CSV files into one typed table."""
    intake.import_masters(spark, args.generation, args.load, args.output)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the load and generation master tables into valid and invalid rows."""
    paths = args.load, args.generation
    Storage(spark).require_separate(*paths, args.output)
    masters = (
        intake.read_indexed_master(spark, path).drop(UNREADABLE) for path in paths
    )
    intake.validate_masters(*masters, read_zones(spark, args.zones), args.output)


def _run_process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the model input and the wide train and test files from the master tables."""
    paths = args.generation, args.load, args.model_input, args.train, args.test
    hours = HourRange(args.first_hour, args.last_hour)
    headers = _resolve_headers(args, wide.BY_ID)
    process.process_masters(
        spark, *paths, read_zones(spark, args.zones), hours, headers
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a forecasting model for each zone and measure."""
    estimator = Estimator(args.estimator, args.alpha)
    paths = args.model_input, args.models
    train.train_from_path(spark, *paths, estimator, args.test_share, args.lags)


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train challenger models, and save the better model for each series for serving."""
    panel = read_model_input(spark, args.model_input)
    champions = ModelStore(spark, args.models)
    estimator = Estimator(args.estimator, args.alpha)
    train.retrain_and_promote(
        panel, champions, args.output, args.lags, args.test_share, estimator
    )


def _run_trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a single series, and write its history, fitted values and forecast as CSV."""
    Storage(spark).require_separate(args.model_input, args.output)
    series = select_series(
        read_model_input(spark, args.model_input), args.zone_id, args.measure
    )
    trace = trace_single_series(materialize(series, "series"), "value", args.estimator)
    write_csv(trace.orderBy("ts"), args.output)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the predicted leader for each holdout hour as two JSON files."""
    lookups = read_zones(spark, args.zones), read_countries(spark, args.countries)
    paths = args.models, args.by_position, args.by_time
    predict.predict_from_path(spark, *paths, *lookups, args.first_position)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new point files into the history table, and predict the leader for each new hour."""
    history = maintain.get_history_table(spark, args.history)
    if args.seed_masters:
        generation, load = (read_master(spark, path) for path in args.seed_masters)
        maintain.initialize_history(history, load, generation)
    lines = point_lines(*read_point_folder(spark, args.points))
    lookups = read_zones(spark, args.zones), read_countries(spark, args.countries)
    paths = args.models, args.by_position, args.by_time
    predict.predict_new_hours(history, lines, *paths, *lookups, args.batch_id)


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the test file with country-code headers, and the next hour's leader for each row."""
    zones = read_zones(spark, args.zones)
    countries = read_countries(spark, args.countries)
    masters = read_master(spark, args.load), read_master(spark, args.generation)
    wide_df = process.split_wide_dataset(*masters, zones)
    headers = _resolve_headers(args, wide.BY_CODE)
    paths = args.models, args.test, args.predictions
    predict.deliver_test_file(
        wide_df, *paths, zones, countries, headers, args.first_index
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, process, train and predict, skipping completed stages."""
    overrides = {name: path for name in _OUTPUT_NAMES if (path := getattr(args, name))}
    outputs = replace(end_to_end.Outputs.under(args.output), **overrides)
    end_to_end.documents_to_predictions(
        spark, args.start, args.end, args.documents, outputs, args.zones, args.countries
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = args.query(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


_LOOKUP_OPTIONS = "--zones --countries"
_HEADER_OPTIONS = "--green-header --load-header"
_MODEL_OPTIONS = "--estimator --alpha --lags --test-share"
_COMMANDS = {
    "ingest": (_run_ingest, "documents output --start --end --zones"),
    "masters": (_run_masters, "folder --output --zones --strict"),
    "import": (_run_import, "generation load output"),
    "screen": (_run_screen, "generation load output --zones"),
    "process": (
        _run_process,
        f"generation load model_input train test --zones --first-hour --last-hour {_HEADER_OPTIONS}",
    ),
    "train": (_run_train, f"model_input models {_MODEL_OPTIONS}"),
    "retrain": (_run_retrain, f"model_input models output {_MODEL_OPTIONS}"),
    "trace": (_run_trace, "model_input zone_id measure output --estimator"),
    "predict": (
        _run_predict,
        f"models by_position by_time {_LOOKUP_OPTIONS} --first-position",
    ),
    "update": (
        _run_update,
        f"history points models by_position by_time {_LOOKUP_OPTIONS} --seed-masters --batch-id",
    ),
    "deliver": (
        _run_deliver,
        f"generation load models test predictions {_LOOKUP_OPTIONS} {_HEADER_OPTIONS} --first-index",
    ),
    "run": (
        _run,
        f"documents output --start --end {_LOOKUP_OPTIONS} {' '.join(_OUTPUT_OPTIONS)}",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridcast", description="Forecast green-energy surplus."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments.split():
            command.add_argument(argument, **_OPTIONS.get(argument, {}))

    query_parser = commands.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    queries = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in catalogue().items():
        command = queries.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(job=_run_query, query=query)
        command.add_argument("data_dir")
        command.add_argument(
            "--save", help="new Parquet folder (default: show the first rows)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
