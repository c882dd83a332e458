"""Command-line interface for full runs, single queries, streams, merges, and SQL over a loaded warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import get_type_hints

from pyspark.sql import DataFrame

from paysieve.jobs.catalog import open_warehouse
from paysieve.jobs.end_to_end import run_end_to_end
from paysieve.modeling.classifiers import DEFAULT_TRAINING, TrainingSettings
from paysieve.plans import (
    dashboard,
    evaluation,
    exploration,
    features,
    ingestion,
    modeling,
    network,
    streams,
    warehouse,
)
from paysieve.plans.inputs import Inputs
from paysieve.session import build_session
from paysieve.sources.store import TableStore

_PLAN_MODULES = [
    ingestion,
    exploration,
    features,
    modeling,
    evaluation,
    network,
    warehouse,
    dashboard,
    streams,
]

# A query parameter becomes a CLI option if its default has one of these types, or if it is an optional int.
_OPTION_TYPES = {int: int, float: float, datetime: datetime.fromisoformat}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="paysieve",
        description="Fraud analytics for business-to-business payments.",
    )
    parser.add_argument(
        "--rows", type=int, default=25, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--input", required=True, help="folder with the raw tables, as Parquet or CSV"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the tables of all stages"
    )
    run_parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the time at which ages are taken",
    )
    _add_options(run_parser, asdict(DEFAULT_TRAINING))

    add_command("list", _list)

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in get_named_queries().items():
        _add_query_arguments(
            query_subparsers.add_parser(name, description=query.__doc__), query
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=streams.JOBS)
    stream_parser.add_argument(
        "--input",
        required=True,
        help="folder with the companies and the history, as Parquet",
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files for each table",
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the stream's table and checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute' to keep running; otherwise stop when caught up",
    )
    stream_parser.add_argument(
        "--scorer",
        help="folder in which the scorer was saved, if not the output folder",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=100)
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="for a new stream; default: spark.sql.shuffle.partitions",
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the warehouse, such as <output>/warehouse",
    )
    return parser


def _add_query_arguments(
    parser: ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(query=query)
    parser.add_argument(
        "--input", required=True, help="folder with the input tables, as Parquet"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the result and any other tables it writes",
    )
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    _add_options(
        parser,
        {
            name: value
            for name, value in defaults.items()
            if type(value) in _OPTION_TYPES
        },
    )
    for name, type_hint in get_type_hints(query).items():
        if type_hint == int | None:
            parser.add_argument(f"--{name}", type=int)
    if "settings" in defaults:
        _add_options(parser, asdict(defaults["settings"]))


def _add_options(parser: ArgumentParser, defaults: dict[str, object]) -> None:
    for name, value in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[type(value)],
            default=value,
            help=f"default: {value}",
        )


def _build_training_settings(options: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{
            name: getattr(options, name, value)
            for name, value in asdict(DEFAULT_TRAINING).items()
        }
    )


def _run(options: Namespace) -> None:
    """Run, or resume, every stage from raw data to dashboard and warehouse."""
    monthly_df = run_end_to_end(
        build_session(),
        options.input,
        options.output,
        options.as_of,
        _build_training_settings(options),
    )
    monthly_df.show(options.rows, truncate=False)


def _list(options: Namespace) -> None:
    """Describe the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run one named query; `query <name> --help` shows its options."""
    spark, query, option_values = (
        build_session(),
        options.query,
        {**vars(options), "settings": _build_training_settings(options)},
    )
    query_kwargs = {
        name: option_values[name]
        for name in inspect.signature(query).parameters
        if name in option_values
    }
    result = query(spark, options.input, **query_kwargs)
    if options.output_dir:
        result = TableStore(spark, options.output_dir).write(
            f"{query.__name__}_result", result
        )
    result.show(options.rows, truncate=False)


def _stream(options: Namespace) -> None:
    """Keep one table current as files arrive, picking up where the last run or a backfill stopped."""
    spark = build_session()
    inputs = Inputs(spark, options.input)
    store = TableStore(spark, options.output)
    job = streams.JOBS[options.name](
        inputs, store, TableStore(spark, options.scorer) if options.scorer else store
    )
    input_streams = [
        job.feed(name, inputs.table(name).schema).watching(
            f"{options.landing}/{name}", options.files_per_batch
        )
        for name in job.reads
    ]
    job.start(
        *input_streams,
        interval=options.interval,
        state_partitions=options.state_partitions,
    ).awaitTermination()


def _sql(options: Namespace) -> None:
    """Run a statement against a loaded warehouse, its views and its reports."""
    spark = build_session()
    open_warehouse(TableStore(spark, options.warehouse))
    spark.sql(options.statement).show(options.rows, truncate=False)
