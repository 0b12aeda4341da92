"""Command-line interface: ``meter`` runs the metering service, ``job`` a batch job and ``stream`` a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from bucketmeter.metering.cycles import CycleTracker
from bucketmeter.metering.runs import Locations, Status
from bucketmeter.metering.service import run_cycle
from bucketmeter.periods import parse_allowance, parse_interval, utc
from bucketmeter.plans.catalog import JOBS, STREAMS
from bucketmeter.session import build_session, new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import TARGET_FORMATS
from bucketmeter.sources.listings import LISTING_FORMATS
from bucketmeter.streaming.runtime import StreamOptions, await_all

logger = logging.getLogger(__name__)

_LOG_LEVELS = (logging.WARNING, logging.INFO, logging.DEBUG)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 for success, 1 for a transient failure, 2 for a permanent failure.

    Options are validated before anything is written.
    """
    try:
        options = _build_parser().parse_args(argv)
    except SystemExit as parser_exit:
        return parser_exit.code
    logging.getLogger("bucketmeter").setLevel(
        _LOG_LEVELS[min(options.verbose, len(_LOG_LEVELS) - 1)]
    )
    try:
        options.run(spark or build_session(), options)
    except KeyboardInterrupt:
        logger.info("stopped on request")
    except Exception as error:
        logger.exception("the run failed")
        return Status.of(error)
    return Status.SUCCESS


def _run_metering(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.once:
        raise ValueError(
            "meter needs --once: schedule such runs, or meter continuously with 'stream service'"
        )
    locations = _dataclass_from_options(Locations, options)
    settings = _dataclass_from_options(Settings, options)
    progress_path = options.progress or new_scratch_path(spark, "progress")
    tracker = CycleTracker(
        spark,
        progress_path,
        options.interval,
        options.backfill,
        settings.allowance,
        options.republish,
    )
    run_cycle(spark, tracker, locations, settings, options.clock)


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = job(spark, options.data, **_build_kwargs(job, options))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_stream(
    stream: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    stream_options = _dataclass_from_options(StreamOptions, options)
    await_all(
        stream(
            spark,
            options.data,
            options.target,
            stream_options,
            **_build_kwargs(stream, options),
        )
    )


def _dataclass_from_options[T](
    dataclass_type: type[T], options: argparse.Namespace
) -> T:
    return dataclass_type(
        **{field.name: getattr(options, field.name) for field in fields(dataclass_type)}
    )


def _get_parameter_defaults(function: Callable) -> dict[str, Any]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            _dataclass_from_options(Settings, options)
            if isinstance(default, Settings)
            else getattr(options, name)
        )
        for name, default in _get_parameter_defaults(function).items()
    }


def _parse_interval_arg(text: str) -> timedelta:
    try:
        return parse_interval(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bucketmeter", description="Meter the use of a shared storage bucket."
    )
    parser.add_argument(
        "-v", "--verbose", action="count", default=0, help="log more; may be repeated"
    )
    commands = parser.add_subparsers(required=True)
    _add_meter_options(
        commands.add_parser("meter", help="bill closed intervals and sample storage")
    )
    for command, functions, add_options in (
        ("job", JOBS, _add_job_options),
        ("stream", STREAMS, _add_stream_options),
    ):
        command_parser = commands.add_parser(
            command, help=f"run a ready-made {command}"
        )
        subparsers = command_parser.add_subparsers(metavar="NAME", required=True)
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            add_options(
                subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
                function,
            )
    return parser


def _add_meter_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_metering)
    parser.add_argument(
        "--logs", required=True, help="root of the yyyy/MM/dd log folders"
    )
    parser.add_argument(
        "--access-points", required=True, help="JSON pages of the access-point listing"
    )
    parser.add_argument(
        "--listing", required=True, help="object listing or inventory export"
    )
    parser.add_argument("--listing-format", choices=LISTING_FORMATS, default="json")
    parser.add_argument(
        "--ip-ranges",
        required=True,
        help="network ranges, as Parquet or the provider's JSON",
    )
    parser.add_argument("--events", required=True, help="target for billing events")
    parser.add_argument("--samples", required=True, help="target for storage samples")
    parser.add_argument("--target-format", choices=TARGET_FORMATS, default="parquet")
    parser.add_argument(
        "--log-table", help="make the log folders queryable in SQL under this name"
    )
    parser.add_argument(
        "--first-log-day",
        type=date.fromisoformat,
        default=date.min,
        help="refuse earlier intervals",
    )
    parser.add_argument(
        "--reports", help="folder for reports on rejected access points"
    )
    parser.add_argument(
        "--progress", help="folder that remembers progress across restarts"
    )
    parser.add_argument(
        "--interval",
        type=_parse_interval_arg,
        default="1d",
        help="such as 30s, 30m, 2h or 1d (default)",
    )
    parser.add_argument(
        "--backfill",
        type=int,
        default=3,
        help="intervals to go back at start-up (default 3)",
    )
    parser.add_argument(
        "--republish",
        action="store_true",
        help="send backfilled events again, under the same ids",
    )
    parser.add_argument(
        "--once", action="store_true", help="run one cycle and exit (required)"
    )
    parser.add_argument(
        "--clock", type=utc, help="with --once: the ISO time of the run (default now)"
    )
    _add_settings_options(parser)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(run=partial(_run_job, job))
    parser.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    _add_parameter_options(parser, job)


def _add_stream_options(parser: argparse.ArgumentParser, stream: Callable) -> None:
    parser.set_defaults(run=partial(_run_stream, stream))
    parser.add_argument(
        "--data", required=True, help="folder in which the input arrives"
    )
    parser.add_argument("--target", required=True, help="folder for the output")
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder for offsets and state; reuse it to resume",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived and exit"
    )
    parser.add_argument(
        "--until",
        type=utc,
        help="with --once: the input is complete up to this ISO time",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="the most input that one batch takes; the rest waits",
    )
    parser.add_argument(
        "--every",
        default=StreamOptions.every,
        help="pause between batches (default %(default)s)",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="how many ways state is split; fixed at the first start",
    )
    _add_parameter_options(parser, stream)


def _add_parameter_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each optional parameter of the function, inferring its type from the default."""
    for name, default in _get_parameter_defaults(function).items():
        add_option = partial(
            parser.add_argument,
            "--" + name.replace("_", "-"),
            default=default,
            help="default %(default)s",
        )
        if isinstance(default, Settings):
            _add_settings_options(parser)
        elif isinstance(default, tuple):
            add_option(type=type(default[0]), nargs="+")
        else:
            add_option(type=str if default is None else type(default))


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--bucket", default=DEFAULTS.bucket, help="the shared bucket")
    parser.add_argument(
        "--name-prefix",
        default=DEFAULTS.name_prefix,
        help="start of the access points' names",
    )
    parser.add_argument(
        "--home-region", default=DEFAULTS.home_region, help="the bucket's region"
    )
    parser.add_argument("--strict", action="store_true", help="use exact accounting")
    parser.add_argument(
        "--allowance",
        type=parse_allowance,
        default=DEFAULTS.allowance,
        help="wait for logs (3h)",
    )
