"""Command-line interface: ``python -m greengold <job> --source <tables> --target <store> [options]``.

Each job's options are generated from its function's keyword-only parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from greengold.functions.times import to_naive_utc
from greengold.plans.feeds import changefiles, replay, snapshots, verification
from greengold.plans.health import outcomes, queues, run, scrapes
from greengold.plans.models import citations, forecast, predictions, publisher_discovery
from greengold.plans.registries import archive, directory, issns
from greengold.plans.reports import guards, journals, publishers, repositories, status
from greengold.plans.reports import run as reports_run
from greengold.plans.usage import backfill, clients, demand, logs
from greengold.plans.warehouse import audits, dumps, history, loads, recovery
from greengold.session import build_session
from greengold.streaming import changes, health, requests

# Modules that define jobs, one line per domain, in the order they appear in the help text.
_JOB_MODULE_GROUPS = (
    (loads, recovery, dumps, history, audits),
    (snapshots, changefiles, verification, replay),
    (reports_run, journals, status, publishers, repositories, guards),
    (directory, archive, issns),
    (logs, backfill, demand, clients),
    (run, scrapes, outcomes, queues),
    (citations, predictions, forecast, publisher_discovery),
    (changes, requests, health),
)

_PARSERS = {
    datetime: lambda text: to_naive_utc(datetime.fromisoformat(text)),
    date: date.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a function whose first parameters are ``spark, source, target``."""
    return {
        name: function
        for modules in _JOB_MODULE_GROUPS
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "source", "target"]
    }


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Unlike in the Python API, ``as_of`` defaults to ``now`` and ``min_rows`` to the production threshold.
    """
    parser = argparse.ArgumentParser(
        prog="greengold", description="Run one open-access data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of the input tables, or catalog:<namespace>",
        )
        subparser.add_argument(
            "--target", help="folder of the stored tables; without it nothing is kept"
        )
        subparser.add_argument(
            "--result",
            help="a new folder to which the job's result is written as Parquet",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        defaults = {"as_of": now, "min_rows": guards.PRODUCTION_MIN_ROWS.get(name)}
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param, defaults.get(param.name, param.default))
    return parser


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, default: object
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is param.empty:
        parser.add_argument(
            flag, type=_PARSERS.get(param_type, param_type), required=True
        )
    else:
        parser.add_argument(
            flag,
            type=_PARSERS.get(param_type, param_type),
            default=default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    options = vars(
        build_parser(datetime.now(UTC).replace(microsecond=0, tzinfo=None)).parse_args(
            argv
        )
    )
    job_name = options.pop("job")
    result_dir = options.pop("result")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("greengold").setLevel(logging.INFO)
    logging.getLogger(__name__).info("Running %s with %s", job_name, options)
    result_df = discover_jobs()[job_name](
        build_session(f"greengold {job_name}"), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = result_df.sparkSession.read.parquet(result_dir)
    if rows_to_show:
        result_df.show(rows_to_show)
