"""Command-line interface: `python -m tollgauge JOB --data DIR [--out DIR] [job options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from tollgauge.operators.quality import FailedChecks
from tollgauge.plans import (
    audits,
    billing,
    churn,
    dimensions,
    faults,
    leakage,
    merges,
    period_close,
    pricing,
    quality,
    reports,
    restatement,
    retention,
    trends,
    warehouse,
)
from tollgauge.session import build_session
from tollgauge.sources.warehouse import RESULTS, Warehouse
from tollgauge.streaming import billing as billing_streams
from tollgauge.streaming import churn as churn_streams
from tollgauge.streaming import usage as usage_streams

_log = logging.getLogger(__name__)

_JOB_MODULES = (
    dimensions,
    billing,
    merges,
    warehouse,
    restatement,
    quality,
    leakage,
    audits,
    faults,
    trends,
    pricing,
    reports,
    churn,
    retention,
    period_close,
    usage_streams,
    billing_streams,
    churn_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword parameter, using its type annotation."""
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    param_type = parameter.annotation
    if typing.get_origin(param_type) is Sequence:
        kwargs["nargs"] = "+"
    if typing.get_origin(param_type) in (Sequence, UnionType):
        (param_type,) = set(typing.get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = date.fromisoformat if param_type is date else param_type
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tollgauge", description="Run a revenue assurance job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", help="the warehouse folder that keeps the job's tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. With `--out`, also write its result to `results/<job>.parquet`."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir, num_rows = (
        options.pop(key) for key in ("job", "data", "out", "show")
    )
    job = discover_jobs()[name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tollgauge").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, data_dir, **options)
    except FailedChecks as exc:
        _log.error("%s", exc)
        return 1
    if out_dir:
        result_df = Warehouse(spark, out_dir).write(RESULTS, name, result_df)
    if num_rows:
        result_df.show(num_rows, truncate=False)
    return 0
