"""Command-line interface that exposes each job as a subcommand and its keyword parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse.learning import jobs as learning_jobs
from tillhouse.marts import jobs as mart_jobs
from tillhouse.plans import file_jobs
from tillhouse.plans import jobs as warehouse_jobs
from tillhouse.quality import jobs as quality_jobs
from tillhouse.session import build_session, get_card_secret
from tillhouse.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    file_jobs,
    warehouse_jobs,
    quality_jobs,
    mart_jobs,
    streaming_jobs,
    learning_jobs,
)

# argparse settings by parameter type annotation. Options of other types are passed as strings.
_OPTION_KWARGS = {
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str] | None: {"nargs": "+"},
}

_OPTION_HELP = {
    "out": "keep the job's tables below this folder; without it the job is a trial run",
    "run_id": "names the run, so that starting it again adds nothing twice",
    "files": "read only these files, named by their path below the landing folder",
    "target": "publish the models as views (dev) or as appended tables (prod)",
    "custom_schema": "the catalog schema for the models, instead of 'analytics'",
    "on_error": "what a faulty line costs: its file, the whole load, or only itself",
    "cutover": "the first day of the second load, or of the held-out sales",
    "batch_date": "the day under which the journal records the run, instead of today",
    "loads": "divide the new files into this many loads",
    "first_day": "the first batch to withdraw",
    "last_day": "the last batch to withdraw",
    "as_of": "expect batches up to this day, so that a feed that has stopped shows",
    "warehouse_dir": "check the tables that daily runs have stored in this folder",
    "interval": "keep running, and look for new files this often, such as '1 minute'",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each job takes a SparkSession and an input directory, and returns a DataFrame."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("folder")
    result_dir = options.pop("result")
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    if result_dir and "secret" in options:
        options["secret"] = get_card_secret(spark, options["secret"])
    result_df = job(spark, input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job of the retail warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=input_param.name.upper())
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        for param in params:
            _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    annotation = param.annotation
    kwargs = (
        {"choices": get_args(annotation)}
        if get_origin(annotation) is Literal
        else _OPTION_KWARGS.get(annotation, {})
    )
    help_text = _OPTION_HELP.get(param.name, "") + (
        "" if param.default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        default=param.default,
        help=help_text,
        **kwargs,
    )
