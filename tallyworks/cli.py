"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import typing
import uuid
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function

from tallyworks.operators.series.grids import (
    KNOWN_FUNCTIONS,
    Function,
    Interval,
    KnownFunction,
)
from tallyworks.plans import (
    corpus_updates,
    grids,
    latency,
    mesh,
    monitors,
    retrieval,
    runs,
    scoring,
    series,
    stages,
    studies,
    topics,
)
from tallyworks.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    scoring,
    stages,
    retrieval,
    topics,
    corpus_updates,
    grids,
    series,
    latency,
    studies,
    runs,
    mesh,
    monitors,
)


def discover_jobs(module: ModuleType) -> list[Job]:
    """Return the module's public functions whose parameters start with ``(spark, data_dir)``, in definition order."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    ]


def _function(spark: SparkSession, name_or_expr: str) -> Function:
    if name_or_expr in KNOWN_FUNCTIONS:
        return KNOWN_FUNCTIONS[name_or_expr].value
    name = f"function_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {name}(x DOUBLE) RETURNS DOUBLE RETURN {name_or_expr}"
    )
    return lambda x: call_function(name, x)


def _parse_known_functions(
    spark: SparkSession, specs: Sequence[Sequence[str]]
) -> dict[str, KnownFunction]:
    return {
        name: KnownFunction(_function(spark, value), _function(spark, derivative))
        for name, value, derivative in specs
    }


def tabulate(
    spark: SparkSession,
    ngrid: int,
    output: str,
    function: str = "sin",
    start: float = Interval.start,
    end: float = Interval.end,
) -> DataFrame:
    """Differentiate one function on a grid of `ngrid` points and write ``<output>/fn-<ngrid>.dat``.

    The function is sin, cos, square, or any SQL expression in x.
    """
    return grids.tabulate(
        spark, ngrid, output, _function(spark, function), Interval(start, end)
    )


def _add_subcommand(subparsers, job: Job) -> None:
    description = inspect.getdoc(job).replace("`", "")
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output":
            subparser.add_argument(
                option, default=f"output/{job.__name__}", help="default: %(default)s"
            )
        elif name == "functions":
            subparser.add_argument(
                "--function",
                dest=name,
                nargs=3,
                action="append",
                default=argparse.SUPPRESS,
                metavar=("NAME", "VALUE", "DERIVATIVE"),
                help=f"a name and two SQL expressions in x; may be repeated; default: {', '.join(default)}",
            )
        elif typing.get_origin(parameter.annotation) is Sequence:
            (item_type,) = typing.get_args(parameter.annotation)
            subparser.add_argument(
                name if default is parameter.empty else option,
                nargs="+",
                type=item_type,
                default=(),
            )
        elif default is parameter.empty:
            subparser.add_argument(name, type=parameter.annotation)
        elif default is None:
            subparser.add_argument(option)
        elif default is False:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    subparser.add_argument(
        "--result",
        help="a new folder for the job's rows as Parquet; else the first are shown",
    )


def get_default_jobs() -> list[Job]:
    """Return the discovered ``data_dir`` jobs plus the few jobs with other signatures."""
    discovered_jobs = (job for module in JOB_MODULES for job in discover_jobs(module))
    return [
        *discovered_jobs,
        tabulate,
        grids.study_functions,
        grids.adapt_functions,
        stages.compare_reports,
    ]


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, defaulting to `get_default_jobs`."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or get_default_jobs():
        _add_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Run the job specified on the command line. Exit with status 2 on missing or invalid input."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session()
    if "functions" in options:
        options["functions"] = _parse_known_functions(spark, options["functions"])
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.error(str(exc))
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
