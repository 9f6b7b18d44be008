"""Command-line interface: ``python -m cartlens`` or ``spark-submit cartlens/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.itemsets import MINING_SETTINGS
from cartlens.plans import (
    evaluation,
    ingestion,
    mining,
    modelling,
    preparation,
    profiling,
    recommendations,
    reports,
    shop,
    streams,
)
from cartlens.session import build_session
from cartlens.sources.batch_tables import read_table
from cartlens.sources.formats import CSV, FORMATS, PARQUET, save_rows
from cartlens.sources.tables import register_views
from cartlens.stages.workflow import Settings, Workflow

JOB_MODULES = (
    preparation,
    ingestion,
    profiling,
    mining,
    recommendations,
    modelling,
    evaluation,
    reports,
    shop,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_option_names(job: Callable[..., DataFrame]) -> list[str]:
    argspec = inspect.getfullargspec(job)
    return [*argspec.args[2:], *(MINING_SETTINGS if argspec.varkw == "mining" else ())]


def _get_spark_session() -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    return SparkSession.getActiveSession() or build_session()


def _save_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        save_rows(result_df, arguments.save, arguments.format)
    else:
        result_df.show(truncate=40)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in arguments.jobs.items():
        print(name, *[f"[{option}=]" for option in _get_option_names(job)])
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    options = dict(arguments.options)
    if unknown := options.keys() - _get_option_names(job):
        raise SystemExit(f"{arguments.job} has no option {', '.join(sorted(unknown))}")
    _save_or_show(job(_get_spark_session(), arguments.data_dir, **options), arguments)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    register_views(spark, arguments.data_dir)
    _save_or_show(spark.sql(arguments.statement), arguments)


def _read_table(arguments: argparse.Namespace) -> None:
    _save_or_show(read_table(_get_spark_session(), arguments.path), arguments)


def _run_workflow(arguments: argparse.Namespace) -> None:
    setting_names = {field.name for field in fields(Settings)} & vars(arguments).keys()
    settings = Settings(**{name: getattr(arguments, name) for name in setting_names})
    if unknown := dict(arguments.mining).keys() - MINING_SETTINGS:
        raise SystemExit(f"mining has no setting {', '.join(sorted(unknown))}")
    settings = settings.with_mining(**dict(arguments.mining))
    stages = Workflow(
        _get_spark_session(), arguments.input_path, arguments.output_dir, settings
    ).run()
    print(
        f"stages run: {', '.join(stages) or 'none'}; results in {arguments.output_dir}/results"
    )


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--save", metavar="PATH", help="store the result in a new folder"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default=PARQUET, help="the format of --save"
    )
    return parser


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
):
    """Add the ``list`` and ``run`` subcommands for ``jobs`` and return the subparsers action."""
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[_build_output_parser()], help="run one job"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help="arguments of the job",
    )
    return subparsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartlens", description="Analytics for web-shop event logs."
    )
    subparsers = add_job_commands(parser, get_all_jobs())
    output_parser = _build_output_parser()

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the tables with Spark SQL"
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("data_dir", help="the folder that holds the tables")
    sql_parser.add_argument("statement")

    read_parser = subparsers.add_parser(
        "read", parents=[output_parser], help="read a loader's or stream's table"
    )
    read_parser.set_defaults(command=_read_table)
    read_parser.add_argument("path")

    workflow_parser = subparsers.add_parser(
        "workflow", help="go from a raw log to a results folder"
    )
    workflow_parser.set_defaults(command=_run_workflow)
    workflow_parser.add_argument("input_path", help="a file or folder of raw events")
    workflow_parser.add_argument(
        "output_dir", help="give the same folder again to resume"
    )
    workflow_parser.add_argument(
        "mining",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help=", ".join(MINING_SETTINGS),
    )
    workflow_parser.add_argument("--input-format", choices=FORMATS, default=CSV)
    workflow_parser.add_argument("--prepared-format", choices=FORMATS, default=PARQUET)
    workflow_parser.add_argument(
        "--view-fraction", type=float, default=Settings.view_fraction
    )
    workflow_parser.add_argument(
        "--train-share", type=float, default=Settings.train_share
    )
    workflow_parser.add_argument("--penalty", type=float, default=Settings.penalty)
    workflow_parser.add_argument("--seed", type=int, default=Settings.seed)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
