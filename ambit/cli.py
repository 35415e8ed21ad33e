"""Command-line interface: `python -m ambit <command>`, or `spark-submit ambit/__main__.py <command>` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ambit.catalog import JOBS
from ambit.operators.buffers import RADII
from ambit.plans.csv_jobs import run_context_job
from ambit.session import build_session
from ambit.sources.database import FEATURE_TABLES, Database
from ambit.sources.result_csv import merge_run_folders
from ambit.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ambit").setLevel(logging.INFO)
    arguments.action(
        SparkSession.getActiveSession() or build_session(arguments.local_cores),
        arguments,
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(arguments.option)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.out_dir
    _save_or_show(job(spark, arguments.data_dir, **options), arguments)


def _run_context(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = (
        Store(spark, arguments.store)
        if arguments.store
        else Database.from_environment()
    )
    folder = run_context_job(
        spark,
        arguments.locations,
        arguments.table,
        arguments.results,
        source,
        arguments.radii,
    )
    print(f"{folder.path}: written in {folder.write_seconds:.2f} seconds")


def _run_merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(merge_run_folders(spark, arguments.results).path)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Store(spark, arguments.store).create_views()
    _save_or_show(spark.sql(arguments.statement), arguments)


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show()


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ambit", description="Geographic context for point locations, on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local threads instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--out-dir", help="where the job stores its tables")
    run_parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="a job parameter, like radii=[50,200]",
    )
    run_parser.set_defaults(action=_run_job)

    context_parser = subparsers.add_parser(
        "context", help="measure one feature table around the locations of a CSV file"
    )
    context_parser.add_argument(
        "locations", help="a CSV file with the header sensor_id,lon,lat"
    )
    context_parser.add_argument("table", choices=FEATURE_TABLES)
    context_parser.add_argument("results", help="where the run folder is made")
    context_parser.add_argument(
        "--store",
        help="the folder with the feature table; by default it is read from the database",
    )
    context_parser.add_argument("--radii", type=int, nargs="+", default=RADII)
    context_parser.set_defaults(action=_run_context)

    merge_parser = subparsers.add_parser(
        "merge", help="merge the run folders of the three kinds into one CSV file"
    )
    merge_parser.add_argument("results")
    merge_parser.set_defaults(action=_run_merge)

    sql_parser = subparsers.add_parser(
        "sql", help="query the tables that jobs have stored"
    )
    sql_parser.add_argument("store")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing 20 rows",
        )
    return parser
