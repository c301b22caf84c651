"""Command-line interface to list and run jobs, land files, query views and read the run log."""

import argparse
import inspect
import logging
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from voltmart.jobs import JOB_GROUPS, JOBS
from voltmart.plans.warehouse.silver import SilverRules
from voltmart.plans.warehouse.views import register_warehouse
from voltmart.session import build_session
from voltmart.sources.landing import land_csv_files, land_pages
from voltmart.sources.run_log import read_run_log

LANDING_FUNCTIONS = {"pages": land_pages, "csv": land_csv_files}
RULE_NAMES = [rule.name for rule in fields(SilverRules)]


def main(argv: list[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltmart").setLevel(logging.INFO)
    options.action(build_session(options.local_cores, dict(options.conf)), options)


def _list_jobs() -> None:
    for group, jobs in JOB_GROUPS.items():
        print(f"{group}:")
        for name, job in jobs.items():
            print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: value
        for name in ("out_dir", "resume", "rules")
        if (value := getattr(options, name))
    }
    for name in job_kwargs:
        if name not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} does not take --{name.replace('_', '-')}")
    _output_result(job(spark, options.data_dir, **job_kwargs), options)


def _land_files(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"{LANDING_FUNCTIONS[options.kind](spark, options.folder, options.data_dir)} new files"
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_warehouse(spark, options.out_dir)
    _output_result(spark.sql(options.query), options)


def _show_log(spark: SparkSession, options: argparse.Namespace) -> None:
    log_df = read_run_log(spark, options.out_dir).orderBy("logged_at", ascending=False)
    _output_result(log_df.drop("attempt", "source"), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _parse_silver_rules(text: str) -> SilverRules:
    if unknown_rules := set(text.split(",")).difference(RULE_NAMES):
        raise argparse.ArgumentTypeError(
            f"{', '.join(sorted(unknown_rules))}: not among {', '.join(RULE_NAMES)}"
        )
    return SilverRules(**dict.fromkeys(text.split(","), True))


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N cores of this machine"
    )
    session_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )

    parser = argparse.ArgumentParser(
        prog="voltmart", description="A Spark warehouse for electric-vehicle listings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument("--out-dir", help="where the job keeps its tables")
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run has finished",
    )
    run_parser.add_argument(
        "--rules",
        type=_parse_silver_rules,
        help=f"how a refresh loads silver: any of {','.join(RULE_NAMES)}",
    )
    run_parser.set_defaults(action=_run_job)

    land_parser = subparsers.add_parser(
        "land",
        parents=[session_parser],
        help="add saved pages or CSV files to the input tables",
    )
    land_parser.add_argument("kind", choices=LANDING_FUNCTIONS)
    land_parser.add_argument("folder")
    land_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    land_parser.set_defaults(action=_land_files)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a warehouse's gold tables and views"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--out-dir", required=True, help="the warehouse's folder")
    sql_parser.set_defaults(action=_run_sql)

    log_parser = subparsers.add_parser(
        "log", parents=[output_parser], help="show a warehouse's run log, latest first"
    )
    log_parser.add_argument("--out-dir", required=True, help="the warehouse's folder")
    log_parser.set_defaults(action=_show_log)
    return parser
