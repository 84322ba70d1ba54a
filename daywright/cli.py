"""CLI to install, build, upgrade and describe calendars, and run the built-in jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from daywright.dimension import publish
from daywright.dimension.build import build_calendar
from daywright.dimension.rules import (
    BUILT_IN_RULE_BOOK,
    US_BANK,
    US_BANK_WITHOUT_JULY_4,
    RuleBook,
    Schedule,
)
from daywright.dimension.schema import CALENDAR_COLUMNS
from daywright.errors import DaywrightError
from daywright.functions.dates import FIRST_DAY, LAST_DAY
from daywright.loads.payments import PaymentLedger
from daywright.plans.catalog import Job, get_all_jobs
from daywright.session import get_session, using_settings
from daywright.sources.calendars import (
    CALENDAR_SETTING,
    VERSION_SETTING,
    get_reporting_calendar,
)
from daywright.sources.inputs import SCHEMAS

_JOB_OPTIONS = ("target", "overwrite", "load", "interval", "through", "year")


def _schedule(spark: SparkSession, args: argparse.Namespace) -> Schedule:
    rule_book = BUILT_IN_RULE_BOOK
    if args.rules:
        rule_book = RuleBook.from_table(
            spark.read.schema(SCHEMAS["holiday_rules"]).parquet(args.rules)
        )
    return (
        args.preset.with_custom_rules(rule_book)
        if args.mask is None
        else Schedule(args.mask, rule_book)
    )


def _get_calendar_settings(args: argparse.Namespace) -> dict[str, str]:
    settings = {CALENDAR_SETTING: args.calendar, VERSION_SETTING: args.calendar_version}
    return {key: value for key, value in settings.items() if value}


def _install(args: argparse.Namespace) -> None:
    spark = get_session()
    installed_df = publish.install_calendar(
        spark, args.path, args.table, _schedule(spark, args)
    )
    print(f"installed version {publish.FIRST_VERSION} with {installed_df.count()} days")


def _build(args: argparse.Namespace) -> None:
    spark = get_session()
    cal = build_calendar(spark, args.start, args.end, _schedule(spark, args))
    mode = "overwrite" if args.overwrite else "errorifexists"
    publish.write_calendar(cal, args.path, args.table, mode, args.version)
    print(f"published version {args.version} for {args.start} to {args.end}")


def _upgrade(args: argparse.Namespace) -> None:
    spark = get_session()
    cal = build_calendar(spark, args.start, args.end, _schedule(spark, args))
    changes_df = publish.upgrade_calendar(
        cal, args.version, args.path, args.table, args.from_version
    )
    change_counts = dict(changes_df.groupBy("change_kind").count().collect())
    inserted = change_counts.get("inserted", 0)
    updated = change_counts.get("updated", 0)
    print(
        f"upgraded to version {args.version}: {inserted} days inserted, {updated} updated"
    )


def _describe(args: argparse.Namespace) -> None:
    metadata_df = publish.describe_calendar(get_session(), args.path, args.table)
    table_level_cols = ["table_version", "table_description"]
    print("version {}: {}".format(*metadata_df.select(table_level_cols).first()))
    metadata_df.drop(*table_level_cols).show(len(CALENDAR_COLUMNS), truncate=False)


def _refresh_ledger(args: argparse.Namespace) -> None:
    spark = get_session()
    with using_settings(spark, _get_calendar_settings(args)):
        changed_df = PaymentLedger(
            spark, args.path, get_reporting_calendar(spark)
        ).refresh_calendar()
    print(f"refreshed {changed_df.count()} payments")


def _get_job(name: str) -> Job:
    if job := get_all_jobs().get(name):
        return job
    raise ValueError(f"there is no job {name!r}; the command 'jobs' lists them")


def _list_jobs(args: argparse.Namespace) -> None:
    if args.job:
        print(inspect.getdoc(_get_job(args.job)))
        return
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = _get_job(args.job)
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"the job {args.job} has no option {', '.join(sorted(unsupported))}"
        )
    spark = get_session()
    with using_settings(spark, _get_calendar_settings(args)):
        result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _add_calendar_target_args(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--path", help="folder of the calendar")
    target_group.add_argument("--table", help="name of the calendar in the catalog")


def _add_calendar_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calendar", help="folder of the published calendar to count days by"
    )
    parser.add_argument(
        "--calendar-version", help="version that this calendar must have"
    )


def _add_schedule_args(parser: argparse.ArgumentParser, preset: Schedule) -> None:
    parser.add_argument("--rules", help="Parquet table of custom holiday rules")
    parser.add_argument(
        "--mask", type=int, help=f"default: {preset.mask} plus all custom rules"
    )
    parser.set_defaults(preset=preset)


def _add_date_range_args(parser: argparse.ArgumentParser) -> None:
    for flag, default in (("--start", FIRST_DAY), ("--end", LAST_DAY)):
        parser.add_argument(
            flag, type=date.fromisoformat, default=default, help=f"default: {default}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daywright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    install = add_command(
        "install", _install, "install version 01.00.00 of the dimension, once"
    )
    _add_calendar_target_args(install)
    _add_schedule_args(install, US_BANK_WITHOUT_JULY_4)

    build = add_command(
        "build", _build, "publish a calendar for any range, mask and rules"
    )
    _add_calendar_target_args(build)
    _add_schedule_args(build, US_BANK)
    _add_date_range_args(build)
    build.add_argument(
        "--version", default=publish.FIRST_VERSION, help="version to stamp"
    )
    build.add_argument(
        "--overwrite", action="store_true", help="replace an existing calendar"
    )

    upgrade = add_command(
        "upgrade", _upgrade, "upsert a new range or mask into a published calendar"
    )
    _add_calendar_target_args(upgrade)
    _add_schedule_args(upgrade, US_BANK)
    _add_date_range_args(upgrade)
    upgrade.add_argument("--version", required=True, help="version to stamp")
    upgrade.add_argument(
        "--from-version", default=publish.FIRST_VERSION, help="version to expect"
    )

    _add_calendar_target_args(
        add_command("describe", _describe, "list the columns of a published calendar")
    )

    refresh = add_command(
        "refresh-ledger", _refresh_ledger, "apply a changed calendar to a ledger"
    )
    refresh.add_argument("--path", required=True, help="folder of the ledger")
    _add_calendar_source_args(refresh)

    jobs = add_command(
        "jobs", _list_jobs, "list the ready-made jobs, or explain one of them"
    )
    jobs.add_argument("job", nargs="?")

    run = add_command("run", _run_job, "run a ready-made job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--target", help="folder in which the job keeps its tables between runs"
    )
    run.add_argument(
        "--overwrite", action="store_const", const=True, help="replace the target"
    )
    run.add_argument(
        "--load", help="name under which the input is applied, and only once"
    )
    run.add_argument(
        "--interval", help="keep a stream running with this pause, like '1 minute'"
    )
    _add_calendar_source_args(run)
    run.add_argument(
        "--through", type=date.fromisoformat, help="report date or planning horizon"
    )
    run.add_argument(
        "--year", type=int, help="year that a model predicts, or is fitted up to"
    )
    run.add_argument("--output", help="new Parquet folder for the result")
    run.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a validation error or missing input, print the error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("daywright").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (DaywrightError, ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
