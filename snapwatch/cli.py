"""Run the jobs and queries from a shell, a scheduler or spark-submit."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from snapwatch.operators.curation import curation_from_lookup, curation_from_records
from snapwatch.plans.audit import audit_archives
from snapwatch.plans.csv_state import export_csv_state, import_csv_state
from snapwatch.plans.cycle import RegistryStore
from snapwatch.plans.daily import FeedStore, daily_cycle, ledger_cycle
from snapwatch.plans.history import backfill_history
from snapwatch.plans.intake import Landing
from snapwatch.plans.ledger import close_weekly_report
from snapwatch.plans.restatement import RestatedHistory
from snapwatch.queries.catalog import all_queries
from snapwatch.queries.inputs import read_snapshots
from snapwatch.queries.jobs import run_cycle
from snapwatch.schema import PUBLISHED_NAMES, LOOKUP_TABLES, schema_of
from snapwatch.session import build_session
from snapwatch.sources.archives import load_archive_file
from snapwatch.sources.landing import list_archives
from snapwatch.sources.tables import literal_table, read_table


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a download under its feed and date. One with other bytes replaces that day's file."""
    names = {"feed": lit(args.feed), "arrival_date": lit(args.date)}
    return Landing(spark, args.landing).land(
        load_archive_file(spark, args.archive).withColumns(names)
    )


def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Screen, register, publish and audit the landed archives that are new to the store."""
    lookups = {
        name: read_table(spark, args.lookups, name)
        for name in LOOKUP_TABLES
        if args.lookups
    }
    if args.records:
        curate = curation_from_records(spark.read.parquet(args.records))
    else:
        curate = curation_from_lookup(lookups["cas_lookup"]) if lookups else None
    return (ledger_cycle if args.weekly_reports else daily_cycle)(
        list_archives(spark, args.landing),
        FeedStore(spark, args.store, _aliases(args), args.all_columns),
        force=args.keep_all,
        audit=not args.skip_audit,
        curate=curate,
        lookups=lookups,
    )


def backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each feed's new and unreported uploads after every accepted archive, newest first."""
    return FeedStore(spark, args.store).backlogs().orderBy(desc("arrival_date"), "feed")


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Shrink a feed store to what later runs need, and list the folders that may be deleted."""
    store = FeedStore(spark, args.store)
    if store.unfinished_runs():
        raise SystemExit("run `daily` to its end first")
    return literal_table(
        spark, schema_of("reclaimable"), ((path,) for path in store.compact())
    )


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Work landed archives, however late, into a history, and list the events that change."""
    return RestatedHistory(spark, args.store).work_in(
        list_archives(spark, args.landing)
    )


def adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start a store from a ledger and a history that were kept as CSV."""
    store = RegistryStore(spark, args.store)
    import_csv_state(store, args.ledger, args.history)
    return store.ledger.read()


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a store's ledger and history as CSV below a new folder."""
    store = RegistryStore(spark, args.store)
    ledger = store.ledger.read()
    line_end = "\r\n" if args.crlf else "\n"
    export_csv_state(
        ledger, store.history.read(), args.folder, args.published_names, line_end
    )
    return ledger


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit two zipped deliveries, and write events, report and history."""
    return audit_archives(
        spark,
        args.old,
        args.new,
        args.store,
        args.label,
        removals_only=args.removals_only,
        all_columns=args.all_columns,
        aliases=_aliases(args),
    )


def cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend the ledger, publish and audit for the latest snapshot in a folder of tables."""
    return run_cycle(spark, args.data_dir, args.store, audit=not args.skip_audit)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit every snapshot in a folder of tables that the store has not audited yet."""
    return backfill_history(read_snapshots(spark, args.data_dir), args.store)


def weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the uploads that no weekly report has announced, and mark them in the ledger."""
    store = RegistryStore(spark, args.store)
    return close_weekly_report(store.ledger, store.weekly_reports, args.date)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _aliases(args: Namespace) -> dict[str, str]:
    own = dict(alias.split("=", 1) for alias in args.alias)
    return {**PUBLISHED_NAMES, **own} if args.published_names else own


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the ready-made queries.")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path)
        options.add_argument(
            "--out", help="write the result as Parquet instead of showing some"
        )
        return options

    landing = command(land, "archive", "landing")
    landing.add_argument(
        "--feed", required=True, help="the registry that the archive is from"
    )
    daily_run = command(daily, "landing", "store")
    daily_run.add_argument(
        "--keep-all", action="store_true", help="keep weekday archives too"
    )
    daily_run.add_argument(
        "--records", help="Parquet of curated records by feed and arrival_date"
    )
    daily_run.add_argument(
        "--lookups", help="folder of translation tables to use and release"
    )
    daily_run.add_argument(
        "--weekly-reports",
        action="store_true",
        help="close past weeks and show the backlog",
    )
    command(backlog, "store")
    command(compact, "store")
    command(restate, "landing", "store")
    command(adopt, "ledger", "history", "store")
    exporting = command(export, "store", "folder")
    exporting.add_argument("--crlf", action="store_true", help="end records with CRLF")
    exporting.add_argument(
        "--published-names", action="store_true", help="write APINumber etc."
    )
    auditing = command(audit, "old", "new", "store")
    auditing.add_argument("--label", help="the events' date; default: today")
    auditing.add_argument(
        "--removals-only", action="store_true", help="do not look for edits"
    )
    for running in (daily_run, command(cycle, "data_dir", "store")):
        running.add_argument(
            "--skip-audit", action="store_true", help="only register and publish"
        )
    command(backfill, "data_dir", "store")
    reporting = command(weekly, "store")
    querying = command(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `list`"
    )
    querying.add_argument("data_dir")

    for dated in (landing, reporting):
        dated.add_argument("--date", type=date.fromisoformat, default=date.today())
    for reading in (daily_run, auditing):
        reading.add_argument(
            "--all-columns", action="store_true", help="compare unknown ones too"
        )
        reading.add_argument(
            "--published-names",
            action="store_true",
            help="accept header names such as APINumber",
        )
        reading.add_argument(
            "--alias",
            action="append",
            default=[],
            help="one more name, as Header=column",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:27}{function.__doc__.splitlines()[0]}")
        return
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False if args.run is compact else 40)
