"""End-to-end jobs, each run once against a new store."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators.comparison import Comparison
from snapwatch.operators.curation import analysis_set, curation_from_lookup
from snapwatch.operators.deliveries import find_late_arrivals
from snapwatch.operators.report import build_report_items
from snapwatch.operators.series import SnapshotSeries
from snapwatch.operators.skew import replicate_rows
from snapwatch.plans import audit, cycle, daily, history, release
from snapwatch.plans.intake import filter_unlisted
from snapwatch.plans.restatement import RestatedHistory
from snapwatch.queries.inputs import read_snapshots
from snapwatch.schema import LOOKUP_TABLES
from snapwatch.session import new_scratch_path, run_concurrently
from snapwatch.sources.store import EditionLog, StoredTable
from snapwatch.sources.tables import read_table


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, store, register, publish and audit each landed archive, returning its outcome."""
    store = daily.FeedStore(spark, new_scratch_path(spark, "feeds"))
    return daily.daily_cycle(read_table(spark, data_dir, "landed_archives"), store)


def feed_ledger_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with curation, lookups and Saturday reports.

    Returns the reporting backlog at each delivery.
    """
    lookups = {name: read_table(spark, data_dir, name) for name in LOOKUP_TABLES}
    return daily.ledger_cycle(
        read_table(spark, data_dir, "landed_archives"),
        daily.FeedStore(spark, new_scratch_path(spark, "feeds")),
        curate=curation_from_lookup(lookups["cas_lookup"]),
        lookups=lookups,
    )


def audit_delivered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on all delivered columns, known or not, and return per-column changes."""
    store = daily.FeedStore(spark, new_scratch_path(spark, "feeds"), all_columns=True)
    daily.daily_cycle(read_table(spark, data_dir, "landed_archives"), store)
    return store.column_changes.read().drop("attempt")


def restate_late_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving archives to a history and return the retracted and added events."""
    archives = read_table(spark, data_dir, "landed_archives")
    job = RestatedHistory(spark, new_scratch_path(spark, "restated"))
    job.work_in(filter_unlisted(archives, find_late_arrivals(archives)))
    return job.work_in(archives)


def run_cycle(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    audit: bool = True,
) -> DataFrame:
    """Update the ledger, publish and audit the latest snapshot, and return one summary row.

    A new store is initialized from the ledger and history in `data_dir`.
    """
    store = cycle.RegistryStore(
        spark, store_path or new_scratch_path(spark, "registry")
    )
    series, records, *_ = run_concurrently(
        spark,
        lambda: read_snapshots(spark, data_dir),
        lambda: read_snapshots(spark, data_dir, "chem_records"),
        lambda: store.ledger.start_from(read_table(spark, data_dir, "upload_ledger")),
        lambda: store.history.start_from(read_table(spark, data_dir, "change_history")),
    )
    lookups = {name: read_table(spark, data_dir, name) for name in LOOKUP_TABLES}
    return cycle.run_cycle(store, series, records, lookups, audit)


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed's two latest readable archives, writing events, report and history."""
    archives = read_table(spark, data_dir, "landed_archives")
    return audit.audit_feeds(archives, new_scratch_path(spark, "audit"))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the change history by auditing each retained snapshot against the previous one."""
    return history.backfill_history(
        read_snapshots(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest audit's human-readable report and return one row per reported item."""
    series = read_snapshots(spark, data_dir)
    comparison = Comparison.latest(series).for_report()
    items = build_report_items(comparison)
    with EditionLog(spark, new_scratch_path(spark, "report")).begin(
        str(series.latest)
    ) as folder:
        audit.write_report(comparison, items, cycle.get_snapshot_names(series), folder)
    return replicate_rows(items, "n_copies").select(
        "section", "api_number", "upload_key", "field", "old_value", "new_value", "line"
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a provisional release if any upload is new, returning one row per released table."""
    records = read_snapshots(spark, data_dir, "chem_records")
    tables = {
        "chem_records": records.current(),
        "full_df": read_snapshots(spark, data_dir).current(),
    }
    lookup_names = (*LOOKUP_TABLES, "upload_ledger", "change_history")
    lookups = {name: read_table(spark, data_dir, name) for name in lookup_names}
    releases = EditionLog(spark, new_scratch_path(spark, "releases"))
    return release.publish_if_new(releases, tables, lookups, str(records.latest))


def build_analysis_set(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Enrich current rows with curated chemical, company and first-seen data.

    Overwrites the stored analysis set and returns it.
    """
    series = read_snapshots(spark, data_dir)
    records = SnapshotSeries(
        read_table(spark, data_dir, "chem_records"), series.dates
    ).current()
    lookup_names = ("cas_lookup", "company_lookup", "upload_ledger")
    lookups = (read_table(spark, data_dir, name) for name in lookup_names)
    analysis_df = analysis_set(series.current(), records, *lookups)
    table = StoredTable(
        spark, path or new_scratch_path(spark, "analysis_set"), analysis_df.schema
    )
    table.replace(analysis_df)
    return table.read()
