"""Pipeline for processing one accepted snapshot of a registry."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import LongType

from snapwatch.operators.comparison import Comparison
from snapwatch.operators.ledger import reporting_backlog
from snapwatch.operators.series import SnapshotSeries, date_literal
from snapwatch.plans.audit import (
    compute_events_and_report_items,
    build_audit_metadata,
    write_report,
)
from snapwatch.plans.history import append_events, write_events
from snapwatch.plans.ledger import register_uploads
from snapwatch.plans.release import publish
from snapwatch.schema import CHANGE_HISTORY_SCHEMA, UPLOAD_LEDGER_SCHEMA, schema_of
from snapwatch.session import run_concurrently
from snapwatch.sources.store import EditionLog, StoredTable

_BACKLOG_SCHEMA = schema_of(
    ("n_added", LongType()), "last_report", ("n_unreported", LongType())
)


class RegistryStore:
    """Persistent pipeline state for one registry, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = StoredTable(spark, f"{path}/ledger", UPLOAD_LEDGER_SCHEMA)
        self.history = StoredTable(spark, f"{path}/history", CHANGE_HISTORY_SCHEMA)
        self.findings = StoredTable(spark, f"{path}/findings", CHANGE_HISTORY_SCHEMA)
        self.weekly_reports = StoredTable(
            spark, f"{path}/weekly_reports", UPLOAD_LEDGER_SCHEMA
        )
        self.backlogs = StoredTable(spark, f"{path}/backlogs", _BACKLOG_SCHEMA)
        self.audits = EditionLog(spark, f"{path}/audits")
        self.releases = EditionLog(spark, f"{path}/releases")


def run_cycle(
    store: RegistryStore,
    snapshots: SnapshotSeries,
    records: SnapshotSeries,
    lookups: Mapping[str, DataFrame],
    audit: bool = True,
) -> DataFrame:
    """Register and publish any new uploads, audit the latest snapshot, and return a run summary.

    Uses the latest curated `records`, which may lag behind the snapshots. The release is published
    before the audit, so its history is one run behind. Every write is labelled with its input
    dates, and a rerun skips completed writes. A second run for the same snapshot therefore only
    processes curated records that have caught up since the first.
    """
    label = str(snapshots.latest)
    ingest_label = (
        label
        if records.latest == snapshots.latest
        else f"{label}_records_{records.latest}"
    )
    comparison = Comparison.latest(snapshots).for_report()
    should_audit = audit and label not in store.audits.labels()
    # The audit's scans can run concurrently with the release, but its writes must wait for it.
    audit_results, _ = run_concurrently(
        store.spark,
        lambda: compute_events_and_report_items(comparison) if should_audit else None,
        lambda: _register_and_publish(store, records.current(), lookups, ingest_label),
    )
    if should_audit:
        _record_audit(
            store, comparison, *audit_results, get_snapshot_names(snapshots), label
        )

    return store.backlogs.read_label(ingest_label).select(
        date_literal(snapshots.latest).alias("run_date"),
        "n_added",
        (col("n_added") > 0).alias("published"),
        store.findings.read_label(label).agg(count("*")).scalar().alias("n_events"),
        store.history.read().agg(count("*")).scalar().alias("n_history"),
        "last_report",
        "n_unreported",
    )


def get_snapshot_names(snapshots: SnapshotSeries) -> DataFrame:
    """Return audit metadata with the display names of the two latest snapshots."""
    dates = snapshots.previous, snapshots.latest
    names = (f"snapshot of {day}" if day else "none" for day in dates)
    return build_audit_metadata(snapshots.rows.sparkSession, *names)


def _register_and_publish(
    store: RegistryStore,
    records: DataFrame,
    lookups: Mapping[str, DataFrame],
    label: str,
) -> None:
    """Register new uploads and publish a release if there are any.

    The backlog is written last, so a rerun does not depend on old ledger editions.
    """
    if label in store.backlogs.labels():
        return
    register_uploads(store.ledger, records, label)
    new_uploads = store.ledger.read_label(label)
    if label not in store.releases.labels() and not new_uploads.isEmpty():
        state_tables = {
            "upload_ledger": store.ledger.read(),
            "change_history": store.history.read(),
        }
        publish(
            store.releases,
            {"chem_records": records},
            {**lookups, **state_tables},
            label,
        )
    store.backlogs.append(
        reporting_backlog(store.ledger.read(before=label), new_uploads), label
    )


def _record_audit(
    store: RegistryStore,
    comparison: Comparison,
    events: DataFrame,
    report_items: DataFrame,
    audit_metadata: DataFrame,
    label: str,
) -> None:
    store.findings.append(events, label)
    events = store.findings.read_label(label)
    with store.audits.begin(label) as folder:
        run_concurrently(
            store.spark,
            lambda: write_events(events, [label], folder),
            lambda: write_report(comparison, report_items, audit_metadata, folder),
            lambda: append_events(store.history, events),
        )
