"""End-to-end audits: compare snapshots, then write the events, report and history."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, concat, lit

from snapwatch.functions.text import string_array
from snapwatch.operators.cells import reportable_fields
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.deliveries import latest_pairs
from snapwatch.operators.events import change_events, removal_events
from snapwatch.operators.report import (
    LINE_ORDER,
    build_report_items,
    build_report_lines,
)
from snapwatch.plans.history import append_events, write_events
from snapwatch.plans.intake import filter_listed
from snapwatch.schema import CHANGE_HISTORY_SCHEMA, FEED_HISTORY_SCHEMA, schema_of
from snapwatch.session import checkpoint, run_concurrently, materialize_to_table
from snapwatch.sources.archives import (
    inspect_archives,
    read_archive,
    filter_valid_records,
    unpack_archives,
)
from snapwatch.sources.csv_tables import CsvHistory
from snapwatch.sources.files import Folder
from snapwatch.sources.store import EditionLog
from snapwatch.sources.tables import literal_table


def audit_archives(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    store: str,
    label: str | None = None,
    *,
    removals_only: bool = False,
    all_columns: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Audit two zip files, write the results under `store` and return the events.

    `label` is used as the events' `new_date` and in output paths; it defaults to today's date.
    `removals_only` skips edit events and the report.
    """
    label = label or date.today().isoformat()
    old_df, new_df = (
        materialize_to_table(
            read_archive(spark, path, all_columns=all_columns, aliases=aliases)
        )
        for path in (old_path, new_path)
    )
    comparison = Comparison.between(old_df, new_df, label).for_report()
    if removals_only:
        events = checkpoint(removal_events(comparison))
        report_items = None
    else:
        events, report_items = compute_events_and_report_items(comparison)
    with EditionLog(spark, f"{store}/audits").begin(label) as folder:
        write_events(events, [label], folder)
        if report_items is not None:
            unmatched_columns = sorted(set(old_df.columns) ^ set(new_df.columns))
            audit_metadata = build_audit_metadata(
                spark, old_path, new_path, unmatched_columns
            )
            write_report(comparison, report_items, audit_metadata, folder)
    append_events(
        CsvHistory(spark, f"{store}/history", CHANGE_HISTORY_SCHEMA), events.fillna("")
    )
    return events


def audit_feeds(archives: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Audit the two latest readable archives of every feed, as a batched `audit_archives`.

    If `label` is omitted, each feed's audit is labelled with the date of its newer archive.
    """
    spark = archives.sparkSession
    pairs = checkpoint(latest_pairs(inspect_archives(archives)))
    unpivot_expr = "stack(2, previous_date, previous_attempt, arrival_date, attempt)"
    archive_keys = pairs.selectExpr(
        "feed", f"{unpivot_expr} AS (arrival_date, attempt)"
    )
    records = materialize_to_table(
        filter_valid_records(unpack_archives(filter_listed(archives, archive_keys)))
    )

    comparison = Comparison.of_deliveries(records, pairs).for_report()
    if label:
        comparison = replace(comparison, label=lit(label))
    events, report_items = compute_events_and_report_items(comparison)
    events = events.select(*FEED_HISTORY_SCHEMA.names)
    with EditionLog(spark, f"{store}/audits").begin(label or "latest") as folder:
        write_delivery_audits(comparison, pairs, events, report_items, folder)
    append_events(
        CsvHistory(spark, f"{store}/history", FEED_HISTORY_SCHEMA), events.fillna("")
    )
    return events


def compute_events_and_report_items(comparison: Comparison) -> list[DataFrame]:
    """Compute the events and report items concurrently from a single read of the rows."""
    events = change_events(comparison)
    return run_concurrently(
        events.sparkSession,
        lambda: checkpoint(events),
        lambda: build_report_items(comparison),
    )


def write_delivery_audits(
    comparison: Comparison,
    pairs: DataFrame,
    events: DataFrame,
    report_items: DataFrame,
    folder: Folder,
) -> None:
    """Write the audit events and reports for multiple feeds, partitioned by date."""
    audit_metadata = Comparison.delivery_scopes(pairs, comparison.columns).withColumns(
        {
            "old_name": concat("feed", lit(" of "), "previous_date"),
            "new_name": concat("feed", lit(" of "), "arrival_date"),
            "left_out": array_except(reportable_fields(), comparison.compared_fields()),
        }
    )
    labels = [label for (label,) in pairs.select(comparison.label).distinct().collect()]
    run_concurrently(
        folder.spark,
        lambda: write_events(events, labels, folder),
        lambda: write_report(comparison, report_items, audit_metadata, folder),
    )


def build_audit_metadata(
    spark: SparkSession,
    old_name: str,
    new_name: str,
    excluded_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the `audit_metadata` input of `write_report` for a single pair of snapshots."""
    names_df = literal_table(
        spark, schema_of("old_name", "new_name"), [(old_name, new_name)]
    )
    return names_df.withColumn("left_out", string_array(excluded_columns))


def write_report(
    comparison: Comparison,
    report_items: DataFrame,
    audit_metadata: DataFrame,
    folder: Folder,
) -> None:
    """Write the comparison's `report_items` as text to `report/date=<label>`.

    Lines are globally sorted, so the part files form one document when read in filename order.
    """
    created_at = datetime.now(timezone.utc).isoformat(timespec="seconds")
    (
        build_report_lines(comparison, report_items, audit_metadata, created_at)
        .withColumn("date", comparison.label)
        .orderBy("date", *comparison.scope, *LINE_ORDER)
        .select("date", "line")
        .write.partitionBy("date")
        .text(f"{folder.path}/report")
    )
