"""CSV import and export for the upload ledger and change history."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.functions.text import rename_fields
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.events import change_events
from snapwatch.plans.cycle import RegistryStore
from snapwatch.plans.history import append_events
from snapwatch.plans.ledger import register_uploads
from snapwatch.schema import PUBLISHED_NAMES
from snapwatch.session import checkpoint, run_concurrently
from snapwatch.sources.csv_tables import (
    read_history_csv,
    read_ledger_csv,
    write_history_csv,
    write_ledger_csv,
)

_TO_PUBLISHED_NAME = {name: published for published, name in PUBLISHED_NAMES.items()}


def import_csv_state(store: RegistryStore, ledger_path: str, history_path: str) -> None:
    """Initialize a store from ledger and history CSV files, skipping tables already in use.

    The publisher's column names are mapped to internal names in the headers and in
    `fields_changed`, so imported and new events use the same field names. Extra columns are
    preserved across all later writes.
    """

    def import_history() -> None:
        history = read_history_csv(store.spark, history_path)
        renamed_fields = rename_fields("fields_changed", PUBLISHED_NAMES)
        store.history.start_from(history.withColumn("fields_changed", renamed_fields))

    def import_ledger() -> None:
        store.ledger.start_from(read_ledger_csv(store.spark, ledger_path))

    run_concurrently(store.spark, import_ledger, import_history)


def update_ledger_and_history(
    store: RegistryStore, records: DataFrame, comparison: Comparison
) -> None:
    """Update the ledger and history without publishing a release or writing a report."""
    run_concurrently(
        store.spark,
        lambda: register_uploads(store.ledger, records),
        lambda: append_events(store.history, checkpoint(change_events(comparison))),
    )


def export_csv_state(
    ledger: DataFrame,
    history: DataFrame,
    path: str,
    use_published_names: bool = False,
    line_separator: str = "\n",
) -> None:
    """Write both tables as CSV to new `ledger` and `history` directories under `path`."""
    if use_published_names:
        renamed_fields = rename_fields("fields_changed", _TO_PUBLISHED_NAME)
        history = history.withColumn("fields_changed", renamed_fields)
        ledger, history = (
            df.withColumnsRenamed(_TO_PUBLISHED_NAME) for df in (ledger, history)
        )
    run_concurrently(
        ledger.sparkSession,
        lambda: write_ledger_csv(ledger, f"{path}/ledger", line_separator),
        lambda: write_history_csv(history, f"{path}/history", line_separator),
    )


def read_csv_state(spark: SparkSession, path: str) -> DataFrame:
    """Read all exported rows as written, with the table name in a `source` column."""
    ledger = read_ledger_csv(spark, f"{path}/ledger").selectExpr(
        "'ledger' AS source", "*"
    )
    history = read_history_csv(spark, f"{path}/history").selectExpr(
        "'history' AS source", "*"
    )
    return ledger.unionByName(history, allowMissingColumns=True)
