"""A stored copy of the registry, updated incrementally at the disclosure level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType

from snapwatch.operators.comparison import Comparison
from snapwatch.operators.series import date_literal, filter_keyed_rows
from snapwatch.operators.skew import LookupTable, lookup
from snapwatch.schema import DATA_COLUMNS, DISCLOSURE_KEY, schema_of
from snapwatch.sources.store import StoredTable

_MIRROR_SCHEMA = schema_of(*DATA_COLUMNS, "raw_filename", ("loaded_on", DateType()))


class Mirror:
    """A merge-on-read table made up of a full load and subsequent change sets.

    Updates write only what changed. When accumulated change sets slow down reads, `compact` merges
    them into a new full load. Snapshots must be applied in date order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, schema_of(*_MIRROR_SCHEMA, "action"))

    def load(self, snapshot: DataFrame, day: date | None) -> None:
        """Overwrite the mirror with `snapshot`, excluding rows with missing keys."""
        load_metadata = {"loaded_on": date_literal(day), "action": lit("load")}
        self._table.replace(
            filter_keyed_rows(snapshot).withColumns(load_metadata), str(day)
        )

    def update(self, snapshot: DataFrame, day: date | None) -> None:
        """Write the change set that syncs the mirror with `snapshot`. Idempotent per `day`.

        The change set holds the new rows of each disclosure to `insert` or `replace`, and one
        key-only tombstone row for each disclosure to `delete`.
        """
        if str(day) in self._table.labels():
            return
        status = col("status")
        action = when(status == "added", "insert").when(status == "removed", "delete")
        actions = LookupTable(
            Comparison.between(self.read(), snapshot)
            .disclosures()
            .filter(status != "unchanged")
            .select(*DISCLOSURE_KEY, action.otherwise("replace").alias("action")),
            DISCLOSURE_KEY,
        )
        upserts = actions.join(filter_keyed_rows(snapshot), rescan=True)
        deletes = actions.table.filter(col("action") == "delete")
        changes = upserts.unionByName(deletes, allowMissingColumns=True).hint(
            "rebalance"
        )
        self._table.append(changes.withColumn("loaded_on", date_literal(day)), str(day))

    def change_set(self, day: date) -> DataFrame:
        return self._table.read_label(str(day))

    def read(self) -> DataFrame:
        """Return the current rows, applying the latest change to each disclosure."""
        rows = self._table.read().filter(col("action") != "delete")
        if change_sets := [
            edition for edition in self._table.current() if not edition.whole
        ]:
            latest_changes = (
                self._table.read_editions(change_sets)
                .groupBy(*DISCLOSURE_KEY)
                .agg(F.max("loaded_on").alias("changed_on"))
            )
            rows = lookup(rows, latest_changes, DISCLOSURE_KEY, "left", rescan=True)
            rows = rows.filter("changed_on IS NULL OR changed_on = loaded_on")
        return rows.select(*_MIRROR_SCHEMA.names)

    def compact(self) -> None:
        self._table.replace(self.read().withColumn("action", lit("load")))
