"""Delivery ingestion: landing, validation, unpacking and archive rotation."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
)
from pyspark.sql.types import BooleanType

from snapwatch.functions.dates import SATURDAY
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.deliveries import SCREENED_SCHEMA, assign_archive_roles, screen
from snapwatch.operators.skew import lookup
from snapwatch.schema import (
    ATTEMPT_SCHEMA,
    ATTEMPT_KEY,
    DATA_COLUMNS,
    DELIVERY_KEY,
    MALFORMED_FIELD,
    OTHER_CELLS_FIELD,
    schema_of,
)
from snapwatch.session import checkpoint, checkpoint_with_metrics, run_concurrently
from snapwatch.sources.archives import (
    READABLE,
    inspect_archives,
    with_attempt_number,
    unpack_archives,
)
from snapwatch.sources.files import Folder
from snapwatch.sources.landing import (
    ARCHIVE_METADATA_SCHEMA,
    describe_archives,
    list_archives,
    save_archives,
)
from snapwatch.sources.loose_csv import read_loose_csv
from snapwatch.sources.store import StoredTable

_ROLES_SCHEMA = schema_of("feed", "role", *ARCHIVE_METADATA_SCHEMA[1:])
_CELLS_SCHEMA = schema_of(
    "raw_filename", *DATA_COLUMNS, MALFORMED_FIELD, ("quarantined", BooleanType())
)
_RECORDS_SCHEMA = schema_of(*ATTEMPT_SCHEMA, *_CELLS_SCHEMA, OTHER_CELLS_FIELD)


def filter_listed(archives: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the archives that match `listing` on feed, date and, if it has one, attempt number."""
    return _join_listing(archives, listing, "left_semi")


def filter_unlisted(archives: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the archives with no match in `listing`, the complement of `filter_listed`."""
    return _join_listing(archives, listing, "left_anti")


def _join_listing(archives: DataFrame, listing: DataFrame, how: str) -> DataFrame:
    join_keys = [name for name in ATTEMPT_KEY if name in listing.columns]
    if "content" in archives.columns and not listing.isLocal():
        # Broadcast the listing, if it is small enough, to avoid shuffling the archive contents.
        return lookup(
            with_attempt_number(archives),
            listing.select(*join_keys),
            join_keys,
            how,
            rescan=True,
        )
    return with_attempt_number(archives).join(
        listing.select(*join_keys), join_keys, how
    )


class Landing:
    """Raw deliveries stored by feed and date, with a manifest of the files.

    A same-day retry supersedes that day's file if its content differs. The superseded file is
    retained for auditing and for runs that have not processed it yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.manifest = StoredTable(spark, f"{path}/manifest", ARCHIVE_METADATA_SCHEMA)

    def land(self, archives: DataFrame) -> DataFrame:
        """Save new or changed archives and return the updated result of `days`.

        Archives without an `attempt` column get the next attempt number for their feed and date.
        """
        if "attempt" in archives.columns or Folder(self.spark, self.path).names():
            self._record_files()
            archives = self._news(archives)
        save_archives(archives, self.path)
        self._record_files()
        return self.days()

    def days(self) -> DataFrame:
        """Return the size and digest of the latest attempt for each feed and date."""
        latest_values = (
            max_by(name, "attempt").alias(name) for name in ("n_bytes", "digest")
        )
        return self.manifest.read().groupBy(*DELIVERY_KEY).agg(*latest_values)

    def _news(self, archives: DataFrame) -> DataFrame:
        """Return attempts not yet in the manifest whose digest differs from the prior attempt's."""
        existing = self.manifest.read()
        if "attempt" not in archives.columns:
            next_attempts = existing.groupBy(*DELIVERY_KEY).agg(
                (F.max("attempt") + 1).alias("attempt")
            )
            archives = lookup(
                archives, next_attempts, DELIVERY_KEY, "left", rescan=True
            )
            archives = archives.fillna({"attempt": 1})
        archives = filter_unlisted(archives, existing)
        prev_digest = lag("digest").over(
            Window.partitionBy(*DELIVERY_KEY).orderBy("attempt")
        )
        attempts = existing.unionByName(describe_archives(archives)).withColumn(
            "before", prev_digest
        )
        return filter_listed(
            archives, attempts.filter("digest IS DISTINCT FROM before")
        )

    def _record_files(self) -> None:
        """Add new files to the manifest, reading them back so it reflects what was written."""
        unlisted, metrics = checkpoint_with_metrics(
            filter_unlisted(list_archives(self.spark, self.path), self.manifest.read()),
            n_files=count("*"),
        )
        if metrics["n_files"]:
            self.manifest.append(describe_archives(unlisted))


class Quarantine:
    """Storage for unreadable archives: the raw files and a table of failure reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = f"{path}/files"
        self.reasons = StoredTable(
            spark, f"{path}/reasons", schema_of(*ATTEMPT_SCHEMA, "condition")
        )

    def set_aside(self, archives: DataFrame, inspected: DataFrame) -> None:
        """Quarantine the unreadable archives in `inspected`, skipping any already quarantined."""
        unreadable = inspected.filter(col("condition") != READABLE)
        new_failures = filter_unlisted(unreadable, self.reasons.read())
        if not new_failures.isEmpty():
            save_archives(filter_listed(archives, new_failures), self.files)
            self.reasons.append(new_failures)


class RecordTable(StoredTable):
    """Unpacked records by feed and date, with malformed records in a quarantine partition.

    The table is partitioned by date and sorted by feed within each partition, so Parquet statistics
    allow skipping other feeds. Partitioning by feed would produce tiny files for thousands of
    small feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _RECORDS_SCHEMA, partition_by=["quarantined", "arrival_date"]
        )

    def unpack(
        self,
        archives: DataFrame,
        readable: DataFrame,
        label: str,
        aliases: Mapping[str, str] | None = None,
    ) -> None:
        """Append the records of the archives listed in `readable`. Idempotent per `label`."""
        if label in self.labels():
            return
        # Fail if an archive went missing before a restart, as it would look like a mass removal.
        if missing := filter_unlisted(readable, with_attempt_number(archives)).first():
            raise ValueError(
                f"the archive of {missing.feed} dated {missing.arrival_date} is missing"
            )
        records = unpack_archives(
            filter_listed(archives, readable), other_cells=True, aliases=aliases
        )
        records = records.withColumn("quarantined", isnotnull("malformed"))
        self.append(records.sortWithinPartitions(*self.partition_by, "feed"), label)

    def keep_only(self, deliveries: DataFrame) -> None:
        """Delete valid records not from `deliveries`. Quarantined records are always retained."""
        records = self.read()
        retained_keys = deliveries.select(*ATTEMPT_KEY)
        valid = lookup(
            records.filter("NOT quarantined"), retained_keys, ATTEMPT_KEY, rescan=True
        )
        retained = valid.unionByName(records.filter("quarantined"))
        self.replace(retained.sortWithinPartitions(*self.partition_by, "feed"))

    def comparison(self, pairs: DataFrame, all_columns: bool = False) -> Comparison:
        """Compare the delivery `pairs`, reading only the date partitions they need."""
        dates = pairs.select(explode(array("previous_date", "arrival_date"))).distinct()
        partition_filter = col("arrival_date").isin([day for (day,) in dates.collect()])
        return Comparison.of_deliveries(
            self.rows().filter(partition_filter), pairs, all_columns
        )

    def rows(self, label: str | None = None) -> DataFrame:
        """Return the valid records, optionally only those written under `label`."""
        records = self.read() if label is None else self.read_label(label)
        return records.filter("NOT quarantined").drop("malformed", "quarantined")

    def malformed(self) -> DataFrame:
        """Return the records that did not match their header, each as an array of raw fields."""
        return (
            self.read()
            .filter("quarantined")
            .select(*ATTEMPT_KEY, "raw_filename", "malformed")
        )


class ArchiveStore:
    """Storage for each feed's current, previous and weekly archives.

    Each file is written once under its date and never moved. Rotation rewrites only `roles`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = f"{path}/files"
        self.roles = StoredTable(spark, f"{path}/roles", _ROLES_SCHEMA)

    def rotate(self, archives: DataFrame, screened: DataFrame, label: str) -> None:
        """Reassign roles from all deliveries `screened` so far and save newly retained archives."""
        if label not in self.roles.labels():
            roles = checkpoint(assign_archive_roles(screened))
            save_archives(
                filter_listed(archives, filter_unlisted(roles, self.roles.read())),
                self.files,
            )
            self.roles.replace(roles, label)

    def reclaimable(self) -> DataFrame:
        """Return the files that no longer have a role and are safe to delete."""
        return filter_unlisted(list_archives(self.spark, self.files), self.roles.read())


def next_run_label(table: StoredTable) -> str:
    """Return the next run label for a table that is written once per run."""
    return f"run-{len(table.labels()) + 1}"


def validate_deliveries(archives: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Validate each archive in full, quarantine failures and return every archive's status."""
    inspected = checkpoint(inspect_archives(archives, count_records=True))
    quarantine.set_aside(archives, inspected)
    return inspected.select(
        *DELIVERY_KEY,
        col("condition").alias("status"),
        "n_members",
        "n_rows",
        "n_malformed",
    )


def unpack_deliveries(archives: DataFrame, store: str) -> DataFrame:
    """Incrementally unpack new archives into `store` and return all of its valid records."""
    spark = archives.sparkSession
    seen = StoredTable(spark, f"{store}/seen", schema_of(*ATTEMPT_SCHEMA, "condition"))
    records = RecordTable(spark, f"{store}/records")
    quarantine = Quarantine(spark, f"{store}/quarantine")

    pending = filter_unlisted(archives, seen.read())
    if not pending.isEmpty():
        seen.append(inspect_archives(pending), next_run_label(seen))

    def unpack_pending_runs() -> None:
        for run in sorted(set(seen.labels()) - set(records.labels())):
            readable = seen.read_label(run).filter(col("condition") == READABLE)
            records.unpack(archives, readable, run)

    run_concurrently(
        spark, unpack_pending_runs, lambda: quarantine.set_aside(archives, seen.read())
    )
    return records.rows().drop("attempt", "other_cells")


def unpack_loose_delivery(
    spark: SparkSession, path: str, store: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a folder of CSV files into a table and return its valid records.

    Records that do not match their header are written to the `quarantined=true` partition.
    """
    table = StoredTable(spark, store, _CELLS_SCHEMA, partition_by=["quarantined"])
    records = read_loose_csv(spark, path, aliases=aliases)
    table.replace(records.withColumn("quarantined", isnotnull("malformed")))
    return table.read().filter("NOT quarantined").drop("malformed", "quarantined")


def rotate_archives(
    archives: DataFrame,
    store: str,
    weekdays: Collection[int] = (SATURDAY,),
    force: bool = False,
) -> DataFrame:
    """Screen archives by size and digest only, save those to retain and return their roles."""
    spark = archives.sparkSession
    screened = StoredTable(spark, f"{store}/screened", SCREENED_SCHEMA)
    archive_store = ArchiveStore(spark, store)
    pending = filter_unlisted(archives, screened.read())
    if not pending.isEmpty():
        metadata = describe_archives(pending).withColumn("condition", lit(READABLE))
        decisions = screen(metadata, screened.read(), weekdays=weekdays, force=force)
        screened.append(decisions, next_run_label(screened))
    if runs := screened.labels():
        archive_store.rotate(archives, screened.read(), runs[-1])
    return archive_store.roles.read().drop("attempt")
