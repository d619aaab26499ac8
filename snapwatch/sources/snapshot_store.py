"""Storage for all snapshots in a single table, partitioned by date."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from snapwatch.operators.series import SnapshotSeries
from snapwatch.schema import DISCLOSURE_KEY, SNAPSHOT_ROWS_SCHEMA
from snapwatch.sources.files import Folder, escape_glob
from snapwatch.sources.store import EditionLog
from snapwatch.sources.tables import literal_table

_STORED_PARTITION = "snapshot_date"
_EXPIRED_PARTITION = "_expired"


class SnapshotStore:
    """Snapshots partitioned by `snapshot_date`. The latest edition for a date takes precedence."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SNAPSHOT_ROWS_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self._editions = EditionLog(spark, path)

    def put(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Replace the partitions for the given dates in a single write.

        Rows are hash-partitioned by disclosure key and sorted within each file. This lets later
        audits aggregate each disclosure to one row before the shuffle, regardless of the input
        order. Spark splits a heavily skewed disclosure across several files.
        """
        key_cols = [
            "snapshot_date",
            *(name for name in DISCLOSURE_KEY if name in self.schema.names),
        ]
        filtered_df = df.filter(col("snapshot_date").isin(*dates)).selectExpr(
            *self.schema.names
        )
        clustered_df = filtered_df.hint("rebalance", *key_cols).sortWithinPartitions(
            *key_cols
        )
        with self._editions.begin("put") as edition:
            clustered_df.write.partitionBy("snapshot_date").parquet(edition.path)
            for day in dates:
                edition.make(f"{_STORED_PARTITION}={day}")

    def expire(self, dates: Iterable[date]) -> None:
        """Mark the given dates as expired, making their partitions `reclaimable`."""
        if dates_to_expire := set(dates) & set(self.dates()):
            with self._editions.begin("expire") as edition:
                for day in dates_to_expire:
                    edition.write_text(f"{_EXPIRED_PARTITION}={day}")

    def dates(self) -> list[date]:
        """Return the stored dates in ascending order without scanning any data."""
        return sorted(self._partitions()[0])

    def read(self) -> SnapshotSeries:
        """Read the stored snapshots. Filters on date benefit from partition pruning."""
        active_paths, _ = self._partitions()
        if not active_paths:
            return SnapshotSeries(literal_table(self.spark, self.schema), ())
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._editions.folder.path
        )
        df = reader.parquet(*map(escape_glob, active_paths.values())).selectExpr(
            *self.schema.names
        )
        return SnapshotSeries(df, tuple(sorted(active_paths)))

    def reclaimable(self) -> list[str]:
        """Return the paths of expired and replaced partitions, which are safe to delete."""
        return self._partitions()[1]

    def _partitions(self) -> tuple[dict[date, str], list[str]]:
        active_paths: dict[date, str] = {}
        obsolete_paths = []
        for edition in self._editions.finished():
            for name in Folder(self.spark, edition.path).names():
                prefix, _, date_str = name.partition("=")
                if prefix not in (_STORED_PARTITION, _EXPIRED_PARTITION):
                    continue
                day = date.fromisoformat(date_str)
                if day in active_paths:
                    obsolete_paths.append(active_paths.pop(day))
                if prefix == _STORED_PARTITION:
                    active_paths[day] = f"{edition.path}/{name}"
        return active_paths, obsolete_paths
