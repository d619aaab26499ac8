"""Feed health queries over the log of download attempts."""

from pyspark.sql import DataFrame, SparkSession

from snapwatch.operators import arrivals
from snapwatch.sources.tables import read_table


def admit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject undersized downloads, skip duplicates, accept the rest and flag the weekly copies."""
    return arrivals.classify_arrivals(read_table(spark, data_dir, "arrival_log"))


def feed_blocked_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the size check blocked a feed's audits, and how each ended."""
    return arrivals.find_rejection_streaks(read_table(spark, data_dir, "arrival_log"))


def missed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no successful download, and the weekly copies missed as a result."""
    return arrivals.find_download_gaps(read_table(spark, data_dir, "arrival_log"))


def feed_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads in which a publisher rolled back to an older delivery."""
    return arrivals.find_rollbacks(read_table(spark, data_dir, "arrival_log"))


def archive_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's growth in bytes per day and forecast the size of its next delivery."""
    return arrivals.fit_size_trend(read_table(spark, data_dir, "arrival_log"))
