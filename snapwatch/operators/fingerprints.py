"""Normalize and hash rows and disclosures so versions can be compared without their cell values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, sha2

from snapwatch.functions.hashing import canonical_text, digest_to_hex, hash_sum
from snapwatch.operators.running import preceding_count, with_running_aggregates
from snapwatch.operators.series import data_columns, with_row_hash, filter_keyed_rows
from snapwatch.schema import DISCLOSURE_KEY, ROW_KEY


def normalize_rows(snapshot: DataFrame) -> DataFrame:
    """Number each disclosure's rows from 0 in canonical order, with their text and its SHA-256."""
    row_text = canonical_text(data_columns(snapshot)).alias("row_text")
    rows = filter_keyed_rows(snapshot).select(*ROW_KEY, row_text)
    sort_order = [asc_nulls_last("ingredient_key"), "row_text"]
    return with_running_aggregates(
        rows, DISCLOSURE_KEY, sort_order, position=preceding_count()
    ).select(
        *DISCLOSURE_KEY,
        "position",
        "ingredient_key",
        "row_text",
        sha2("row_text", 256).alias("row_hash"),
    )


def compute_versions(snapshots: DataFrame, with_keyless: bool = False) -> DataFrame:
    """Compute `n_rows` and `version`, a digest of the row multiset, per date and disclosure.

    If `with_keyless` is set, rows with null keys are included and null is grouped like any other key.
    """
    return (
        with_row_hash(snapshots if with_keyless else filter_keyed_rows(snapshots))
        .groupBy("snapshot_date", *DISCLOSURE_KEY)
        .agg(count("*").alias("n_rows"), hash_sum("row_hash").alias("version"))
    )


def compute_fingerprints(snapshots: DataFrame, with_keyless: bool = False) -> DataFrame:
    """Return `compute_versions` with a fixed-length hex digest, for storage and publishing."""
    versions = compute_versions(snapshots, with_keyless)
    return versions.withColumn("digest", digest_to_hex("version")).drop("version")
