"""Snapshot diffs at the disclosure, row and source file level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, nullifzero

from snapwatch.functions.aggregates import first_non_null
from snapwatch.functions.text import quoted
from snapwatch.operators.comparison import (
    Comparison,
    is_one_sided,
    presence_side,
    count_by_side,
)
from snapwatch.operators.series import filter_keyed_rows
from snapwatch.operators.skew import group_wide_rows, lookup
from snapwatch.schema import CARRIED_COLUMNS


def disclosure_presence(comparison: Comparison) -> DataFrame:
    """Return each disclosure's `side`, with its operator and job end date from the old snapshot."""
    is_old = ~col("is_new")
    old_values = (
        first_non_null(name, "ingredient_key", is_old).alias(name)
        for name in CARRIED_COLUMNS
    )
    return comparison.disclosures(*old_values).select(
        *comparison.disclosure_key, presence_side().alias("side"), *CARRIED_COLUMNS
    )


def find_changed_disclosures(comparison: Comparison) -> DataFrame:
    """Return disclosures in both snapshots whose rows differ as multisets, with row counts."""
    return (
        comparison.disclosures()
        .filter(col("status") == "changed")
        .select(*comparison.disclosure_key, "n_old", "n_new")
    )


def match_rows(comparison: Comparison) -> DataFrame:
    """Return the distinct rows of disclosures in both snapshots, with `side` and old/new counts."""
    join_keys = comparison.disclosure_key
    unmatched_keys = comparison.disclosures().filter(is_one_sided()).select(*join_keys)
    group_columns = [*comparison.scope, *map(quoted, comparison.columns)]
    matched_rows = lookup(
        filter_keyed_rows(comparison.rows),
        unmatched_keys,
        join_keys,
        "left_anti",
        rescan=True,
    )
    distinct_rows = group_wide_rows(
        matched_rows, join_keys, group_columns, *count_by_side()
    )
    return distinct_rows.select(
        *group_columns, presence_side().alias("side"), "n_old", "n_new"
    )


def well_row_counts(comparison: Comparison) -> DataFrame:
    """Compute `n_shared`, `n_old_only` and `n_new_only` for each well with an unmatched row.

    Only disclosures in both snapshots are counted. A row with m old and n new copies adds m * n to
    `n_shared`, matching a join on all columns without running one. A comparison built with
    `for_report` has already fetched these wells' rows. Otherwise, the wells with a changed
    disclosure are found first, and only their row hashes are shuffled.
    """
    if comparison.with_siblings:
        distinct_rows = comparison.touched_rows
    else:
        wells = (
            find_changed_disclosures(comparison).select(*comparison.well_key).distinct()
        )
        rows = lookup(
            filter_keyed_rows(comparison.rows),
            wells,
            comparison.well_key,
            "left_semi",
            rescan=True,
        )
        distinct_rows = rows.groupBy(*comparison.disclosure_key, "row_hash").agg(
            *count_by_side()
        )
    count_columns = ("n_shared", "n_old_only", "n_new_only")
    return (
        distinct_rows.groupBy(*comparison.disclosure_key)
        .agg(
            expr("sum(n_old * n_new) AS n_shared"),
            expr("sum(if(n_new = 0, n_old, 0)) AS n_old_only"),
            expr("sum(if(n_old = 0, n_new, 0)) AS n_new_only"),
            expr("max(n_old) > 0 AND max(n_new) > 0 AS on_both_sides"),
        )
        .filter("on_both_sides")
        .groupBy(*comparison.well_key)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter("n_old_only + n_new_only > 0")
    )


def find_row_count_drift(
    comparison: Comparison, include_vanished: bool = False
) -> DataFrame:
    """Return source files that are new or whose row count changed.

    The count is null for a snapshot that lacks the file. Files found only in the old snapshot are
    included if `include_vanished` is set.
    """
    file_counts = (
        comparison.rows.filter(isnotnull("raw_filename"))
        .groupBy(*comparison.scope, "raw_filename")
        .agg(*count_by_side())
        .filter(col("n_old") != col("n_new"))
    )
    if not include_vanished:
        file_counts = file_counts.filter(col("n_new") > 0)
    return file_counts.withColumns(
        {"n_old": nullifzero("n_old"), "n_new": nullifzero("n_new")}
    )
