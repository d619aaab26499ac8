"""Classify silent edits as cosmetic or substantive; detect bulk edits and chemical substitutions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    translate,
    when,
)

from snapwatch.functions.text import canonical_decimal, is_empty, string_array
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY


def cell_edits(comparison: Comparison) -> DataFrame:
    """Return one row per edited cell with its row key, `field`, `old_value` and `new_value`.

    Only ingredient keys with exactly one distinct row on each side are included, because their old
    and new values can be paired unambiguously.
    """
    return (
        comparison.changed_rows()
        .filter(isnotnull("ingredient_key"))
        .groupBy(*comparison.row_key)
        .agg(
            expr("count_if(n_old > 0) = 1 AND count_if(n_new > 0) = 1 AS unambiguous"),
            expr("max(if(n_old > 0, cells, NULL)) AS old_value"),
            expr("max(if(n_new > 0, cells, NULL)) AS new_value"),
        )
        .filter("unambiguous AND old_value <> new_value")
        .withColumn("field", string_array(comparison.fields))
        .select(
            *comparison.row_key, inline(arrays_zip("field", "old_value", "new_value"))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def edit_kind() -> Column:
    """Classify an edit from `old_value` to `new_value`, checking the least severe kinds first."""

    def normalize_text(column_name: str) -> Column:
        return translate(
            column_name, string.ascii_uppercase + " ", string.ascii_lowercase
        )

    return (
        when(is_empty("old_value") & is_empty("new_value"), "null_blank")
        .when(is_empty("new_value"), "erased")
        .when(is_empty("old_value"), "filled")
        .when(
            normalize_text("old_value") == normalize_text("new_value"),
            "spacing_or_case",
        )
        .when(
            canonical_decimal("old_value") == canonical_decimal("new_value"),
            "number_format",
        )
        .otherwise("value")
    )


def count_edits_by_kind(comparison: Comparison) -> DataFrame:
    """Count the edited cells and affected disclosures per `field` and edit `kind`."""
    return (
        cell_edits(comparison)
        .groupBy(*comparison.scope, "field", edit_kind().alias("kind"))
        .agg(
            count("*").alias("n_cells"),
            count_distinct(*DISCLOSURE_KEY).alias("n_disclosures"),
        )
    )


def bulk_edits(comparison: Comparison, min_disclosures: int = 3) -> DataFrame:
    """Find identical value replacements made in at least `min_disclosures` disclosures at once."""
    group_columns = [*comparison.scope, "field", "old_value", "new_value"]
    return (
        cell_edits(comparison)
        .groupBy(*group_columns)
        .agg(
            count_distinct(*DISCLOSURE_KEY).alias("n_disclosures"),
            count_distinct("api_number").alias("n_wells"),
            count("*").alias("n_cells"),
        )
        .filter(col("n_disclosures") >= min_disclosures)
    )


def find_chemical_substitutions(
    comparison: Comparison, cas_lookup: DataFrame
) -> DataFrame:
    """Classify `cas_number` edits by the valid chemicals that the old and new values map to."""
    valid_chemicals = (
        cas_lookup.filter((col("category") == "valid") & isnotnull("cas_number"))
        .groupBy("cas_number")
        .agg(F.min("bg_cas"))
    )
    edits = (
        cell_edits(comparison)
        .filter(col("field") == "cas_number")
        .withColumnsRenamed({"old_value": "old_cas", "new_value": "new_cas"})
    )
    for side in ("old", "new"):
        side_lookup = valid_chemicals.toDF(f"{side}_cas", f"{side}_chemical")
        edits = lookup(edits, side_lookup, [f"{side}_cas"], "left")
    old = col("old_chemical")
    new = col("new_chemical")
    change = (
        when(old == new, "respelled")
        .when(old != new, "replaced")
        .when(old.isNotNull(), "obscured")
        .when(new.isNotNull(), "revealed")
        .otherwise("unresolved")
    )
    return edits.select(
        *comparison.row_key, "old_cas", "new_cas", old, new, change.alias("change")
    )
