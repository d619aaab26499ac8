"""Build change events: one per removed disclosure and one per well with edited disclosures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
    size,
    when,
)

from snapwatch.functions.aggregates import first_non_null, nulls_last_struct
from snapwatch.functions.text import format_field_list, literal
from snapwatch.operators.comparison import (
    Comparison,
    is_one_sided,
    presence_side,
    sum_by_side,
)
from snapwatch.operators.series import filter_keyed_rows
from snapwatch.operators.skew import lookup
from snapwatch.schema import CARRIED_COLUMNS, EDIT, REMOVAL


def change_events(comparison: Comparison) -> DataFrame:
    """Return all removal and edit events. New disclosures are not silent changes and emit none.

    An edit event takes its upload, operator and job end date from the well's first unmatched row,
    so it always references a disclosure that actually changed.
    """
    removals = _build_removal_events(
        comparison, comparison.touched_rows.filter("status = 'removed'")
    )
    edited_wells = summarize_edits(comparison, comparison.well_key).select(
        "*", "first_unmatched.*"
    )
    return removals.unionByName(
        _to_events(comparison, edited_wells, EDIT, _fields_changed(comparison))
    )


def removal_events(comparison: Comparison) -> DataFrame:
    """Return removal events only. Keys are counted first so that only removed rows are sorted."""
    join_key = comparison.disclosure_key
    removed_keys = comparison.disclosures().filter("n_new = 0").select(*join_key)
    old_rows = filter_keyed_rows(comparison.rows).filter("NOT is_new")
    return _build_removal_events(
        comparison, lookup(old_rows, removed_keys, join_key, "left_semi", rescan=True)
    )


def changed_fields(comparison: Comparison) -> DataFrame:
    """Return the fields that differ for each well with an unmatched row.

    `fields_edited` lists those that differ between rows with the same ingredient key.
    `fields_changed` also covers added or deleted ingredients, which count as changing every field.
    """
    return summarize_edits(comparison, comparison.well_key).select(
        *comparison.well_key,
        _fields_changed(comparison).alias("fields_changed"),
        format_field_list(col("edited")).alias("fields_edited"),
    )


def differing_ingredients(comparison: Comparison) -> DataFrame:
    """Return ingredient keys of changed disclosures that exist on one `side` only or were `edited`.

    `edited` lists the fields in which any old row differs from any new row, and is null for a
    one-sided key. When both sides have rows, such a pair exists if and only if the field has more
    than one distinct value, so duplicate keys need no pairwise comparison. `n_rows` is the larger
    of the key's old and new row counts.
    """
    varying_fields_sql = ", ".join(
        f"if({_varies_sql(f'cells[{i}]')}, {literal(name)}, NULL)"
        for i, name in enumerate(comparison.fields)
    )
    ingredients = (
        comparison.changed_rows()
        .groupBy(*comparison.row_key)
        .agg(
            *sum_by_side(),
            expr(f"array_compact(array({varying_fields_sql})) AS varying"),
        )
    )
    if "others" in comparison.scope:
        ingredients = (
            ingredients.filter(is_one_sided() | (size("varying") > 0))
            .unionByName(_find_varying_extra_columns(comparison))
            .groupBy(*comparison.row_key, "n_old", "n_new")
            .agg(expr("flatten(collect_list(varying)) AS varying"))
        )
    return (
        ingredients.withColumn("side", presence_side())
        .selectExpr(
            *comparison.row_key,
            "side",
            "if(side = 'both', varying, NULL) AS edited",
            "greatest(n_old, n_new) AS n_rows",
        )
        .filter("edited IS DISTINCT FROM array()")
    )


def summarize_edits(comparison: Comparison, group_columns: Sequence[str]) -> DataFrame:
    """Summarize the edits of each well or disclosure that has an unmatched row.

    `edited` is the array of edited fields, and `has_unpaired` flags an added or deleted ingredient.
    `first_unmatched` is the first unmatched row when ordered by upload, side (old before new),
    ingredient and carried columns.
    """
    sort_key = nulls_last_struct(
        "upload_key", "is_new", "ingredient_key", *CARRIED_COLUMNS
    )
    unmatched = (
        comparison.unmatched_rows()
        .withColumn("is_new", expr("n_old = 0"))
        .select(*group_columns, sort_key.alias("row_order"))
    )
    return (
        comparison.reused(differing_ingredients)
        .select(*group_columns, "side", explode_outer("edited").alias("field"))
        .unionByName(unmatched, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            expr("min(row_order) AS first_unmatched"),
            expr("collect_set(field) AS edited"),
            expr("bool_or(side <> 'both') AS has_unpaired"),
        )
        .filter("first_unmatched IS NOT NULL")
    )


def _varies_sql(cell_sql: str) -> str:
    return f"min(xxhash64({cell_sql})) < max(xxhash64({cell_sql}))"


def _find_varying_extra_columns(comparison: Comparison) -> DataFrame:
    """Return one row per ingredient key and extra column whose values differ, named in `varying`.

    Unlike the known columns, extra columns differ by feed, so they are exploded to one row per cell.
    """
    extra_cells = F.slice("cells", len(comparison.fields) + 1, size("others"))
    exploded_cells = explode(map_from_arrays("others", extra_cells)).alias(
        "field", "cell"
    )
    return (
        comparison.changed_rows()
        .select(*comparison.row_key, "n_old", "n_new", exploded_cells)
        .groupBy(*comparison.row_key, "field")
        .agg(*sum_by_side(), expr(f"{_varies_sql('cell')} AS varies"))
        .filter("varies")
        .select(*comparison.row_key, "n_old", "n_new", array("field").alias("varying"))
    )


def _build_removal_events(comparison: Comparison, removed_rows: DataFrame) -> DataFrame:
    carried_aggs = (
        first_non_null(name, by="ingredient_key").alias(name)
        for name in CARRIED_COLUMNS
    )
    removed_disclosures = removed_rows.groupBy(*comparison.disclosure_key).agg(
        *carried_aggs
    )
    return _to_events(comparison, removed_disclosures, REMOVAL, lit(""))


def _fields_changed(comparison: Comparison) -> Column:
    all_fields = when(col("has_unpaired"), comparison.compared_fields())
    return format_field_list(coalesce(all_fields, "edited"))


def _to_events(
    comparison: Comparison, changes: DataFrame, event_type: str, fields: Column
) -> DataFrame:
    return changes.select(
        *comparison.disclosure_key,
        comparison.label.alias("new_date"),
        lit(event_type).alias("type_of_diff"),
        fields.alias("fields_changed"),
        "operator_name",
        col("job_end_date").alias("orig_date"),
    )
