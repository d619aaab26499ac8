"""Cell-level differences within silently edited disclosures.

Old and new rows of a disclosure are matched on ingredient key, using null-safe equality. Duplicate
keys match many-to-many. To avoid materializing that row-level join, each field's values are
counted per side and the counts are multiplied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    row_number,
    struct,
    when,
    zeroifnull,
)

from snapwatch.functions.aggregates import nulls_last_struct, sum_or_zero
from snapwatch.functions.text import literal, quoted, string_array
from snapwatch.operators.comparison import Comparison, is_one_sided, sum_by_side
from snapwatch.operators.events import differing_ingredients
from snapwatch.operators.skew import lookup, replicate_rows, tiled_join
from snapwatch.schema import ATTEMPT_KEY, DISCLOSURE_KEY, HEADER_COLUMNS
from snapwatch.session import checkpoint, checkpoint_with_metrics


def is_header_field() -> Column:
    """Return whether `field` names a disclosure-level column."""
    return array_contains(string_array(HEADER_COLUMNS), col("field"))


def differing_cells(comparison: Comparison) -> DataFrame:
    """Return one row per differing cell of the affected wells, with its old and new value."""
    pairs = checkpoint(_value_pairs(comparison, _values_by_side(comparison)))
    return (
        replicate_rows(pairs, "n_cells")
        .select(*comparison.row_key, "field", "old_value", "new_value", "side")
        .withColumn("is_header", is_header_field())
    )


def summarize_cell_diffs(comparison: Comparison) -> DataFrame:
    """Return distinct `differing_cells` with their count, `n_cells`, and header fields only once.

    A header field holds one value for its whole disclosure, so only its first cell is kept, ordered
    by ingredient key, old value and new value. That cell is always among the two smallest values of
    each side, a top-N filter that Spark applies before the shuffle.
    """
    # Each value of a detail field gets its own window partition, so it is always kept.
    window = Window.partitionBy(
        *comparison.row_key, "field", "is_new", when(~is_header_field(), col("value"))
    )
    rank = row_number().over(window.orderBy(asc_nulls_last("value")))
    candidates = (
        _values_by_side(comparison).withColumn("rank", rank).filter("rank <= 2")
    )

    cell = nulls_last_struct("ingredient_key", "old_value", "new_value")
    return (
        _value_pairs(comparison, candidates)
        .groupBy(
            *comparison.disclosure_key,
            "field",
            when(~is_header_field(), cell).alias("detail"),
        )
        .agg(F.min(cell).alias("cell"), F.max("n_cells").alias("n_cells"))
        .selectExpr(
            *comparison.disclosure_key,
            "cell.ingredient_key",
            "field",
            "cell.old_value",
            "cell.new_value",
            "nvl2(detail, n_cells, 1) AS n_cells",
        )
    )


def change_profile(comparison: Comparison) -> DataFrame:
    """Flag changed header fields and count other fields' changed cells per shared disclosure."""
    key = comparison.disclosure_key

    def summarize_field(name: str) -> Column:
        n_cells = f"sum(if(field = {literal(name)}, n_cells, 0))"
        if name in HEADER_COLUMNS:
            return expr(f"{n_cells} > 0 AS {quoted(name + '_changed')}")
        return expr(f"{n_cells} AS {quoted(name + '_cells')}")

    profiles = (
        _cell_counts(comparison)
        .groupBy(*key)
        .agg(*map(summarize_field, comparison.fields))
    )
    shared = comparison.disclosures().filter(~is_one_sided()).select(*key)
    return shared.join(profiles, key, "left").fillna(False).fillna(0)


def column_changes(comparison: Comparison, pairs: DataFrame) -> DataFrame:
    """Count the changes per column for each of the compared delivery `pairs`.

    `n_edited`, `n_old_only` and `n_new_only` count `differing_cells` by side, and `n_disclosures`
    counts the disclosures that have any. All are null for a column that was not `compared`.
    """
    sides = {"n_edited": "both", "n_old_only": "left_only", "n_new_only": "right_only"}
    counts = (
        _cell_counts(comparison)
        .groupBy(*ATTEMPT_KEY, *DISCLOSURE_KEY, col("field").alias("column_name"))
        .agg(
            *(
                sum_or_zero("n_cells", col("side") == side).alias(n)
                for n, side in sides.items()
            )
        )
        .groupBy(*ATTEMPT_KEY, "column_name")
        .agg(
            *(F.sum(name).alias(name) for name in sides),
            count("*").alias("n_disclosures"),
        )
    )
    is_compared = array_contains(comparison.compared_fields(), col("column_name"))
    return (
        Comparison.delivery_scopes(pairs, comparison.columns)
        .withColumn("column_name", explode(reportable_fields()))
        .join(counts, [*ATTEMPT_KEY, "column_name"], "left")
        .select(
            *ATTEMPT_KEY,
            "column_name",
            "previous_date",
            is_compared.alias("compared"),
            *(
                when(is_compared, zeroifnull(n)).alias(n)
                for n in (*sides, "n_disclosures")
            ),
        )
    )


def reportable_fields() -> Column:
    """Return the column names in either delivery of a pair, excluding those never reported."""
    names = array_union("columns", "previous_columns")
    return array_except(names, string_array(["ingredient_key", "raw_filename"]))


def _cell_counts(comparison: Comparison) -> DataFrame:
    """Count `differing_cells` as `n_cells` for each ingredient key and `field`."""
    cell_key = [*comparison.row_key, "side", "field"]
    unequal_pairs = "sum(n_old) * sum(n_new) - sum(n_old * n_new)"
    return (
        comparison.reused(_value_counts)
        .groupBy(*cell_key)
        .agg(expr(f"if(side = 'both', {unequal_pairs}, sum(n_old + n_new)) AS n_cells"))
    )


def _value_counts(comparison: Comparison) -> DataFrame:
    """Count each `value` of an ingredient key's differing `field`s as `n_old` and `n_new`.

    `side` indicates where the key is present. A key on only one side differs in every field. The
    key's `n_rows` is an upper bound on the number of values per side.
    """
    # Wrap the ingredient key in a struct to make the join null-safe.
    ingredient = expr("struct(ingredient_key) AS ingredient")
    differing = comparison.reused(differing_ingredients).select(
        *comparison.disclosure_key,
        ingredient,
        "side",
        "n_rows",
        coalesce("edited", comparison.compared_fields()).alias("differing"),
    )
    rows = lookup(
        comparison.changed_rows().select("*", ingredient),
        comparison.affected_wells.join(differing, "left_semi"),
        [*comparison.disclosure_key, "ingredient"],
        rescan=True,
    )
    position = array_position(comparison.cell_names(), col("field")).cast("int")
    return (
        rows.withColumn("field", explode("differing"))
        .withColumn("value", element_at("cells", position))
        .groupBy(*comparison.row_key, "side", "n_rows", "field", "value")
        .agg(*sum_by_side())
    )


def _values_by_side(comparison: Comparison) -> DataFrame:
    """Unpivot `_value_counts` to one row per side (`is_new`) with a nonzero count `n`."""
    unpivot_expr = "explode(map(false, n_old, true, n_new)) AS (is_new, n)"
    counts = comparison.reused(_value_counts)
    return counts.selectExpr("* EXCEPT (n_old, n_new)", unpivot_expr).filter("n > 0")


def _value_pairs(comparison: Comparison, counts: DataFrame) -> DataFrame:
    """Return each distinct `old_value`/`new_value` pair in `_values_by_side`, with its `n_cells`.

    Only the distinct values of one differing cell are joined, and at most one match per value is
    discarded, so the cost is proportional to the output size.
    """
    max_values = expr("coalesce(max(if(side = 'both', n_rows, 0)), 0)")
    counts, metrics = checkpoint_with_metrics(counts, values=max_values)
    cell_key = [*comparison.row_key, "field", "side"]
    unpaired = counts.filter("side <> 'both'").selectExpr(
        *cell_key,
        "if(is_new, NULL, value) old_value",
        "if(is_new, value, NULL) new_value",
        "n n_cells",
    )
    shared = counts.filter("side = 'both'").withColumn("cell", struct(*cell_key))
    old = shared.filter("NOT is_new").selectExpr(
        "cell", "value AS old_value", "n AS n_old"
    )
    new = shared.filter("is_new").selectExpr("cell", "value AS new_value", "n AS n_new")
    return unpaired.union(
        tiled_join(old, new, ["cell"], max_key_rows=metrics["values"])
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr("cell.*", "old_value", "new_value", "n_old * n_new")
    )
