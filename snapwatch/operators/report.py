"""Build the human-readable audit report as a DataFrame of sortable text lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    col,
    create_map,
    explode,
    expr,
    format_string,
    lit,
    size,
    when,
)

from snapwatch.functions.text import string_array
from snapwatch.operators.cells import summarize_cell_diffs, is_header_field
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.rows import find_row_count_drift, well_row_counts
from snapwatch.session import checkpoint

# Sort key for the lines of one audit. Nulls sort first, which puts each well or disclosure
# subheading above its entries.
LINE_ORDER = ("part", "api_number", "upload_key", "rank", "line")

_OPENING, _FILES, _HEADINGS, _WELLS = range(4)
_ROW_COUNTS = ("shared", "old_only", "new_only")
_HEADING_LINES = (
    "\n## New disclosures",
    "These are not silent changes. The ledger lists them.",
    "\n## Dropped disclosures",
    "The events file lists them.",
    "\n## Changed disclosures",
)


def build_report_items(comparison: Comparison) -> DataFrame:
    """Return one row per distinct report item with its `n_copies`. The result is checkpointed.

    `section` is `file` for a source file with row count drift, `counts` for the three row counts of
    a changed well, and `pair` for an old/new value pair. Header fields report only their first pair
    per disclosure; detail fields report every pair. `line` is the item's standalone text, and
    `entry` is the text shown under its well and disclosure subheadings.
    """
    items = _union_by_name(
        _file_items(comparison), _count_items(comparison), _pair_items(comparison)
    )
    line_sql = (
        "concat_ws(' ', 'Well ' || api_number, 'disclosure ' || upload_key) || entry"
    )
    return checkpoint(items.withColumn("line", expr(line_sql)).fillna({"n_copies": 1}))


def build_report_lines(
    comparison: Comparison, items: DataFrame, audits: DataFrame, created_at: str
) -> DataFrame:
    """Combine `items` with the preamble, headings and subheadings, sortable by `LINE_ORDER`.

    `audits` has one row per snapshot pair: its scope columns, `old_name`, `new_name` and
    `left_out`, an array of the input columns excluded from the comparison.
    """
    excluded_columns_line = format_string(
        "Columns not compared: %s", array_join("left_out", ", ")
    )
    preamble = array(
        lit(f"Audit report, created {created_at}"),
        format_string("Old input: %s", "old_name"),
        format_string("New input: %s", "new_name"),
        when(size("left_out") > 0, excluded_columns_line),
        lit("\n## Source files whose row count changed"),
    )
    lines_by_part = create_map(
        lit(_OPENING),
        array_compact(preamble),
        lit(_HEADINGS),
        string_array(_HEADING_LINES),
    )
    template_lines = audits.select(
        *comparison.scope, explode(lines_by_part).alias("part", "lines")
    ).selectExpr(*comparison.scope, "part", "posexplode(lines) AS (rank, line)")

    # Count items have no upload key, so they produce the well subheadings. Pair items produce the
    # disclosure subheadings.
    subheading_sql = (
        r"nvl2(upload_key, '  Disclosure ' || upload_key, '\n#### Well ' || api_number)"
    )
    subheadings = (
        items.filter("section <> 'file'")
        .selectExpr(
            *comparison.disclosure_key, f"{_WELLS} AS part", f"{subheading_sql} AS line"
        )
        .distinct()
    )
    field_order = array_position(
        string_array([*_ROW_COUNTS, *comparison.columns]), col("field")
    )
    body = items.withColumn("field_order", field_order).selectExpr(
        *comparison.disclosure_key,
        f"if(section = 'file', {_FILES}, {_WELLS}) AS part",
        "if(section = 'file', 0, field_order) AS rank",
        "if(n_copies > 1, format_string('%s (%d times)', entry, n_copies), entry) AS line",
    )
    return _union_by_name(template_lines, subheadings, body)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _quote_value(name: str) -> Column:
    """Quote a column's value so that empty strings and surrounding whitespace are visible."""
    return expr(f"""coalesce('"' || {name} || '"', '(none)')""")


def _file_items(comparison: Comparison) -> DataFrame:
    old_count_sql = "coalesce(string(n_old), '(new file)')"
    return find_row_count_drift(comparison).selectExpr(
        *comparison.scope,
        "'file' AS section",
        "raw_filename AS field",
        "string(n_old) AS old_value",
        "string(n_new) AS new_value",
        rf"format_string('%s\t%s -> %d rows', raw_filename, {old_count_sql}, n_new) AS entry",
    )


def _count_items(comparison: Comparison) -> DataFrame:
    stack_args = ", ".join(
        f"'{n}', string(n_{n}), '  {n} rows: ' || n_{n}" for n in _ROW_COUNTS
    )
    return well_row_counts(comparison).selectExpr(
        *comparison.well_key,
        "'counts' AS section",
        f"stack({len(_ROW_COUNTS)}, {stack_args}) AS (field, new_value, entry)",
    )


def _pair_items(comparison: Comparison) -> DataFrame:
    ingredient_suffix = format_string(
        " of ingredient %s", _quote_value("ingredient_key")
    )
    field_suffix = when(is_header_field(), "").otherwise(ingredient_suffix)
    values = _quote_value("old_value"), _quote_value("new_value")
    return (
        summarize_cell_diffs(comparison)
        .withColumn(
            "entry", format_string("    %s%s: %s -> %s", "field", field_suffix, *values)
        )
        .selectExpr(
            "* EXCEPT (ingredient_key, n_cells)",
            "n_cells n_copies",
            "'pair' AS section",
        )
    )
