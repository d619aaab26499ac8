"""String expressions for registry data: field lists and numbers as entered by filers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

# Appended to every name in an event's `fields_changed`, including the last.
FIELD_SEPARATOR = "; "

_PLAIN_DECIMAL = r"\A(-?)([0-9]+)(?:\.([0-9]+))?\z"
_VOLUME = r"\A[0-9]{1,15}(\.[0-9]{1,2})?\z"


def quoted(name: str) -> str:
    """Quote a column name for use as an identifier in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Escape and quote a string for use as a literal in a SQL expression."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal that is typed `array<string>` even when empty."""
    return expr(f"cast(array({', '.join(map(literal, values))}) AS array<string>)")


def is_empty(name: str) -> Column:
    """Return whether the column value is null or `''`."""
    return isnull(name) | (col(name) == "")


def format_field_list(field_names: Column) -> Column:
    """Format an array of column names as `fields_changed`: sorted, each followed by `'; '`."""
    return array_join(array_append(sort_array(field_names), ""), FIELD_SEPARATOR)


def parse_field_list(name: str) -> Column:
    """Parse a `fields_changed` string into distinct column names. Null yields an empty array."""
    field_names = split(trim(coalesce(name, lit(""))), " *; *")
    return array_remove(array_distinct(field_names), "")


def rename_fields(name: str, name_mapping: Mapping[str, str]) -> Column:
    """Rename the columns listed in a `fields_changed` string, preserving all other characters."""
    lookup = map_from_arrays(
        string_array(name_mapping), string_array(name_mapping.values())
    )

    def rename_field(field: Column) -> Column:
        return coalesce(replace(field, trim(field), lookup[trim(field)]), field)

    return array_join(transform(split(name, ";"), rename_field), ";")


def canonical_decimal(name: str) -> Column:
    """Normalize plain decimal strings of any length so equal values match; null for other text."""
    sign, integer, fraction = (
        regexp_extract(name, _PLAIN_DECIMAL, group) for group in (1, 2, 3)
    )
    digits = btrim(concat(integer, lit("."), fraction), lit("0"))
    normalized = when(digits == ".", "0").otherwise(concat(sign, digits))
    return when(col(name).rlike(_PLAIN_DECIMAL), normalized)


def parse_volume(name: str) -> Column:
    """Parse gallons with up to 15 integer digits and 2 decimal places; null for other text."""
    volume_str = col(name)
    return when(volume_str.rlike(_VOLUME), volume_str.try_cast("decimal(17,2)"))
