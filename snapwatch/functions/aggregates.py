"""Selection and sum aggregates that, unlike window functions, support map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when


def nulls_last_struct(*col_names: str) -> Column:
    """Build a sort key struct whose `min` is the first row ordered by the columns, nulls last."""
    fields = (
        f"isnull({col_name}) AS no_{col_name}, {col_name}" for col_name in col_names
    )
    return expr(f"struct({', '.join(fields)})")


def first_non_null(col_name: str, by: str, where: Column | None = None) -> Column:
    """Return a column's first non-null value, ordered by `by` with nulls last, then by value."""
    condition = isnotnull(col_name) if where is None else isnotnull(col_name) & where
    return F.min(when(condition, nulls_last_struct(by, col_name)))[col_name]


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`, returning 0 instead of null for no values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
