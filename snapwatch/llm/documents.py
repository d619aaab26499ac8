"""Shared helpers for document tables, which have an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def doc_join_key() -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate ids.

    The key is never null and sorts by id with null ids last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def wrap_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct so `extra_columns` can be added without name collisions."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns from the `row` struct created by `wrap_rows`."""
    return wrapped_df.select("row.*")
