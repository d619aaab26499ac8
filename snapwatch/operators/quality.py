"""Data quality checks on snapshots: keys, headers, missing values and uncurated values."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from snapwatch.functions.aggregates import nulls_last_struct, sum_or_zero
from snapwatch.functions.hashing import row_hash
from snapwatch.functions.text import literal, quoted
from snapwatch.operators.comparison import Comparison
from snapwatch.operators.series import (
    data_columns,
    with_row_hash,
    split_into_batches,
    filter_keyed_rows,
)
from snapwatch.operators.skew import lookup
from snapwatch.schema import DISCLOSURE_KEY, HEADER_COLUMNS, ROW_KEY

_COLUMNS_PER_PROFILE = 7


def has_missing_key() -> Column:
    """Return whether a row has a null well number or upload key. Audits skip such rows."""
    return isnull("api_number") | isnull("upload_key")


def check_key_integrity(snapshots: DataFrame) -> DataFrame:
    """Count, per snapshot, the rows an audit would skip and the keys that would make it ambiguous.

    A single scan is rolled up in stages: by distinct row, row key, disclosure, upload and date.
    """

    def sum_columns(names: Iterable[str]) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    count_columns = (
        "n_rows",
        "n_keyless",
        "n_null_row_keys",
        "n_extra_copies",
        "n_ambiguous_keys",
    )
    is_ambiguous = (
        ~has_missing_key() & isnotnull("ingredient_key") & (col("n_variants") > 1)
    )
    return (
        with_row_hash(snapshots)
        .groupBy("snapshot_date", *ROW_KEY, "row_hash")
        .agg(count("*").alias("n"))
        .groupBy("snapshot_date", *ROW_KEY)
        .agg(F.sum("n").alias("n"), count("*").alias("n_variants"))
        .groupBy("snapshot_date", *DISCLOSURE_KEY)
        .agg(
            sum_or_zero("n").alias("n_rows"),
            sum_or_zero("n", where=has_missing_key()).alias("n_keyless"),
            sum_or_zero("n", where=isnull("ingredient_key")).alias("n_null_row_keys"),
            sum_or_zero(col("n") - col("n_variants")).alias("n_extra_copies"),
            count_if(is_ambiguous).alias("n_ambiguous_keys"),
        )
        .groupBy("snapshot_date", "upload_key")
        .agg(*sum_columns(count_columns), count_if(~has_missing_key()).alias("n_wells"))
        .groupBy("snapshot_date")
        .agg(
            *sum_columns(count_columns),
            count_if(col("n_wells") > 1).alias("n_shared_uploads"),
        )
    )


def find_header_conflicts(snapshot: DataFrame) -> DataFrame:
    """Find header fields with conflicting values within a disclosure, and the most frequent value.

    A first pass on hashes finds the few conflicting disclosures, so only their values are counted.
    """
    fields = [name for name in HEADER_COLUMNS if name not in DISCLOSURE_KEY]
    rows = filter_keyed_rows(snapshot).select(*HEADER_COLUMNS)
    conflicting_keys = (
        rows.select(*DISCLOSURE_KEY, row_hash(fields)["high"].alias("header_hash"))
        .groupBy(*DISCLOSURE_KEY)
        .agg((F.min("header_hash") != F.max("header_hash")).alias("in_conflict"))
        .filter("in_conflict")
    )
    return (
        lookup(rows, conflicting_keys, DISCLOSURE_KEY, "left_semi", rescan=True)
        .unpivot(list(DISCLOSURE_KEY), fields, "field", "value")
        .groupBy(*DISCLOSURE_KEY, "field", "value")
        .agg(count("*").alias("n"), (-count("*")).alias("rarity"))
        .groupBy(*DISCLOSURE_KEY, "field")
        .agg(
            count("*").alias("n_values"),
            F.min(nulls_last_struct("rarity", "value"))["value"].alias("main_value"),
            (F.sum("n") - F.max("n")).alias("n_other_rows"),
        )
        .filter(col("n_values") > 1)
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Count null, blank and padded values per snapshot and column.

    `missing_change` is the change in the null and blank count since the previous snapshot.
    """

    def build_profile_sql(name: str) -> str:
        column = quoted(name)
        return f"""struct(
            {literal(name)} AS field,
            count(*) AS n_rows,
            count(*) - count({column}) AS n_null,
            sum(if({column} = '', 1, 0)) AS n_blank,
            sum(if(startswith({column}, ' ') OR endswith({column}, ' '), 1, 0)) AS n_padded,
            bigint(max(length({column}))) AS max_length)"""

    # Spark skips whole-stage codegen for aggregations with over 100 values, so batch the columns.
    batch_profiles = (
        snapshots.groupBy("snapshot_date")
        .agg(expr(f"array({', '.join(map(build_profile_sql, names))}) AS profiles"))
        .select("snapshot_date", inline("profiles"))
        for names in split_into_batches(data_columns(snapshots), _COLUMNS_PER_PROFILE)
    )
    n_missing = col("n_null") + col("n_blank")
    previous_n_missing = lag(n_missing).over(
        Window.partitionBy("field").orderBy("snapshot_date")
    )
    return reduce(DataFrame.union, batch_profiles).withColumn(
        "missing_change", n_missing - previous_n_missing
    )


def find_uncurated_values(
    comparison: Comparison, cas_lookup: DataFrame, company_lookup: DataFrame
) -> DataFrame:
    """Find CAS numbers and company names in the new snapshot that are not in the lookup tables."""
    company_fields = ["operator_name", "supplier_name"]
    known_values = (
        cas_lookup.select(lit("cas_number"), "cas_number")
        .union(company_lookup.select(explode(lit(company_fields)), "raw_name"))
        .toDF("field", "raw_value")
        .distinct()
    )
    raw_values = comparison.rows.unpivot(
        [*comparison.scope, "is_new", "upload_key"],
        ["cas_number", *company_fields],
        "field",
        "raw_value",
    ).filter(col("raw_value") != "")
    in_new_snapshot = col("is_new")
    return (
        lookup(
            raw_values, known_values, ["field", "raw_value"], "left_anti", rescan=True
        )
        .groupBy(*comparison.scope, "field", "raw_value")
        .agg(
            count_if(in_new_snapshot).alias("n_rows"),
            count_distinct(when(in_new_snapshot, col("upload_key"))).alias("n_uploads"),
            bool_and(in_new_snapshot).alias("is_new"),
        )
        .filter(col("n_rows") > 0)
    )
