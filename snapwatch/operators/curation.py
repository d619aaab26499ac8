"""Map raw rows to curated records, denormalize them and reconcile the two."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    when,
)

from snapwatch.operators.ledger import first_seen_dates
from snapwatch.operators.running import preceding_rows_window
from snapwatch.operators.skew import KeyPartitioner, LookupTable, lookup
from snapwatch.schema import ATTEMPT_KEY, DATA_COLUMNS, DELIVERY_KEY
from snapwatch.session import run_concurrently, materialize_to_table

# Transforms raw delivery rows into records with the delivery key, `upload_key` and `bg_cas`.
Curation = Callable[[DataFrame], DataFrame]

_RECORD_COLUMNS = (*ATTEMPT_KEY, "upload_key", "ingredient_key", "bg_cas")
_INGREDIENT_KEY = ["upload_key", "ingredient_key"]


def as_filed(rows: DataFrame) -> DataFrame:
    """Use any non-empty `cas_number` as `bg_cas`. This is the default for uncurated feeds."""
    return rows.withColumn("bg_cas", nullif("cas_number", lit(""))).select(
        *_RECORD_COLUMNS
    )


def curation_from_lookup(cas_lookup: DataFrame) -> Curation:
    """Build a curation from the CAS lookup table, using the minimum `bg_cas` for duplicate keys."""
    cas_mapping = LookupTable(
        _min_by_key(cas_lookup, "cas_number", "bg_cas"), ["cas_number"]
    )
    return lambda rows: cas_mapping.join(rows, "left", rescan=True).select(
        *_RECORD_COLUMNS
    )


def curation_from_records(records: DataFrame) -> Curation:
    """Build a curation from externally curated `records`, joined on `feed` and `arrival_date`."""

    def get_delivery_records(rows: DataFrame) -> DataFrame:
        deliveries = rows.groupBy(*DELIVERY_KEY).agg(F.max("attempt").alias("attempt"))
        return lookup(records, deliveries, DELIVERY_KEY, rescan=True)

    return get_delivery_records


def analysis_set(
    snapshot: DataFrame,
    records: DataFrame,
    cas_lookup: DataFrame,
    company_lookup: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Enrich each snapshot row with its curated chemical, companies and first-seen date.

    `bg_cas` is set only if all `records` for the row's upload and ingredient have the same value.
    The other tables are deduplicated by join key first, so the joins preserve the row count. The
    lookup tables are joined last to avoid widening the rows before the shuffle.
    """
    companies = _min_by_key(company_lookup, "raw_name", "company")
    dimensions = [
        _min_by_key(cas_lookup, "cas_number", "category").toDF(
            "cas_number", "cas_category"
        ),
        companies.toDF("operator_name", "operator_company"),
        companies.toDF("supplier_name", "supplier_company"),
    ]
    rows, *lookup_tables = run_concurrently(
        snapshot.sparkSession,
        lambda: _with_cas_and_first_seen(
            snapshot.select(*DATA_COLUMNS), records, ledger
        ),
        *(
            lambda table=table: LookupTable(table.dropna(), table.columns[:-1])
            for table in dimensions
        ),
    )
    for table in lookup_tables:
        rows = table.join(
            rows if table.is_small else materialize_to_table(rows), "left", rescan=True
        )
    added_columns = (
        "bg_cas",
        "cas_category",
        "operator_company",
        "supplier_company",
        "first_seen",
    )
    return rows.select(*DATA_COLUMNS, *added_columns)


def curation_gaps(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Find uploads whose curated ingredients differ from the raw ones on each snapshot date.

    An upload is `orphaned` if it has no raw rows and `mismatched` if it has both raw rows and
    curated records. With no records, it is `delayed` if curated later (on `curated_on`) and
    `missing` otherwise. Both sides are unioned and aggregated rather than joined, so skewed
    uploads benefit from map-side aggregation.
    """
    group_columns = ["snapshot_date", "upload_key"]
    later_dates_window = preceding_rows_window(["upload_key"], [desc("snapshot_date")])
    curated_on = F.min(when(col("n_curated") > 0, col("snapshot_date"))).over(
        later_dates_window
    )
    status = (
        when(col("n_raw") == 0, "orphaned")
        .when(col("n_curated") > 0, "mismatched")
        .when(isnotnull("curated_on"), "delayed")
        .otherwise("missing")
    )
    return (
        snapshots.select(*group_columns, "ingredient_key", lit(True).alias("is_raw"))
        .union(records.select(*group_columns, "ingredient_key", lit(False)))
        .filter(isnotnull("upload_key"))
        .groupBy(*group_columns, "ingredient_key")
        .agg(expr("count_if(is_raw) AS raw"), expr("count_if(NOT is_raw) AS curated"))
        .groupBy(*group_columns)
        .agg(
            F.sum("raw").alias("n_raw"),
            F.sum("curated").alias("n_curated"),
            F.sum(least("raw", "curated")).alias("n_matched"),
        )
        .withColumn("curated_on", curated_on)
        .filter("n_matched < greatest(n_raw, n_curated)")
        .select(
            *group_columns,
            status.alias("status"),
            "n_raw",
            "n_curated",
            "n_matched",
            "curated_on",
        )
    )


def _with_cas_and_first_seen(
    rows: DataFrame, records: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add `bg_cas` and `first_seen` in one shuffle by upload. Both sources scale with `rows`.

    Rows are matched to records with a window. A join would add a shuffle by ingredient and scatter
    each upload's rows across partitions, which hurts compression. Only hot keys use that join.
    """
    records = records.dropna(subset=_INGREDIENT_KEY).selectExpr(
        *_INGREDIENT_KEY, "bg_cas", "bg_cas IS NULL AS unnamed"
    )
    combined = rows.unionByName(records, allowMissingColumns=True)
    partitioner = KeyPartitioner(combined, ["upload_key"])
    cas_aggs = {
        "lowest": F.min("bg_cas"),
        "highest": F.max("bg_cas"),
        "has_null": F.max("unnamed"),
    }
    resolved_cas = expr("if(lowest = highest AND NOT has_null, lowest, NULL) AS bg_cas")

    ingredient_window = Window.partitionBy(*_INGREDIENT_KEY)
    non_hot_rows = (
        partitioner.light(combined)
        .withColumns(
            {name: agg.over(ingredient_window) for name, agg in cas_aggs.items()}
        )
        .filter(isnull("unnamed"))
        .select(*rows.columns, resolved_cas)
        .join(
            partitioner.light(first_seen_dates(ledger)).hint("merge"),
            "upload_key",
            "left",
        )
    )
    if partitioner.hot is None:
        return non_hot_rows
    chemicals = (
        records.filter(partitioner.hot)
        .groupBy(*_INGREDIENT_KEY)
        .agg(*(agg.alias(name) for name, agg in cas_aggs.items()))
        .select(*_INGREDIENT_KEY, resolved_cas)
    )
    hot_rows = lookup(
        rows.filter(partitioner.hot), chemicals, _INGREDIENT_KEY, "left", rescan=True
    )
    first_seen = broadcast(first_seen_dates(ledger.filter(partitioner.hot)))
    return non_hot_rows.unionByName(hot_rows.join(first_seen, "upload_key", "left"))


def _min_by_key(df: DataFrame, key_column: str, value_column: str) -> DataFrame:
    return df.groupBy(key_column).agg(F.min(value_column).alias(value_column))
