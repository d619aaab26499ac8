"""Entity resolution for well numbers and operator names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from snapwatch.operators.components import find_connected_components
from snapwatch.operators.series import filter_keyed_rows
from snapwatch.schema import DISCLOSURE_KEY
from snapwatch.session import checkpoint


def group_linked_wells(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Group well numbers that have ever shared an upload key.

    Blank keys and the all-zero placeholder well number are excluded because they identify nothing.
    """
    edges = (
        snapshots.select(*DISCLOSURE_KEY)
        .union(history.select(*DISCLOSURE_KEY))
        .filter(col("api_number").rlike("[^0]") & (col("upload_key") != ""))
    )
    return find_connected_components(edges.toDF("node", "link")).toDF(
        "api_number", "group_id", "group_size"
    )


def group_linked_operators(
    snapshots: DataFrame, company_lookup: DataFrame
) -> DataFrame:
    """Assign every operator name to a group of names linked by a disclosure or curated company."""
    operator_disclosures = checkpoint(
        snapshots.filter(col("operator_name") != "")
        .select(col("operator_name").alias("node"), *DISCLOSURE_KEY)
        .distinct()
    )
    nodes = operator_disclosures.select("node").distinct()
    disclosure_edges = filter_keyed_rows(operator_disclosures).select(
        "node", array(*DISCLOSURE_KEY).alias("link")
    )
    company_edges = (
        company_lookup.filter(col("company") != "")
        .select(col("raw_name").alias("node"), array("company").alias("link"))
        .join(nodes, "node", "left_semi")
    )
    return nodes.join(
        find_connected_components(disclosure_edges.union(company_edges)), "node", "left"
    ).select(
        col("node").alias("operator_name"),
        coalesce("root", "node").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
