"""Column groups and table schemas for the registry.

A snapshot has one row per ingredient. A disclosure is keyed by well (`api_number`) and filing
(`upload_key`), both non-null. Header columns describe the disclosure and are repeated on each of
its rows; detail columns describe one ingredient.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DISCLOSURE_KEY = ("api_number", "upload_key")
ROW_KEY = (*DISCLOSURE_KEY, "ingredient_key")
DELIVERY_KEY = ("feed", "arrival_date")
# A download may be retried on the same day. Attempt numbers start at 1.
ATTEMPT_KEY = (*DELIVERY_KEY, "attempt")

# Sentinel that filers enter when they have no well number. It does not identify a well.
PLACEHOLDER_API_NUMBER = "00000000000000"

HEADER_COLUMNS = (
    "api_number",
    "upload_key",
    "job_start_date",
    "job_end_date",
    "operator_name",
    "well_name",
    "state_number",
    "state_name",
    "county_number",
    "county_name",
    "latitude",
    "longitude",
    "tvd",
    "total_base_water_volume",
    "total_base_non_water_volume",
    "federal_well",
    "indian_well",
)
DETAIL_COLUMNS = (
    "cas_number",
    "ingredient_name",
    "trade_name",
    "supplier_name",
    "purpose",
    "percent_of_job",
    "ingredient_mass",
    "ingredient_comment",
)
DATA_COLUMNS = (*HEADER_COLUMNS, "ingredient_key", *DETAIL_COLUMNS)

# Columns that are copied onto change events.
CARRIED_COLUMNS = ("operator_name", "job_end_date")

# Lineage columns, always excluded from comparisons.
PROVENANCE_COLUMNS = ("raw_filename", "snapshot_date", "loaded_on", *ATTEMPT_KEY)

EVENT_COLUMNS = (
    "api_number",
    "upload_key",
    "new_date",
    "type_of_diff",
    "fields_changed",
    "operator_name",
    "orig_date",
)

# The publisher's column names are CamelCase, with these acronyms in uppercase.
_ACRONYMS = ("api", "cas", "tvd")
PUBLISHED_NAMES = {
    "".join(
        word.upper() if word in _ACRONYMS else word.title() for word in name.split("_")
    ): name
    for name in DATA_COLUMNS
}

# The two values of an event's `type_of_diff`.
REMOVAL = "disclosure removed"
EDIT = "changes within disclosure"


def schema_of(*columns: str | tuple[str, DataType] | StructField) -> StructType:
    """Build a schema from fields, `(name, type)` pairs and bare names, which default to string."""
    fields = []
    for column in columns:
        if isinstance(column, str):
            column = (column, StringType())
        fields.append(
            column if isinstance(column, StructField) else StructField(*column)
        )
    return StructType(fields)


SNAPSHOT_ROWS_SCHEMA = schema_of(
    ("snapshot_date", DateType()), *DATA_COLUMNS, "raw_filename"
)
CHEM_RECORDS_SCHEMA = schema_of(
    ("snapshot_date", DateType()), "upload_key", "ingredient_key", "bg_cas"
)
UPLOAD_LEDGER_SCHEMA = schema_of(
    "upload_key", "date_added", ("num_records", LongType()), "weekly_report"
)
CHANGE_HISTORY_SCHEMA = schema_of(*EVENT_COLUMNS)
FEED_HISTORY_SCHEMA = schema_of("feed", *EVENT_COLUMNS)
LANDED_ARCHIVES_SCHEMA = schema_of(
    "feed",
    ("arrival_date", DateType()),
    ("landed_at", TimestampType()),
    ("content", BinaryType()),
)
ARRIVAL_LOG_SCHEMA = schema_of(
    ("arrival_id", LongType()),
    "feed",
    ("arrival_date", DateType()),
    ("n_bytes", LongType()),
    "digest",
)
ATTEMPT_SCHEMA = schema_of(
    "feed", ("arrival_date", DateType()), ("attempt", IntegerType())
)
# Raw fields of a CSV record that does not match its header, and unknown columns' values by name.
MALFORMED_FIELD = StructField("malformed", ArrayType(StringType()))
OTHER_CELLS_FIELD = StructField("other_cells", MapType(StringType(), StringType()))
COMPANY_LOOKUP_SCHEMA = schema_of("raw_name", "company")
CAS_LOOKUP_SCHEMA = schema_of("cas_number", "bg_cas", "category")

TABLE_SCHEMAS = {
    "snapshot_rows": SNAPSHOT_ROWS_SCHEMA,
    "chem_records": CHEM_RECORDS_SCHEMA,
    "upload_ledger": UPLOAD_LEDGER_SCHEMA,
    "change_history": CHANGE_HISTORY_SCHEMA,
    "landed_archives": LANDED_ARCHIVES_SCHEMA,
    "arrival_log": ARRIVAL_LOG_SCHEMA,
    "company_lookup": COMPANY_LOOKUP_SCHEMA,
    "cas_lookup": CAS_LOOKUP_SCHEMA,
}
LOOKUP_TABLES = ("company_lookup", "cas_lookup")
