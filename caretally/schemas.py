"""The data model: explicit schemas and the column groups used by jobs.

A *fact* holds the approved quantity and amount for one procedure subgroup, municipality and month.
Each report contains a single measure, so parsing yields *half rows*, which are merged into facts.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QUANTITY = "quantity"
AMOUNT = "amount"
MEASURES = (QUANTITY, AMOUNT)

# Placeholder for a period or measure that cannot be parsed from the file name.
UNKNOWN = "unknown"

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# The grain of the fact table. Municipality names alone are not unique across states.
FACT_KEY = ("municipality_code", "municipality", "subgroup", "period")
NAME_KEY = ("municipality", "subgroup", "period")

# Identifies one file within one load. The audit table has an entry for each.
FILE_LOAD_KEY = ("load_id", "source_file")
AUDIT_KEY = (*FILE_LOAD_KEY, "measure", "period")

BUSINESS_FIELDS = (
    StructField("municipality", StringType(), False),
    StructField("municipality_code", StringType()),
    StructField("state", StringType()),
    StructField("region", StringType()),
    StructField("subgroup", StringType(), False),
    StructField("period", StringType(), False),
    StructField(QUANTITY, LongType()),
    StructField(AMOUNT, MONEY),
)
BUSINESS_COLUMNS = tuple(field.name for field in BUSINESS_FIELDS)

FACTS_SCHEMA = StructType(
    [
        StructField("fact_id", LongType(), False),
        *BUSINESS_FIELDS,
        StructField("loaded_at", TimestampNTZType()),
    ]
)

HALF_ROWS_SCHEMA = StructType(
    [
        StructField("half_id", LongType(), False),
        StructField("load_id", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("measure", StringType(), False),
        *BUSINESS_FIELDS,
        StructField("loaded_at", TimestampNTZType(), False),
    ]
)

# The fact table as persisted in a store. Imported rows are identified by fact_id, parsed rows by
# their position in the source report. revised_in is the last load that overwrote one of the row's
# measures, and imported_load is the row's original load_id before import.
STORED_FACTS_SCHEMA = StructType(
    [
        StructField("fact_id", LongType()),
        *BUSINESS_FIELDS,
        StructField("loaded_at", TimestampNTZType()),
        StructField("load_id", LongType(), False),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("col_no", IntegerType()),
        StructField("measure", StringType()),
        StructField("revised_in", LongType()),
        StructField("imported_load", LongType()),
    ]
)
ARRIVAL_ORDER = ("load_id", "fact_id", "source_file", "line_no", "col_no")

LOAD_AUDIT_SCHEMA = StructType(
    [
        StructField("audit_id", LongType(), False),
        StructField("load_id", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("measure", StringType(), False),
        StructField("period", StringType(), False),
        StructField("rows_loaded", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

REJECTED_FILES_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("reason", StringType(), False),
        StructField("load_id", LongType()),
    ]
)

# A report file that yields rows, with the columns that identify which report it is a version of.
REPORT_VERSIONS_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("feed_id", LongType(), False),
        StructField("measure", StringType(), False),
        StructField("period", StringType(), False),
        StructField("saved_at", TimestampNTZType(), False),
    ]
)
SUPERSEDED_FILES_SCHEMA = StructType([REPORT_VERSIONS_SCHEMA["source_file"]])

REPORTS_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("feed_id", LongType(), False),
        StructField("saved_at", TimestampNTZType(), False),
        StructField("content", StringType(), False),
    ]
)

RESPONSES_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("feed_id", LongType(), False),
        StructField("measure", StringType(), False),
        StructField("period", StringType(), False),
        StructField("attempt", IntegerType(), False),
        StructField("fetched_at", TimestampNTZType(), False),
        StructField("http_status", IntegerType()),
        StructField("body", BinaryType()),
    ]
)

POPULATIONS_SCHEMA = StructType(
    [
        StructField("municipality_code", StringType(), False),
        StructField("estimate_year", IntegerType(), False),
        StructField("population", LongType()),
        StructField("published_on", DateType(), False),
    ]
)

GEO_SCHEMA = StructType(
    [
        StructField("prefix", StringType(), False),
        StructField("state", StringType(), False),
        StructField("region", StringType(), False),
    ]
)

INPUT_SCHEMAS = {
    "facts": FACTS_SCHEMA,
    "half_rows": HALF_ROWS_SCHEMA,
    "load_audit": LOAD_AUDIT_SCHEMA,
    "reports": REPORTS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "populations": POPULATIONS_SCHEMA,
    "geo": GEO_SCHEMA,
}
