"""Builders for small synthetic input tables, so tests specify only the values they care about."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caretally.schemas import INPUT_SCHEMAS

NOON = datetime(2025, 3, 1, 12)

GEO = [
    {"prefix": "2", "state": "", "region": "North"},
    {"prefix": "22", "state": "NA", "region": "North"},
    {"prefix": "3", "state": "", "region": "Coast"},
    {"prefix": "35", "state": "CA", "region": "Coast"},
    {"prefix": "43", "state": "SA", "region": "South"},
]

_FACT_DEFAULTS = {
    "municipality": "Vila Alta",
    "municipality_code": "220001",
    "state": "NA",
    "region": "North",
    "subgroup": "1101 Visits",
    "period": "2025-01",
    "quantity": 0,
    "amount": 0,
    "loaded_at": NOON,
}
_FILE_DEFAULTS = {
    "load_id": 1,
    "source_file": "a.csv",
    "measure": "quantity",
    "period": "2025-01",
}
_DEFAULTS = {
    "facts": _FACT_DEFAULTS,
    "half_rows": _FACT_DEFAULTS | _FILE_DEFAULTS,
    "load_audit": _FILE_DEFAULTS | {"loaded_at": NOON},
    "reports": {"feed_id": 1, "saved_at": NOON, "source_file": "qtd_Jan-2025.csv"},
    "responses": _FILE_DEFAULTS
    | {"feed_id": 1, "attempt": 1, "fetched_at": NOON, "http_status": 200},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table, filling in defaults and sequential IDs."""
    schema = INPUT_SCHEMAS[name]
    records = [
        {schema.names[0]: row_id} | _DEFAULTS.get(name, {}) | row
        for row_id, row in enumerate(rows, start=1)
    ]
    for row in records:
        if row.get("amount") is not None:
            row["amount"] = Decimal(str(row["amount"]))
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_report_text(
    *lines: str, header: str = '"Município";"1101 Visits";"1202 Tests";"Total"'
) -> str:
    """Build a report from a header and lines, padding the title so it is long enough to load."""
    return "\n".join(["Outpatient care by place " + "=" * 80, header, *lines]) + "\n"


def make_report_page(*lines: str) -> bytes:
    """Wrap a report in a Latin-1 HTML page, padded to pass the minimum response size check."""
    return f"<html><pre>{make_report_text(*lines)}</pre>{' ' * 5000}</html>".encode(
        "latin-1"
    )


class DataFrameBuilder:
    """Builds DataFrames for the input tables: ``make.facts({"quantity": 3}, ...)``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str, rows) -> DataFrame:
        schema = INPUT_SCHEMAS[name].toNullable()
        return self.spark.createDataFrame(make_arrow_table(name, list(rows)), schema)

    def facts(self, *rows: dict) -> DataFrame:
        return self.table("facts", rows)

    def quantities(self, *values: int | None, **common_fields) -> DataFrame:
        return self.facts(*[{"quantity": value, **common_fields} for value in values])

    def half_rows(self, *rows: dict) -> DataFrame:
        return self.table("half_rows", rows)

    def responses(self, *rows: dict) -> DataFrame:
        return self.table("responses", rows)

    def reports(self, files: dict[str, str]) -> DataFrame:
        rows = [
            {"source_file": name, "content": content} for name, content in files.items()
        ]
        return self.table("reports", rows)

    def geo(self) -> DataFrame:
        return self.table("geo", GEO)

    def column(self, name: str, values) -> DataFrame:
        return self.spark.createDataFrame(pa.table({name: list(values)}))
