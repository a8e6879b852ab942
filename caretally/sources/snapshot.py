"""A lightweight fallback for the fact table: a row sample, plus KPIs computed from the full table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caretally.operators.filters import SELECT_ALL, Selection, filter_in
from caretally.operators.kpis import KPI_COLUMNS, kpi_summary
from caretally.operators.sampling import sample_rows
from caretally.schemas import FACTS_SCHEMA, TOTAL
from caretally.sources.store import find_facts
from caretally.sources.table import Table

SAMPLE_SIZE = 10_000

KPI_SCHEMA = StructType(
    [
        StructField(name, TOTAL if name == "total_amount" else LongType())
        for name in KPI_COLUMNS
    ]
)


class Snapshot:
    """The sample and KPI tables of a lightweight store."""

    def __init__(self, spark: SparkSession, location: str):
        self.sample = Table(spark, f"{location}/sample", FACTS_SCHEMA)
        self.kpis = Table(spark, f"{location}/kpis", KPI_SCHEMA)

    def publish(self, facts: DataFrame, sample_size: int = SAMPLE_SIZE) -> None:
        """Write the KPIs for all facts, then a uniform sample of the facts."""
        self.kpis.replace(kpi_summary(facts))
        self.sample.replace(sample_rows(facts, sample_size))


class ServedFacts(NamedTuple):
    """Fact rows and their source: the 'full' table or a 'sample'."""

    rows: DataFrame
    served_from: str


def read_facts(
    spark: SparkSession, location: str, fallback: str | None = None
) -> ServedFacts:
    """Read the full fact table if it exists, otherwise the snapshot at ``fallback``."""
    facts = find_facts(spark, location)
    if facts is not None:
        return ServedFacts(facts, "full")
    if fallback is None:
        raise FileNotFoundError(f"There is no fact table at {location}.")
    sample = Snapshot(spark, fallback).sample
    if not sample.exists():
        raise FileNotFoundError(
            f"There is no fact table at {location} nor a sample at {fallback}."
        )
    return ServedFacts(sample.read(), "sample")


def serve_kpis(
    spark: SparkSession,
    location: str,
    fallback: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the KPIs for a selection, along with the source they were served from.

    A snapshot's precomputed KPIs cover the whole table, so they are used only for unfiltered
    requests. All other requests are computed from the available rows.
    """
    facts, served_from = read_facts(spark, location, fallback)
    kpi_table = Snapshot(spark, fallback).kpis if served_from == "sample" else None
    if kpi_table and kpi_table.exists() and not selection.restrictions():
        kpis = kpi_table.read()
    else:
        kpis = kpi_summary(filter_in(facts, selection))
    return kpis.select(
        F.lit(served_from).alias("served_from"),
        facts.agg(F.count("*")).scalar().alias("rows_available"),
        *KPI_COLUMNS,
    )
