"""Publish a clean fact table and a quarantine table of rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretally.operators.curation import CLEAN, merge_by_code, with_status
from caretally.schemas import BUSINESS_FIELDS, FACTS_SCHEMA
from caretally.sources.table import Table


def open_clean_table(spark: SparkSession, location: str) -> Table:
    """Open the clean fact table, which has one row per code, subgroup and period."""
    schema = StructType([FACTS_SCHEMA["fact_id"], *BUSINESS_FIELDS]).add(
        "n_rows", "long"
    )
    return Table(spark, f"{location}/clean", schema, by_period=True)


def open_quarantine_table(spark: SparkSession, location: str) -> Table:
    """Open the table of rows with an unresolved period or geography. ``status`` holds the reason."""
    schema = (
        StructType([FACTS_SCHEMA["fact_id"], *BUSINESS_FIELDS])
        .toNullable()
        .add("status", "string")
    )
    return Table(spark, f"{location}/quarantined_facts", schema)


def curate_facts(facts: DataFrame, geo: DataFrame, location: str) -> None:
    """Rebuild the clean and quarantine tables at ``location`` without modifying the source facts."""
    spark = facts.sparkSession
    validated_facts = with_status(facts, geo)
    is_clean = F.col("status") == CLEAN
    open_quarantine_table(spark, location).replace(
        validated_facts.filter(~is_clean).hint("rebalance")
    )
    open_clean_table(spark, location).replace(
        merge_by_code(validated_facts.filter(is_clean), geo), clustered=True
    )
