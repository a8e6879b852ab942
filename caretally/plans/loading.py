"""Queries that load the ``reports`` table into a scratch store and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.measures import sum_measures
from caretally.jobs import loading
from caretally.operators.ingest import HALF_ROW_COLUMNS
from caretally.plans.parsing import (
    HALF_ROWS_SQL,
    MERGED_REPORTS_SQL,
    STRICT_HALF_ROWS_SQL,
)
from caretally.plans.sql_parts import TOTALS
from caretally.schemas import BUSINESS_COLUMNS
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table
from caretally.sources.store import Store


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_dir(spark, "store"))


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all saved reports, and return its unmerged half rows."""
    reports = read_table(spark, data_dir, "reports")
    store = _create_scratch_store(spark)
    loading.full_refresh(reports, read_table(spark, data_dir, "geo"), store)
    return store.facts.read().select(*HALF_ROW_COLUMNS)


REFRESHED_FACTS_SQL = HALF_ROWS_SQL


def load_and_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved reports and merge them into one row per municipality, subgroup and month."""
    reports = read_table(spark, data_dir, "reports")
    store = _create_scratch_store(spark)
    loading.load_and_consolidate(reports, read_table(spark, data_dir, "geo"), store)
    return store.facts.read().select(*BUSINESS_COLUMNS, "source_file")


CONSOLIDATED_FACTS_SQL = MERGED_REPORTS_SQL


def audited_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV reports in strict mode and return audit entries joined to per-file totals."""
    reports = read_table(spark, data_dir, "reports")
    store = _create_scratch_store(spark)
    loading.audited_csv_load(reports, read_table(spark, data_dir, "geo"), store)
    file_totals = store.facts.read().groupBy("source_file").agg(*sum_measures())
    return (
        store.audit.read().drop("audit_id", "load_id").join(file_totals, "source_file")
    )


# Excludes loaded_at, which depends on when the job runs.
AUDITED_FILES_SQL = f"""
SELECT source_file, measure, period, count(*) AS rows_loaded, {TOTALS}
FROM ({STRICT_HALF_ROWS_SQL}) WHERE source_file LIKE '%.csv' GROUP BY ALL
"""
