"""Queries that merge, revise and repair facts. Those that modify a table use a scratch copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import count_and_sum_measures
from caretally.jobs import maintenance, withdrawal
from caretally.operators import geography, history, merge
from caretally.operators.dealing import estimate_row_tasks
from caretally.operators.scaling import shuffle_join_null_safe
from caretally.plans.quality import AUDIT_PROBLEMS_SQL
from caretally.plans.sql_parts import (
    BUSINESS_COLUMNS_SQL,
    KEY_COLUMNS_SQL,
    REPORTED_VALUES,
    TOTALS,
    merged_sql,
)
from caretally.schemas import BUSINESS_COLUMNS, FACT_KEY, MEASURES
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table
from caretally.sources.store import Store

RECENT_PERIODS = ("2025-11", "2025-12", "2026-01")


def _copy_to_store(
    spark: SparkSession, data_dir: str, table_name: str, merged: bool = False
) -> Store:
    store = Store(spark, new_scratch_dir(spark, "store"))
    maintenance.reload_facts(read_table(spark, data_dir, table_name), store, merged)
    return store


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and populate a store, rerun setup, and return row counts for its tables and views."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    maintenance.setup_store(store)
    maintenance.append_facts(read_table(spark, data_dir, "facts"), store)
    store.audit.append(read_table(spark, data_dir, "load_audit"))
    maintenance.setup_store(store)
    return store.describe()


STORE_CONTENTS_SQL = """
SELECT 'facts' AS name, 'table' AS kind, count(*) AS n_rows FROM facts
UNION ALL SELECT 'load_audit', 'table', count(*) FROM load_audit
UNION ALL SELECT 'state_period_summary', 'view', count(DISTINCT (state, region, period)) FROM facts
UNION ALL SELECT 'region_period_summary', 'view', count(DISTINCT (region, period)) FROM facts
"""


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append half rows to the facts without merging, and aggregate old and new rows by month."""
    store = _copy_to_store(spark, data_dir, "facts")
    load_id = maintenance.append_facts(read_table(spark, data_dir, "half_rows"), store)
    is_appended = (F.col("load_id") == load_id).alias("appended")
    return (
        store.facts.read().groupBy("period", is_appended).agg(*count_and_sum_measures())
    )


APPENDED_TOTALS_SQL = f"""
SELECT period, half_id IS NOT NULL AS appended, count(*) AS n_rows, {TOTALS}
FROM (FROM facts UNION ALL BY NAME FROM half_rows) GROUP BY ALL
"""


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored half rows into one row per key, giving precedence to the earliest load."""
    store = _copy_to_store(spark, data_dir, "half_rows")
    maintenance.merge_facts(store)
    return store.facts.read().select(
        F.col("fact_id").alias("half_id"), *BUSINESS_COLUMNS
    )


MERGED_HALF_ROWS_SQL = f"SELECT half_id, {BUSINESS_COLUMNS_SQL} FROM ({merged_sql('half_rows', 'half_id')})"


def append_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge half rows into the facts, filling missing values without overwriting existing ones."""
    store = _copy_to_store(spark, data_dir, "facts")
    load_id = maintenance.append_and_merge(
        read_table(spark, data_dir, "half_rows"), store
    )
    is_new = (F.col("load_id") == load_id).alias("is_new")
    return store.facts.read().select(*BUSINESS_COLUMNS, is_new)


APPENDED_AND_MERGED_SQL = f"""
SELECT {BUSINESS_COLUMNS_SQL}, fact_id IS NULL AS is_new
FROM ({merged_sql("(FROM facts UNION ALL BY NAME FROM half_rows)", "fact_id NULLS LAST, half_id")})
"""


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert half rows into the merged facts and label each row inserted, updated or unchanged."""
    store = _copy_to_store(spark, data_dir, "facts", merged=True)
    load_id = maintenance.upsert_revisions(
        read_table(spark, data_dir, "half_rows"), store
    )
    action = (
        F.when(F.col("load_id") == load_id, "inserted")
        .when(F.col("revised_in") == load_id, "updated")
        .otherwise("unchanged")
    )
    return store.facts.read().select(*BUSINESS_COLUMNS, action.alias("action"))


REVISED_FACTS_SQL = f"""
WITH target AS (SELECT {BUSINESS_COLUMNS_SQL} FROM ({merged_sql("facts", "fact_id")})),
changes AS (SELECT * EXCLUDE (quantity, amount) FROM {REPORTED_VALUES}),
keys AS (
    SELECT {KEY_COLUMNS_SQL}, max(quantity) AS old_quantity, max(amount) AS old_amount,
           first(state ORDER BY half_id NULLS FIRST) AS state,
           first(region ORDER BY half_id NULLS FIRST) AS region,
           first(value ORDER BY loaded_at DESC, half_id)
               FILTER (measure = 'quantity') AS new_quantity,
           first(value ORDER BY loaded_at DESC, half_id)
               FILTER (measure = 'amount') AS new_amount
    FROM (FROM target UNION ALL BY NAME FROM changes) GROUP BY ALL)
SELECT municipality, municipality_code, state, region, subgroup, period,
       coalesce(new_quantity, old_quantity, 0)::BIGINT AS quantity,
       coalesce(new_amount, old_amount, 0)::DECIMAL(18,2) AS amount,
       CASE WHEN old_quantity IS NULL THEN 'inserted'
            WHEN quantity <> old_quantity OR amount <> old_amount THEN 'updated'
            ELSE 'unchanged' END AS action
FROM keys
"""


def reload_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last three months with new data and compare monthly counts before and after."""
    store = _copy_to_store(spark, data_dir, "facts")
    counts_before = (
        store.facts.read().groupBy("period").agg(F.count("*").alias("rows_before"))
    )
    half_rows = read_table(spark, data_dir, "half_rows")
    load_id = maintenance.reload_periods(half_rows, store, RECENT_PERIODS)
    return (
        store.facts.read()
        .groupBy("period", (F.col("load_id") == load_id).alias("replaced"))
        .agg(*count_and_sum_measures())
        .join(counts_before, "period", "left")
        .fillna(0, "rows_before")
        .select(
            "period",
            "replaced",
            "rows_before",
            "n_rows",
            "total_quantity",
            "total_amount",
        )
    )


RELOADED_PERIODS_SQL = f"""
WITH fresh AS (FROM ({MERGED_HALF_ROWS_SQL}) WHERE period IN {RECENT_PERIODS}),
after AS (
    SELECT period, half_id IS NOT NULL AS replaced, count(*) AS n_rows, {TOTALS}
    FROM (FROM fresh UNION ALL BY NAME FROM facts ANTI JOIN fresh USING (period)) GROUP BY ALL)
SELECT period, replaced, (SELECT count(*) FROM facts WHERE period = after.period) AS rows_before,
       n_rows, total_quantity, total_amount
FROM after
"""


def withdraw_faulty_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back merged file loads that fail audit reconciliation and report the change per key."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    store.create()
    store.keep_half_rows()
    maintenance.append_and_merge(read_table(spark, data_dir, "half_rows"), store)
    store.audit.append(read_table(spark, data_dir, "load_audit"))
    old_measure_cols = [f"old_{measure}" for measure in MEASURES]
    facts_before = (
        store.facts.read()
        .select(*FACT_KEY, *MEASURES)
        .toDF(*FACT_KEY, *old_measure_cols)
    )

    withdrawal.roll_back_loads(withdrawal.find_mismatched_loads(store), store)
    action = (
        F.when(F.col("load_id").isNull(), "removed")
        .when(F.struct(*MEASURES) == F.struct(*old_measure_cols), "unchanged")
        .otherwise("changed")
    )
    joined = shuffle_join_null_safe(
        facts_before,
        store.facts.read(),
        FACT_KEY,
        estimate_row_tasks(facts_before),
        "left",
    )
    return joined.select(
        *FACT_KEY,
        "state",
        "region",
        *old_measure_cols,
        *MEASURES,
        action.alias("action"),
    )


WITHDRAWN_FACTS_SQL = f"""
WITH faulty AS (FROM ({AUDIT_PROBLEMS_SQL}) WHERE problem IN ('count_differs', 'no_rows')),
remaining AS (FROM half_rows ANTI JOIN faulty USING (load_id, source_file)),
both_tables AS (
    SELECT {KEY_COLUMNS_SQL}, quantity AS old_quantity, amount AS old_amount FROM ({MERGED_HALF_ROWS_SQL})
    UNION ALL BY NAME SELECT {BUSINESS_COLUMNS_SQL} FROM ({merged_sql("remaining", "half_id")}))
SELECT *, CASE WHEN quantity IS NULL THEN 'removed'
               WHEN quantity = old_quantity AND amount = old_amount THEN 'unchanged'
               ELSE 'changed' END AS action
FROM (SELECT {KEY_COLUMNS_SQL}, max(state) AS state, max(region) AS region, max(old_quantity) AS old_quantity,
             max(old_amount) AS old_amount, max(quantity) AS quantity, max(amount) AS amount
      FROM both_tables GROUP BY {KEY_COLUMNS_SQL})
"""


def backfill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each half row's missing measure from a row with the same key, keeping all rows."""
    half_rows = read_table(spark, data_dir, "half_rows").select(
        "half_id", *FACT_KEY, *MEASURES
    )
    return merge.backfill_measures(half_rows, ["half_id"])


BACKFILLED_SQL = f"""
SELECT half_id, {KEY_COLUMNS_SQL},
       coalesce(nullif(quantity, 0), arg_min(quantity, half_id) FILTER (quantity > 0) OVER key, 0)
           AS quantity,
       coalesce(nullif(amount, 0), arg_min(amount, half_id) FILTER (amount > 0) OVER key, 0)
           AS amount
FROM half_rows WINDOW key AS (PARTITION BY {KEY_COLUMNS_SQL})
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts from repeated loads, keeping the earliest row per key."""
    facts = read_table(spark, data_dir, "facts").select("fact_id", *BUSINESS_COLUMNS)
    return merge.dedup_keep_first(facts, ["fact_id"])


DEDUPLICATED_FACTS_SQL = f"""
SELECT fact_id, {BUSINESS_COLUMNS_SQL} FROM facts QUALIFY fact_id = min(fact_id) OVER (PARTITION BY {KEY_COLUMNS_SQL})
"""


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for facts whose stored state or region is missing or incorrect."""
    facts = read_table(spark, data_dir, "facts")
    return geography.find_geography_repairs(facts, read_table(spark, data_dir, "geo"))


GEOGRAPHY_REPAIRS_SQL = """
FROM (SELECT fact_id, municipality_code, coalesce(geo.state, '') AS state,
             coalesce(geo.region, '') AS region,
             facts.state AS stored_state, facts.region AS stored_region
      FROM facts LEFT JOIN geo ON prefix = municipality_code[1:2])
WHERE state IS DISTINCT FROM stored_state OR region IS DISTINCT FROM stored_region
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of published values that changed between loads."""
    return history.revision_history(read_table(spark, data_dir, "half_rows"))


REVISION_HISTORY_SQL = f"""
WITH loads AS (
    SELECT {KEY_COLUMNS_SQL}, measure, loaded_at, arg_min(value, half_id) AS value
    FROM {REPORTED_VALUES} GROUP BY ALL),
versions AS (
    FROM loads
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY {KEY_COLUMNS_SQL}, measure ORDER BY loaded_at))
SELECT {KEY_COLUMNS_SQL}, measure, (row_number() OVER figure)::INT AS version, value,
       (value - lag(value) OVER figure)::DECIMAL(28,2) AS delta,
       loaded_at AS valid_from, lead(loaded_at) OVER figure AS valid_to
FROM versions WINDOW figure AS (PARTITION BY {KEY_COLUMNS_SQL}, measure ORDER BY loaded_at)
QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS_SQL}, measure) > 1
"""
