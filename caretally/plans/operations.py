"""Routine store operations: incremental syncs, concurrent loads and lookups."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import sum_measures
from caretally.jobs import maintenance, syncing
from caretally.jobs.lookups import lookup_facts
from caretally.operators.browsing import PageFilter
from caretally.plans.parsing import HALF_ROWS_SQL
from caretally.plans.sql_parts import BUSINESS_COLUMNS_SQL, TOTALS
from caretally.schemas import AUDIT_KEY, BUSINESS_COLUMNS
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table
from caretally.sources.store import Store

FIRST_SYNC_DAY = "2025-10-01"
WRITERS = 4
LOOKUPS = {
    "municipality": {"municipality": "Nova Velerã"},
    "subgroup": {"subgroup": "1202 Triagem de olhos & ouvidos"},
    "state": {"state": "SJ"},
    "region": {"region": "Altamar"},
    "period": {"period": "2025-12"},
    "state_period": {"state": "CT", "period": "2025-11"},
    "region_period": {"region": "Brejal", "period": "2026-01"},
}


def sync_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an initial batch, then all reports twice, and return each file's status and totals."""
    reports = read_table(spark, data_dir, "reports")
    geo = read_table(spark, data_dir, "geo")
    store = Store(spark, new_scratch_dir(spark, "store"))
    audit_snapshots = []
    initial_batch = reports.filter(
        F.col("saved_at") < F.lit(FIRST_SYNC_DAY).cast("timestamp_ntz")
    )
    for run_number, batch in enumerate((initial_batch, reports, reports), start=1):
        syncing.sync_latest_reports(batch, geo, store)
        audit_snapshots.append(
            store.read_audit().select("source_file", F.lit(run_number).alias("run"))
        )

    runs_by_file = reduce(DataFrame.union, audit_snapshots).groupBy("source_file")
    facts_by_file = store.facts.read().groupBy("source_file")
    superseded = store.superseded_files.read().withColumn("status", F.lit("superseded"))
    return (
        store.editions.read()
        .drop("saved_at")
        .join(superseded, "source_file", "left")
        .join(runs_by_file.agg(F.min("run").alias("loaded_in")), "source_file", "left")
        .join(
            facts_by_file.agg(F.count("*").alias("rows_stored"), *sum_measures()),
            "source_file",
            "left",
        )
        .fillna(
            {
                "status": "current",
                "rows_stored": 0,
                "total_quantity": 0,
                "total_amount": 0,
            }
        )
    )


SYNCED_EDITIONS_SQL = f"""
WITH editions AS (
    SELECT source_file, feed_id, measure, period, saved_at, count(*) AS n_rows, {TOTALS},
           saved_at < '{FIRST_SYNC_DAY}' AS is_early,
           (feed_id, measure, period, if(period = 'unknown', source_file, '')) AS report
    FROM ({HALF_ROWS_SQL}) JOIN reports USING (source_file) GROUP BY ALL),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY report
                              ORDER BY saved_at DESC, source_file DESC) = 1 AS is_current,
           row_number() OVER (PARTITION BY report, is_early
                              ORDER BY saved_at DESC, source_file DESC) = 1 AS was_current
    FROM editions)
SELECT source_file, feed_id, measure, period, if(is_current, 'current', 'superseded') AS status,
       CASE WHEN is_early AND was_current THEN 1 WHEN is_current THEN 2 END AS loaded_in,
       if(is_current, n_rows, 0) AS rows_stored,
       if(is_current, total_quantity, 0) AS total_quantity,
       if(is_current, total_amount, 0) AS total_amount
FROM ranked
"""


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one store with four concurrent writers and reconcile each file load with the audit."""
    half_rows = read_table(spark, data_dir, "half_rows")
    store_dir = new_scratch_dir(spark, "store")
    writer_col = F.pmod("load_id", F.lit(WRITERS)).cast("int")

    @inheritable_thread_target(spark)
    def run_writer(writer_id: int) -> None:
        maintenance.load_half_rows(
            half_rows.filter(writer_col == writer_id), Store(spark, store_dir)
        )

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(run_writer, range(WRITERS)))

    store = Store(spark, store_dir)
    version_row_counts = [
        store.facts.read_parts(version.parts).agg(
            F.lit(version.number).alias("change_no"), F.count("*").alias("rows_after")
        )
        for version in store.facts.versions(0, store.facts.version())
    ]
    audit_by_key = store.read_audit().groupBy(*AUDIT_KEY)
    audit_aggs = F.count("*").alias("audit_entries"), F.max("rows_loaded").alias(
        "rows_loaded"
    )
    return (
        store.facts.read()
        .withColumns(
            {
                "change_no": F.col("load_id").cast("int"),
                "load_id": F.col("imported_load"),
            }
        )
        .groupBy(*AUDIT_KEY, "change_no")
        .agg(F.count("*").alias("rows_stored"), *sum_measures())
        .join(audit_by_key.agg(*audit_aggs), list(AUDIT_KEY), "left")
        .join(reduce(DataFrame.union, version_row_counts), "change_no")
        .select(
            *AUDIT_KEY,
            writer_col.alias("writer"),
            "rows_stored",
            "total_quantity",
            "total_amount",
            "audit_entries",
            "rows_loaded",
            "change_no",
            "rows_after",
        )
    )


# Excludes change_no and rows_after, which depend on the writers' nondeterministic commit order.
CONCURRENT_FILE_LOADS_SQL = f"""
SELECT load_id, source_file, measure, period,
       ((load_id % {WRITERS} + {WRITERS}) % {WRITERS})::INTEGER AS writer,
       count(*) AS rows_stored, {TOTALS}, 1::BIGINT AS audit_entries, count(*) AS rows_loaded
FROM half_rows GROUP BY ALL
"""


def store_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts and half rows into a store and run each lookup in ``LOOKUPS``."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    store.facts.prepare_for_lookups()
    for table_name in ("facts", "half_rows"):
        maintenance.append_facts(read_table(spark, data_dir, table_name), store)

    def run_lookup(
        name: str, municipality: str | None = None, **filters: str
    ) -> DataFrame:
        matches = lookup_facts(store, PageFilter(**filters), municipality)
        return matches.select(F.lit(name).alias("lookup"), *BUSINESS_COLUMNS)

    return reduce(
        DataFrame.union,
        (run_lookup(name, **filters) for name, filters in LOOKUPS.items()),
    )


LOOKED_UP_FACTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup, {BUSINESS_COLUMNS_SQL} FROM {table} WHERE "
    + " AND ".join(f"{column} = '{value}'" for column, value in filters.items())
    for name, filters in LOOKUPS.items()
    for table in ("facts", "half_rows")
)
