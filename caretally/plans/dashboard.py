"""Dashboard home page, KPI and ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import count_and_sum_measures
from caretally.functions.periods import month_range
from caretally.operators import kpis
from caretally.operators.filters import Selection
from caretally.plans.sql_parts import TOTALS
from caretally.session import new_scratch_dir
from caretally.sources import snapshot
from caretally.sources.inputs import read_table, get_table_location
from caretally.sources.store import run_sql

HOME_SELECTION = Selection(
    regions=("Costa Áurea", "Serrania"), periods=month_range("2025-01", "2025-12")
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the full fact table, with formatted labels for the totals."""
    return kpis.with_kpi_labels(kpis.kpi_summary(read_table(spark, data_dir, "facts")))


_KPIS = f"""
count(*) AS n_rows, {TOTALS}, count(DISTINCT municipality) AS n_municipalities,
count(DISTINCT state) AS n_states, count(DISTINCT period) AS n_periods,
count(DISTINCT subgroup) AS n_subgroups
"""

LABELLED_KPIS_SQL = f"""
SELECT {_KPIS}, printf('%.1f Mi', total_quantity / 1e6) AS quantity_label,
       printf('R$ %.2f Bi', total_amount::DOUBLE / 1e9) AS amount_label
FROM facts
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recent loads: row count, totals and distinct municipalities, states and months."""
    return kpis.summarize_load(read_table(spark, data_dir, "half_rows"))


LOAD_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (n_subgroups) FROM (SELECT {_KPIS} FROM half_rows)"
)


def home_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home page KPIs, trend and regional breakdown for two regions in 2025."""
    return kpis.home_dashboard(read_table(spark, data_dir, "facts"), HOME_SELECTION)


HOME_PAGE_SQL = f"""
WITH chosen AS (
    FROM facts WHERE region IN {HOME_SELECTION.regions} AND period IN {HOME_SELECTION.periods})
SELECT panel, item, coalesce(value, 0)::DECIMAL(28,2) AS value, share_pct::DOUBLE AS share_pct
FROM (SELECT 'kpi' AS panel, item, value, NULL AS share_pct
      FROM (UNPIVOT (SELECT {_KPIS} FROM chosen) ON * INTO NAME item VALUE value)
      UNION ALL SELECT 'trend', period, sum(quantity), NULL FROM chosen GROUP BY period
      UNION ALL SELECT 'region', region, sum(quantity),
                       100 * coalesce(sum(quantity), 0) / nullif(sum(sum(quantity)) OVER (), 0)
                FROM chosen GROUP BY region)
"""


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, row count, totals and last load time of the available fact table."""
    facts, served_from = snapshot.read_facts(
        spark, get_table_location(data_dir, "facts")
    )
    return facts.agg(
        F.lit(served_from).alias("served_from"),
        *count_and_sum_measures(),
        F.max("loaded_at").alias("last_loaded_at"),
    )


AVAILABLE_FACTS_SQL = f"""
SELECT 'full' AS served_from, count(*) AS n_rows, {TOTALS}, max(loaded_at) AS last_loaded_at
FROM facts
"""


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lightweight snapshot and serve KPIs with and without the full fact table."""
    snapshot_dir = new_scratch_dir(spark, "snapshot")
    snapshot.Snapshot(spark, snapshot_dir).publish(read_table(spark, data_dir, "facts"))
    full_table_kpis = snapshot.serve_kpis(
        spark, get_table_location(data_dir, "facts"), snapshot_dir
    )
    return full_table_kpis.union(
        snapshot.serve_kpis(spark, new_scratch_dir(spark, "absent"), snapshot_dir)
    )


SERVED_KPIS_SQL = f"""
WITH kpis AS (SELECT {_KPIS} FROM facts)
SELECT 'full' AS served_from, n_rows AS rows_available, * FROM kpis
UNION ALL SELECT 'sample', least(n_rows, {snapshot.SAMPLE_SIZE}), * FROM kpis
"""


def approx_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every state and month filter, using approximate distinct counts."""
    return kpis.approx_kpi_rollup(read_table(spark, data_dir, "facts"))


_STATES_OF_A_REGION = """
SELECT states.state, period, states.total_quantity, regions.total_quantity AS region_quantity,
       coalesce(loads.n_audit_entries, 0) AS n_audit_entries
FROM state_period_summary AS states
JOIN region_period_summary AS regions USING (region, period)
LEFT JOIN (SELECT period, count(*) AS n_audit_entries FROM load_audit GROUP BY period) AS loads
    USING (period)
WHERE region = :region AND period >= :since
"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query for a region's monthly state totals and audit entry counts."""
    facts = read_table(spark, data_dir, "facts")
    audit = read_table(spark, data_dir, "load_audit")
    return run_sql(
        facts, audit, _STATES_OF_A_REGION, {"region": "Costa Áurea", "since": "2025-01"}
    )


STATES_OF_A_REGION_SQL = """
SELECT state, period, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       (sum(total_quantity) OVER (PARTITION BY period))::BIGINT AS region_quantity,
       (SELECT count(*) FROM load_audit WHERE period = facts.period) AS n_audit_entries
FROM facts WHERE region = 'Costa Áurea' AND period >= '2025-01' GROUP BY state, period
"""
