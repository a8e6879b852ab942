"""Query that publishes all tables for the charts page in a single job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.jobs import charts
from caretally.plans import distributions, rankings, summaries
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table


def _control_column(chart: str) -> str:
    return "n" if chart == "box_stats" else "total_quantity"


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine chart tables and return each table's row count and control total."""
    facts = read_table(spark, data_dir, "facts")
    tables = charts.publish_chart_tables(facts, new_scratch_dir(spark, "charts"))
    checks = [
        table.agg(
            F.lit(name).alias("chart"),
            F.count("*").alias("n_rows"),
            or_zero(F.sum(_control_column(name))).alias("control_total"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, checks)


_CHART_SQL = {
    "top_municipalities": rankings.TOP_MUNICIPALITIES_SQL,
    "period_totals": summaries.MONTHLY_TOTALS_SQL,
    "region_share": summaries.REGION_SHARES_SQL,
    "top_cross_section": rankings.CROSS_SECTION_SQL,
    "box_stats": distributions.BOX_PLOTS_SQL,
    "geo_hierarchy": summaries.GEO_HIERARCHY_SQL,
    "state_quantity_vs_amount": summaries.STATE_SCATTER_SQL,
    "stacked_region_series": summaries.STACKED_BANDS_SQL,
    "top_subgroups": rankings.TOP_SUBGROUPS_SQL,
}

CHART_CHECKS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS chart, count(*) AS n_rows,
           coalesce(sum({_control_column(name)}), 0)::BIGINT AS control_total
    FROM ({sql})
    """ for name, sql in _CHART_SQL.items())
