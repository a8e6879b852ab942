"""Fact table aggregations by geography and month."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import summaries
from caretally.plans.sql_parts import (
    POSITIVE_VALUES,
    ROUNDED_MEAN,
    TOTAL_QUANTITY,
    TOTALS,
)
from caretally.sources.inputs import read_table


def state_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct municipality and subgroup counts by state and month."""
    return summaries.state_period_summary(read_table(spark, data_dir, "facts"))


STATE_MONTHS_SQL = f"""
SELECT state, region, period, {TOTALS},
       count(DISTINCT municipality) AS n_municipalities, count(DISTINCT subgroup) AS n_subgroups
FROM facts GROUP BY ALL
"""


def region_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct state and municipality counts by region and month."""
    return summaries.region_period_summary(read_table(spark, data_dir, "facts"))


REGION_MONTHS_SQL = f"""
SELECT region, period, {TOTALS},
       count(DISTINCT state) AS n_states, count(DISTINCT municipality) AS n_municipalities
FROM facts GROUP BY ALL
"""


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total quantity and amount by month."""
    return summaries.period_totals(read_table(spark, data_dir, "facts"))


MONTHLY_TOTALS_SQL = f"""
SELECT period, (row_number() OVER (ORDER BY period))::INT AS position, {TOTALS}
FROM facts GROUP BY period
"""


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total quantity and amount for each known region, ranked by quantity."""
    return summaries.compute_region_totals(read_table(spark, data_dir, "facts"))


REGION_TOTALS_SQL = f"""
SELECT region, (row_number() OVER (ORDER BY total_quantity DESC, region))::INT AS position,
       total_quantity, total_amount
FROM (SELECT region, {TOTALS} FROM facts WHERE region <> '' GROUP BY ALL)
"""


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known region's totals and percentage share of both measures."""
    return summaries.region_share(read_table(spark, data_dir, "facts"))


REGION_SHARES_SQL = f"""
SELECT *, 100 * total_quantity / nullif(sum(total_quantity) OVER (), 0) AS quantity_pct,
       100 * total_amount / nullif(sum(total_amount) OVER (), 0) AS amount_pct
FROM ({REGION_TOTALS_SQL})
"""


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of each measure by region."""
    return summaries.region_stats(read_table(spark, data_dir, "facts"))


REGION_STATS_SQL = f"""
SELECT measure, region,
       (row_number() OVER (PARTITION BY measure ORDER BY sum(value) DESC, region))::INT AS position,
       count(*) AS n, sum(value)::DECIMAL(28,2) AS total, {ROUNDED_MEAN},
       min(value) AS min_value, max(value) AS max_value
FROM {POSITIVE_VALUES} WHERE region <> '' GROUP BY measure, region
"""


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's monthly total, mean and number of active municipalities."""
    return summaries.period_stats(read_table(spark, data_dir, "facts"))


MONTHLY_STATS_SQL = f"""
SELECT measure, period, sum(value)::DECIMAL(28,2) AS total,
       count(DISTINCT municipality) AS n_municipalities, {ROUNDED_MEAN}
FROM {POSITIVE_VALUES} GROUP BY ALL
"""


def geo_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quantity by region and state, with region subtotals, for a treemap."""
    return summaries.geo_hierarchy(read_table(spark, data_dir, "facts"))


GEO_HIERARCHY_SQL = f"""
WITH placed AS (FROM facts WHERE quantity > 0 AND region <> '' AND state <> '')
SELECT 'state' AS level, region, state, {TOTAL_QUANTITY} FROM placed GROUP BY ALL
UNION ALL SELECT 'region', region, '', {TOTAL_QUANTITY} FROM placed GROUP BY region
"""


def state_quantity_vs_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total quantity and amount by state, over rows where both are positive."""
    return summaries.state_quantity_vs_amount(read_table(spark, data_dir, "facts"))


STATE_SCATTER_SQL = f"""
SELECT state, region, {TOTALS}
FROM facts WHERE state <> '' AND quantity > 0 AND amount > 0 GROUP BY ALL
"""


def period_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for each known region, including reversals."""
    return summaries.period_region_totals(read_table(spark, data_dir, "facts"))


MONTHLY_REGION_TOTALS_SQL = f"""
SELECT period, region, {TOTALS} FROM facts WHERE region <> '' GROUP BY ALL
"""


def stacked_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantity by region, with lower and upper bounds for a stacked chart."""
    return summaries.stacked_region_series(read_table(spark, data_dir, "facts"))


STACKED_BANDS_SQL = f"""
SELECT period, region, total_quantity, upper_edge - total_quantity AS lower_edge, upper_edge
FROM (SELECT period, region, {TOTAL_QUANTITY},
             (sum(sum(quantity)) OVER (PARTITION BY period ORDER BY region))::BIGINT AS upper_edge
      FROM facts WHERE quantity > 0 AND region <> '' GROUP BY period, region)
"""


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by state and subgroup, with compact and full display labels."""
    return summaries.label_totals(read_table(spark, data_dir, "facts"))


def _compact_number_sql(column: str, decimals: int) -> str:
    return f"""
    CASE WHEN {column} >= 1e9 THEN printf('%.{decimals}fB', {column}::DOUBLE / 1e9)
         WHEN {column} >= 1e6 THEN printf('%.{decimals}fM', {column}::DOUBLE / 1e6)
         WHEN {column} >= 1e3 THEN printf('%.{decimals}fK', {column}::DOUBLE / 1e3)
         ELSE {column}::VARCHAR END"""


def _thousands_separated_sql(column: str) -> str:
    reversed_digits = (
        rf"regexp_replace(reverse(abs({column})::VARCHAR), '(\d\d\d)\B', '\1,', 'g')"
    )
    return f"CASE WHEN {column} < 0 THEN '-' ELSE '' END || reverse({reversed_digits})"


LABELLED_TOTALS_SQL = f"""
SELECT *, {_compact_number_sql("total_quantity", 1)} AS quantity_short,
       'R$ ' || {_compact_number_sql("total_amount", 2)} AS amount_short,
       {_thousands_separated_sql("total_quantity")} AS quantity_full,
       'R$ ' || {_thousands_separated_sql("total_amount")} AS amount_full
FROM (SELECT state, subgroup, {TOTALS} FROM facts GROUP BY ALL)
"""
