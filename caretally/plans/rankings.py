"""Top-N rankings over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import rankings
from caretally.plans.sql_parts import (
    POSITIVE_VALUES,
    ROUNDED_MEAN,
    TOTAL_QUANTITY,
    TOTALS,
)
from caretally.sources.inputs import read_table


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 municipalities by number of approved procedures."""
    return rankings.top_municipalities(read_table(spark, data_dir, "facts"))


TOP_MUNICIPALITIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, municipality, state NULLS FIRST))::INT
           AS position,
       municipality, state, concat(municipality, ' (', state, ')') AS label, {TOTAL_QUANTITY}
FROM facts WHERE quantity > 0 GROUP BY municipality, state QUALIFY position <= 20
"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by net quantity, with their amounts."""
    return rankings.top_states(read_table(spark, data_dir, "facts"))


TOP_STATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_quantity DESC, state NULLS FIRST, region NULLS FIRST))
           ::INT AS position, *
FROM (SELECT state, region, {TOTALS} FROM facts GROUP BY ALL) QUALIFY position <= 10
"""


def top_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 subgroups by quantity, with amounts and short names."""
    return rankings.top_subgroups(read_table(spark, data_dir, "facts"))


TOP_SUBGROUPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, subgroup))::INT AS position,
       subgroup, subgroup[1:40] AS short_name, {TOTALS}
FROM facts WHERE quantity > 0 GROUP BY subgroup QUALIFY position <= 10
"""


def top_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states per measure, with count, mean and number of municipalities."""
    return rankings.top_state_stats(read_table(spark, data_dir, "facts"))


TOP_STATE_STATS_SQL = f"""
SELECT measure,
       (row_number() OVER (PARTITION BY measure
                           ORDER BY sum(value) DESC, state, region NULLS FIRST))::INT AS position,
       state, region, count(*) AS n, sum(value)::DECIMAL(28,2) AS total, {ROUNDED_MEAN},
       count(DISTINCT municipality) AS n_municipalities
FROM {POSITIVE_VALUES} WHERE state <> '' GROUP BY measure, state, region QUALIFY position <= 10
"""


def top_subgroup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 subgroups per measure, with count and mean."""
    return rankings.top_subgroup_stats(read_table(spark, data_dir, "facts"))


TOP_SUBGROUP_STATS_SQL = f"""
SELECT measure,
       (row_number() OVER (PARTITION BY measure ORDER BY sum(value) DESC, subgroup))::INT
           AS position,
       subgroup, count(*) AS n, sum(value)::DECIMAL(28,2) AS total, {ROUNDED_MEAN}
FROM {POSITIVE_VALUES} GROUP BY measure, subgroup QUALIFY position <= 15
"""


def leading_subgroups_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 subgroups per region, with their regional and national quantity shares."""
    return rankings.leading_subgroups_by_region(read_table(spark, data_dir, "facts"))


LEADING_SUBGROUPS_SQL = f"""
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY total_quantity DESC, subgroup))::INT
           AS position,
       subgroup, total_quantity,
       100 * total_quantity / sum(total_quantity) OVER (PARTITION BY region) AS region_pct,
       100 * sum(total_quantity) OVER (PARTITION BY subgroup) / sum(total_quantity) OVER ()
           AS overall_pct
FROM (SELECT region, subgroup, {TOTAL_QUANTITY}
      FROM facts WHERE quantity > 0 AND region <> '' GROUP BY ALL)
QUALIFY position <= 5
"""


def top_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by state and subgroup for the top 10 states and top 10 subgroups."""
    return rankings.top_cross_section(read_table(spark, data_dir, "facts"))


CROSS_SECTION_SQL = f"""
SELECT state, subgroup, {TOTAL_QUANTITY}
FROM facts
SEMI JOIN (SELECT state FROM facts WHERE quantity > 0 AND state <> ''
           GROUP BY state ORDER BY sum(quantity) DESC, state LIMIT 10) USING (state)
SEMI JOIN ({TOP_SUBGROUPS_SQL}) USING (subgroup)
GROUP BY ALL
"""


def cross_section_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the ``top_cross_section`` result into a dense matrix for a heatmap."""
    return rankings.cross_section_matrix(top_cross_section(spark, data_dir))


CROSS_SECTION_MATRIX_SQL = f"""
WITH cells AS ({CROSS_SECTION_SQL})
SELECT state, subgroups, [coalesce(found[name], 0) FOR name IN subgroups] AS quantities
FROM (SELECT state, map(list(subgroup), list(total_quantity)) AS found,
             (SELECT list(DISTINCT subgroup ORDER BY subgroup) FROM cells) AS subgroups
      FROM cells GROUP BY state)
"""
