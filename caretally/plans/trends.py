"""Time series queries: seasonality, moving averages, alerts, care gaps and spending changes."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import needs, spending, trends
from caretally.plans.sql_parts import ALL_MONTHS, MONTHS, POPULATIONS
from caretally.plans.window import filter_reporting_window
from caretally.sources.inputs import read_table


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per region and subgroup over the reporting window."""
    return trends.seasonal_index(
        filter_reporting_window(read_table(spark, data_dir, "facts"))
    )


SEASONS_SQL = f"""
SELECT region, subgroup, month(month)::INT AS calendar_month,
       count(DISTINCT period)::INT AS n_years, sum(quantity) / n_years AS mean_quantity,
       mean_quantity / avg(mean_quantity) OVER (PARTITION BY region, subgroup) AS seasonal_index
FROM facts JOIN {MONTHS} USING (period) WHERE quantity > 0 AND region <> ''
GROUP BY region, subgroup, calendar_month
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change per state and month, using municipalities in both periods."""
    return trends.year_over_year(read_table(spark, data_dir, "facts"))


YEARLY_CHANGES_SQL = f"""
WITH volumes AS (
    SELECT state, municipality_code, period, month, coalesce(sum(quantity), 0) AS volume
    FROM facts JOIN {ALL_MONTHS} USING (period)
    WHERE state <> '' AND municipality_code <> '' GROUP BY ALL)
SELECT state, period, count(*) AS n_municipalities, sum(volume)::BIGINT AS total_quantity,
       sum(earlier)::BIGINT AS earlier_quantity,
       CASE WHEN earlier_quantity > 0 THEN 100 * (total_quantity / earlier_quantity - 1) END
           AS change_pct
FROM volumes
JOIN (SELECT state, municipality_code, month + INTERVAL 1 YEAR AS month, volume AS earlier
      FROM volumes) USING (state, municipality_code, month)
GROUP BY state, period
"""


def weighted_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted three-month moving average of municipal volume per state."""
    facts = filter_reporting_window(read_table(spark, data_dir, "facts"))
    return trends.weighted_moving_average(
        facts, read_table(spark, data_dir, "populations")
    )


MOVING_AVERAGES_SQL = f"""
WITH weights AS (SELECT *, population AS weight FROM {POPULATIONS}),
observations AS (
    SELECT state, municipality_code, period, month, year(month) AS estimate_year,
           coalesce(sum(quantity), 0) AS volume
    FROM facts JOIN {MONTHS} USING (period) WHERE state <> '' GROUP BY ALL)
SELECT DISTINCT state, period, count(*) OVER recent AS n_observations,
       sum(volume * weight) OVER recent / sum(weight) OVER recent AS moving_average,
       1000 * sum(volume) OVER recent / sum(weight) OVER recent AS per_thousand
FROM observations JOIN weights USING (municipality_code, estimate_year)
WINDOW recent AS (PARTITION BY state ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
"""


def monthly_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly changes of 50% or more from a volume of at least 100 in the reporting window."""
    return trends.monthly_change_alerts(
        filter_reporting_window(read_table(spark, data_dir, "facts"))
    )


CHANGE_ALERTS_SQL = f"""
WITH volumes AS (
    SELECT municipality_code, subgroup, period, month,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM facts JOIN {MONTHS} USING (period) WHERE municipality_code <> '' GROUP BY ALL),
earlier AS (
    SELECT municipality_code, subgroup, month + INTERVAL 1 MONTH AS month,
           quantity AS previous_quantity
    FROM volumes WHERE quantity >= 100)
SELECT municipality_code, subgroup, period, quantity, previous_quantity,
       CASE WHEN quantity > previous_quantity THEN 'rise' ELSE 'fall' END AS direction,
       100 * (quantity - previous_quantity) / previous_quantity AS change_pct
FROM volumes JOIN earlier USING (municipality_code, subgroup, month)
WHERE 2 * abs(quantity - previous_quantity) >= previous_quantity
"""


def care_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's observed yearly volumes with those expected for its population."""
    facts = read_table(spark, data_dir, "facts")
    return needs.compute_care_gaps(facts, read_table(spark, data_dir, "populations"))


EXPECTED_VOLUMES_SQL = f"""
WITH cells AS (
    SELECT municipality_code, subgroup, period, year(month)::INT AS estimate_year,
           sum(greatest(quantity, 0)) AS volume
    FROM facts JOIN {ALL_MONTHS} USING (period) WHERE quantity IS NOT NULL GROUP BY ALL),
rated AS (
    SELECT *, sum(volume) OVER peers / sum(population) OVER peers AS rate
    FROM cells JOIN {POPULATIONS} USING (municipality_code, estimate_year)
    WINDOW peers AS (PARTITION BY subgroup, period))
SELECT municipality_code, subgroup, estimate_year AS year, population, count(*) AS n_months,
       sum(volume)::BIGINT AS observed, sum(population * rate) AS expected,
       observed / nullif(expected, 0) AS ratio, observed = 0 AND expected > 0 AS is_gap
FROM rated GROUP BY municipality_code, subgroup, estimate_year, population
"""


def spending_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's monthly spending change into volume, unit cost and service effects."""
    return spending.spending_change_breakdown(read_table(spark, data_dir, "facts"))


SPENDING_EFFECTS_SQL = f"""
WITH active AS (
    SELECT state, municipality_code, subgroup, month, sum(quantity) AS q, sum(amount) AS a
    FROM facts JOIN {ALL_MONTHS} USING (period) WHERE state <> '' AND municipality_code <> ''
    GROUP BY ALL HAVING q > 0 AND a > 0),
earlier AS (
    SELECT state, municipality_code, subgroup, (month + INTERVAL 1 MONTH)::DATE AS month,
           q AS q0, a AS a0
    FROM active),
effects AS (
    SELECT *, sign(q - q0) * (((a0 * 200)::HUGEINT * abs(q - q0) + q0) // (2 * q0)) * 0.01 AS effect
    FROM active FULL JOIN earlier USING (state, municipality_code, subgroup, month))
SELECT state, strftime(month, '%Y-%m') AS period, sum(a0)::DECIMAL(28,2) AS previous_amount,
       sum(a)::DECIMAL(28,2) AS total_amount,
       coalesce(sum(effect), 0)::DECIMAL(28,2) AS volume_effect,
       coalesce(sum(a - a0 - effect), 0)::DECIMAL(28,2) AS cost_effect,
       coalesce(sum(a) FILTER (a0 IS NULL), 0)::DECIMAL(28,2) AS entered,
       coalesce(sum(a0) FILTER (a IS NULL), 0)::DECIMAL(28,2) AS exited
FROM effects GROUP BY state, month HAVING count(a) > 0 AND count(a0) > 0
"""
