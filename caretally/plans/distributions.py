"""Distribution queries on the fact table: histograms, box plots, outliers and concentration."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import concentration, distributions, outliers
from caretally.plans.sql_parts import KEY_COLUMNS_SQL, POSITIVE_VALUES
from caretally.sources.inputs import read_table


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each measure, with its mean and median."""
    return distributions.histogram(read_table(spark, data_dir, "facts"))


HISTOGRAM_SQL = f"""
WITH bounds AS (
    SELECT measure, min(cents)::HUGEINT AS lo, max(cents)::HUGEINT - lo AS span,
           avg(x) AS mean, median(x) AS median
    FROM {POSITIVE_VALUES} GROUP BY measure),
counts AS (
    SELECT measure, count(*) AS n,
           CASE WHEN span = 0 THEN 1
                ELSE least(50 * (cents::HUGEINT - lo) // span + 1, 50) END AS bin
    FROM {POSITIVE_VALUES} JOIN bounds USING (measure) GROUP BY ALL)
SELECT measure, bin::INT AS bin, (lo + (bin - 1) * span / 50) / 100 AS lower_edge,
       (lo + bin * span / 50) / 100 AS upper_edge, coalesce(n, 0) AS n, mean, median
FROM (SELECT *, unnest(range(1, CASE WHEN span = 0 THEN 2 ELSE 51 END)) AS bin FROM bounds)
LEFT JOIN counts USING (measure, bin)
"""


def sampled_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of 10,000 sampled values per measure, binned as in ``histogram``."""
    return distributions.sampled_histogram(read_table(spark, data_dir, "facts"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each measure by region."""
    return distributions.box_stats(read_table(spark, data_dir, "facts"))


BOX_PLOTS_SQL = f"""
WITH boxes AS (
    SELECT measure, region, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM {POSITIVE_VALUES} WHERE region <> '' GROUP BY ALL)
SELECT measure, region, count(*) AS n, low / 100 AS q1, median(x) AS median, high / 100 AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, cents BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
      FROM {POSITIVE_VALUES} JOIN boxes USING (measure, region))
GROUP BY measure, region, low, high
"""


def sampled_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles by region from a sample of 50,000 rows per measure."""
    return distributions.sampled_box_stats(read_table(spark, data_dir, "facts"))


def extreme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows per measure above the outer fence (Q3 + 3 * IQR)."""
    return outliers.extreme_outliers(read_table(spark, data_dir, "facts"))


EXTREME_OUTLIERS_SQL = f"""
WITH fences AS (
    SELECT measure, 4 * quantile_cont(cents, 0.75) - 3 * quantile_cont(cents, 0.25) AS fence_cents
    FROM {POSITIVE_VALUES} GROUP BY measure)
SELECT measure,
       (row_number() OVER (PARTITION BY measure ORDER BY value DESC, fact_id))::INT AS position,
       fact_id, municipality, state, region, value, fence_cents / 100 AS fence
FROM {POSITIVE_VALUES} JOIN fences USING (measure) WHERE cents > fence_cents QUALIFY position <= 10
"""


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose cost per procedure is an extreme outlier within their subgroup."""
    return outliers.unit_cost_outliers(read_table(spark, data_dir, "facts"))


EXTREME_UNIT_COSTS_SQL = f"""
SELECT fact_id, {KEY_COLUMNS_SQL}, quantity, amount, cents / 100 AS unit_cost, fence_cents / 100 AS fence
FROM (SELECT *, (amount * 100)::BIGINT // quantity AS cents,
             4 * quantile_cont(cents, 0.75) OVER peers - 3 * quantile_cont(cents, 0.25) OVER peers
                 AS fence_cents
      FROM facts WHERE quantity > 0 AND amount > 0 WINDOW peers AS (PARTITION BY subgroup))
WHERE cents > fence_cents
"""


def hub_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely regional care hubs from extreme outliers in monthly volume."""
    return outliers.hub_municipalities(read_table(spark, data_dir, "facts"))


HUBS_SQL = """
WITH cells AS (
    SELECT municipality_code, subgroup, period, sum(quantity)::BIGINT AS volume,
           volume > 4 * quantile_cont(volume, 0.75) OVER peers
                  - 3 * quantile_cont(volume, 0.25) OVER peers AS extreme
    FROM facts WHERE quantity > 0 AND municipality_code <> ''
    GROUP BY municipality_code, subgroup, period WINDOW peers AS (PARTITION BY subgroup, period))
SELECT municipality_code, count(*) AS n_cells, count(*) FILTER (extreme) AS n_extreme,
       count(DISTINCT subgroup) FILTER (extreme) AS n_subgroups,
       count(DISTINCT period) FILTER (extreme) AS n_periods,
       (sum(volume) FILTER (extreme))::BIGINT AS extreme_quantity
FROM cells GROUP BY municipality_code HAVING n_extreme > 0
"""


def peel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subgroup's typical quantity by trimming outliers until none remain."""
    return outliers.peel_outliers(read_table(spark, data_dir, "facts"))


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of municipal volume by region and month."""
    return concentration.regional_concentration(read_table(spark, data_dir, "facts"))


CONCENTRATION_SQL = """
WITH ranked AS (
    SELECT region, period, sum(quantity) AS volume,
           count(*) OVER (PARTITION BY region, period) AS n,
           row_number() OVER (PARTITION BY region, period ORDER BY volume DESC) AS place
    FROM facts WHERE quantity > 0 AND region <> '' AND municipality_code <> ''
    GROUP BY region, period, municipality_code)
SELECT region, period, n AS n_municipalities, sum(volume)::BIGINT AS total_quantity,
       sum((n + 1 - 2 * place) * volume) / (n * sum(volume)) AS gini,
       100 * sum(volume) FILTER (place <= ceil(n / 10)) / sum(volume) AS top_tenth_pct
FROM ranked GROUP BY region, period, n
"""
