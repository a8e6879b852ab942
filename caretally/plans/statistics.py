"""Descriptive statistics of the fact table's positive quantities and amounts."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import statistics
from caretally.plans.sql_parts import POSITIVE_VALUES
from caretally.sources.inputs import read_table


def _profile_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n, sum(value)::DOUBLE AS sum, avg(x) AS mean,
           min(x) AS min, max(x) AS max, (max(value) - min(value))::DOUBLE AS range,
           stddev_samp(x) AS sd, var_samp(x) AS variance, 100 * sd / mean AS cv,
           quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           median(x) AS q2, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.9) AS p90,
           q3 - q1 AS iqr,
           first(value ORDER BY copies DESC, value) AS mode, max(copies) AS mode_count,
           CASE WHEN n < 3 THEN NULL WHEN range = 0 THEN 0 ELSE skewness(centred) END AS skewness,
           CASE WHEN n < 4 THEN NULL WHEN range = 0 THEN 0 ELSE kurtosis(centred) END AS kurtosis
    FROM (SELECT *, count(*) OVER (PARTITION BY {group_keys}, value) AS copies,
                 x - avg(x) OVER (PARTITION BY {group_keys}) AS centred
          FROM {POSITIVE_VALUES})
    GROUP BY {group_keys}
    """


def _lines_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, unnest(range(1, 20))::INT AS position,
           unnest({list(statistics.SUMMARY_LINES)}) AS statistic,
           unnest([{", ".join(statistics.SUMMARY_LINES)}]::DOUBLE[]) AS value
    FROM ({_profile_sql(group_keys)})
    """


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of each measure."""
    return statistics.compute_basic_stats(read_table(spark, data_dir, "facts"))


BASIC_STATS_SQL = (
    f"SELECT measure, n, sum, mean, min, max FROM ({_profile_sql('measure')})"
)


def quantile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, p10, p90 and interquartile range of each measure."""
    return statistics.compute_quantile_stats(read_table(spark, data_dir, "facts"))


QUANTILES_SQL = (
    f"SELECT measure, p10, q1, median, q3, p90, iqr FROM ({_profile_sql('measure')})"
)


def mode_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mode and its frequency."""
    return statistics.compute_mode(read_table(spark, data_dir, "facts"))


MODES_SQL = f"SELECT measure, mode, mode_count FROM ({_profile_sql('measure')})"


def dispersion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's standard deviation, variance, range and coefficient of variation."""
    return statistics.compute_dispersion_stats(read_table(spark, data_dir, "facts"))


DISPERSION_SQL = (
    f"SELECT measure, sd, variance, range, cv FROM ({_profile_sql('measure')})"
)


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each measure."""
    return statistics.compute_shape_stats(read_table(spark, data_dir, "facts"))


SHAPE_SQL = f"SELECT measure, skewness, kurtosis FROM ({_profile_sql('measure')})"


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 19 exact summary statistics per measure, one row per statistic."""
    return statistics.summary_table(read_table(spark, data_dir, "facts"))


PROFILE_LINES_SQL = _lines_sql("measure")


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 summary statistics per measure and month to track distribution drift."""
    return statistics.summary_table(read_table(spark, data_dir, "facts"), by=["period"])


MONTHLY_PROFILE_LINES_SQL = _lines_sql("measure, period")


def subgroup_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles, mode and standard deviation per measure and subgroup."""
    profile = statistics.compute_distribution_profile(
        read_table(spark, data_dir, "facts"), by=["subgroup"]
    )
    return profile.select(
        "measure",
        "subgroup",
        "n",
        "mean",
        "sd",
        *statistics.PERCENTILES,
        "mode",
        "mode_count",
    )


SUBGROUP_PROFILES_SQL = f"""
SELECT measure, subgroup, n, mean, sd, p10, q1, median, q3, p90, mode, mode_count
FROM ({_profile_sql("measure, subgroup")})
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles, p10 and p90 in one pass, by month and overall."""
    return statistics.approx_quantiles(read_table(spark, data_dir, "facts"))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each measure for normality per state and subgroup, to choose mean or median."""
    return statistics.normality_test(read_table(spark, data_dir, "facts"))


NORMALITY_SQL = f"""
SELECT measure, state, subgroup, count(*) AS n,
       n * (avg(d ** 3) ** 2 / avg(d ** 2) ** 3 + (avg(d ** 4) / avg(d ** 2) ** 2 - 3) ** 2 / 4) / 6
           AS statistic,
       statistic <= 5.991 AS is_normal, CASE WHEN is_normal THEN avg(x) ELSE median(x) END AS centre
FROM (SELECT *, x - avg(x) OVER (PARTITION BY measure, state, subgroup) AS d
      FROM {POSITIVE_VALUES} WHERE state <> '')
GROUP BY measure, state, subgroup HAVING n >= 8 AND min(value) < max(value)
"""


def quantity_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit cost, regression slope and correlation per state and subgroup."""
    return statistics.quantity_amount_correlation(read_table(spark, data_dir, "facts"))


CORRELATIONS_SQL = """
SELECT state, subgroup, count(*) AS n, sum(amount)::DOUBLE / sum(quantity) AS unit_cost,
       CASE WHEN min(quantity) < max(quantity) THEN regr_slope(amount, quantity) END AS slope,
       CASE WHEN min(quantity) < max(quantity) AND min(amount) < max(amount)
            THEN corr(amount, quantity) END AS correlation
FROM facts WHERE state <> '' AND quantity > 0 AND amount > 0 GROUP BY state, subgroup
"""
