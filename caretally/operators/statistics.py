"""Descriptive statistics for each measure, overall or per group.

Only positive values are included, because a reported zero may also mean a missing value. Results
have one row per measure and group; measures with no positive values are omitted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import from_units, units_per_value
from caretally.operators.filters import filter_active
from caretally.operators.order_statistics import (
    QUARTILES,
    ValueCounts,
    compute_exact_quantiles,
    unpivot_positive_values,
    quantile,
    value_counts,
)
from caretally.operators.scaling import join_null_safe
from caretally.schemas import AMOUNT, MEASURES, QUANTITY, TOTAL

PERCENTILES = {"p10": 10, **QUARTILES, "p90": 90}

SUMMARY_LINES = (
    "n",
    "sum",
    "mean",
    "median",
    "mode",
    "sd",
    "variance",
    "min",
    "max",
    "range",
    "q1",
    "q2",
    "q3",
    "iqr",
    "p10",
    "p90",
    "cv",
    "skewness",
    "kurtosis",
)

# The 95th percentile of the chi-squared distribution with two degrees of freedom.
JARQUE_BERA_LIMIT = 5.991


def _has_variation(column: str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max, because floating-point error can leave the merged moments of constant
    values slightly off 0.
    """
    return F.min(column) < F.max(column)


def _stats_from_moments(
    n: Column, total: Column, variance: Column, skewness: Column, kurtosis: Column
) -> dict[str, Column]:
    """Derive sample statistics from a group's count, and its sum and moments in units."""

    def require_min_count(min_count: int, statistic: Column) -> Column:
        return F.when(
            n >= min_count, F.when(_has_variation("units"), statistic).otherwise(0.0)
        )

    size = n.cast("double")
    mean = from_units(total) / size
    variance = require_min_count(
        2, variance * size / (size - 1) / units_per_value() ** 2
    )
    kurtosis = ((size + 1) * kurtosis + 6) * (size - 1) / ((size - 2) * (size - 3))
    return {
        "n": n,
        "sum": from_units(total),
        "mean": mean,
        "min": from_units(F.min("units")),
        "max": from_units(F.max("units")),
        "range": from_units(F.max("units") - F.min("units")),
        "sd": F.sqrt(variance),
        "variance": variance,
        "cv": 100 * F.sqrt(variance) / mean,
        "skewness": require_min_count(
            3, skewness * F.sqrt(size * (size - 1)) / (size - 2)
        ),
        "kurtosis": require_min_count(4, kurtosis),
    }


def _aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def _compute_moment_stats(
    facts: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    stat_names: Sequence[str],
) -> DataFrame:
    units = F.col("units")
    total = F.sum(units.cast("decimal(28,0)"))
    stats = _stats_from_moments(
        F.count("*"), total, F.var_pop(units), F.skewness(units), F.kurtosis(units)
    )
    agg_exprs = {name: stats[name] for name in stat_names}
    return _aggregate(
        unpivot_positive_values(facts, measures, by), ["measure", *by], agg_exprs
    )


def _percentiles() -> dict[str, Column]:
    """Convert the ``PERCENTILES`` columns from units to the measure's scale, and add ``iqr``."""
    iqr = {"iqr": from_units(F.col("q3") - F.col("q1"))}
    return {name: from_units(name) for name in PERCENTILES} | iqr


def _mode() -> dict[str, Column]:
    mode_units = F.min(F.struct(-F.col("frequency"), "units"))["units"]
    mode = (mode_units.cast(TOTAL) / units_per_value()).cast(TOTAL)
    return {"mode": mode, "mode_count": F.max("frequency")}


def compute_basic_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, sum, mean, min and max."""
    return _compute_moment_stats(
        facts, measures, by, ("n", "sum", "mean", "min", "max")
    )


def compute_dispersion_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sample standard deviation, variance, range and coefficient of variation (%)."""
    return _compute_moment_stats(facts, measures, by, ("sd", "variance", "range", "cv"))


def compute_shape_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the bias-corrected skewness and excess kurtosis, which are 0 for constant values."""
    return _compute_moment_stats(facts, measures, by, ("skewness", "kurtosis"))


def compute_quantile_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact quartiles, 10th and 90th percentiles, and interquartile range."""
    quantiles_df = compute_exact_quantiles(
        unpivot_positive_values(facts, measures, by), ["measure", *by], PERCENTILES
    )
    return quantiles_df.withColumns(_percentiles()).drop("n")


def compute_mode(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mode and its frequency, breaking ties by the smallest value."""
    keys = ["measure", *by]
    return _aggregate(
        value_counts(unpivot_positive_values(facts, measures, by), keys), keys, _mode()
    )


def compute_distribution_profile(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all descriptive statistics in wide format from a single set of value counts."""
    keys, n = ["measure", *by], F.max("n")
    deviation = F.col("units") - F.col("total").cast("double") / F.col("n")
    m2, m3, m4 = (
        F.sum(F.col("frequency") * deviation**power) / n for power in (2, 3, 4)
    )
    shape_stats = F.try_divide(m3, m2**1.5), F.try_divide(m4, m2**2) - 3
    agg_exprs = _stats_from_moments(n, F.max("total"), m2, *shape_stats) | _mode()
    agg_exprs |= {name: quantile(percent) for name, percent in PERCENTILES.items()}
    ranked_df = ValueCounts(facts, measures, by).ranked_near(PERCENTILES.values())
    return _aggregate(ranked_df, keys, agg_exprs).withColumns(_percentiles())


def summary_table(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each distribution profile into 19 rows of ``(position, statistic, value)``."""
    stat_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("statistic"),
            F.col(name).cast("double").alias("value"),
        )
        for position, name in enumerate(SUMMARY_LINES, start=1)
    ]
    profile_df = compute_distribution_profile(facts, measures, by).withColumn(
        "q2", F.col("median")
    )
    return profile_df.select("measure", *by, F.inline(F.array(stat_structs)))


def approx_quantiles(
    facts: DataFrame, measures: Sequence[str] = MEASURES, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles by month and overall ('*') in one pass, within a relative rank error."""
    percents = list(PERCENTILES.values())
    estimates = F.percentile_approx(
        "units", [p / 100 for p in percents], round(1 / rank_error)
    )
    return (
        unpivot_positive_values(facts, measures, ["period"])
        .groupingSets([["measure", "period"], ["measure"]], "measure", "period")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("offset", "units"))
        .select(
            "measure",
            F.when(F.col("period").isNull(), "all").otherwise("period").alias("level"),
            F.coalesce("period", F.lit("*")).alias("period"),
            F.get(F.lit(percents), F.col("offset")).alias("percentile"),
            "n",
            from_units("units").alias("estimate"),
        )
    )


def normality_test(
    facts: DataFrame, measures: Sequence[str] = MEASURES, min_values: int = 8
) -> DataFrame:
    """Run the Jarque-Bera normality test per known state and subgroup.

    ``centre`` is the mean if normality is not rejected at the 5% significance level, and the median
    otherwise. Groups that are too small or have constant values cannot be tested and are omitted.
    """
    keys = ["measure", "state", "subgroup"]
    values_df = unpivot_positive_values(
        filter_active(facts, known=["state"]), measures, keys[1:]
    )
    statistic = (
        F.count("*") * (F.skewness("units") ** 2 + F.kurtosis("units") ** 2 / 4) / 6
    )
    results_df = (
        values_df.groupBy(*keys)
        .agg(
            F.when(_has_variation("units"), statistic).alias("statistic"),
            F.avg("units").alias("mean"),
        )
        .dropna(subset="statistic")
        .withColumn("is_normal", F.col("statistic") <= JARQUE_BERA_LIMIT)
    )
    medians_df = compute_exact_quantiles(values_df, keys, {"median": 50}).filter(
        F.col("n") >= min_values
    )
    centre = from_units(
        F.when(F.col("is_normal"), F.col("mean")).otherwise(F.col("median"))
    )
    return join_null_safe(results_df, medians_df, keys).select(
        *keys, "n", "statistic", "is_normal", centre.alias("centre")
    )


def quantity_amount_correlation(
    facts: DataFrame, by: Sequence[str] = ("state", "subgroup")
) -> DataFrame:
    """Correlate amount with quantity over rows with a known state and both measures positive.

    Returns the overall ``unit_cost``, the least-squares ``slope`` and Pearson's ``correlation``.
    The last two are null where constant values leave them undefined.
    """
    quantity = F.col(QUANTITY).cast("double")
    amount = F.col(AMOUNT).cast("double")
    covariance = F.covar_pop(quantity, amount)
    stddev_product = F.sqrt(F.var_pop(quantity) * F.var_pop(amount))
    return (
        filter_active(facts, MEASURES, known=["state"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            (F.sum(amount) / F.sum(quantity)).alias("unit_cost"),
            F.when(_has_variation(QUANTITY), covariance / F.var_pop(quantity)).alias(
                "slope"
            ),
            F.when(
                _has_variation(QUANTITY) & _has_variation(AMOUNT),
                covariance / stddev_product,
            ).alias("correlation"),
        )
    )
