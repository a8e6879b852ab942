"""Totals and means by location and month for the summary views and charts.

Each is a single aggregation of the facts. Window functions run only on the aggregated result,
which has one row per region, state or month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import total_amount, total_quantity, sum_measures
from caretally.functions.numbers import (
    format_compact,
    format_currency,
    percentage,
    rounded_mean,
)
from caretally.operators.filters import filter_active
from caretally.operators.scaling import sum_before, with_position
from caretally.schemas import MEASURES, QUANTITY, TOTAL


def _totals_with_counts(
    facts: DataFrame, by: list[str], distinct_column: str, count_alias: str
) -> DataFrame:
    """Sum both measures, and count distinct municipalities and ``distinct_column`` values.

    Aggregating separately stops Spark from expanding every fact row once per distinct count.
    """
    municipalities_df = facts.select(*by, "municipality").distinct()
    totals_df = facts.groupBy(*by, distinct_column).agg(*sum_measures())
    return (
        municipalities_df.unionByName(totals_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            total_quantity("total_quantity"),
            total_amount("total_amount"),
            F.count("municipality").alias("n_municipalities"),
            F.count(distinct_column).alias(count_alias),
        )
    )


def state_period_summary(facts: DataFrame) -> DataFrame:
    """Compute totals by state and month, counting distinct municipality names and subgroups."""
    return _totals_with_counts(
        facts, ["state", "region", "period"], "subgroup", "n_subgroups"
    )


def region_period_summary(facts: DataFrame) -> DataFrame:
    """Compute totals by region and month, counting distinct states and municipality names."""
    return _totals_with_counts(facts, ["region", "period"], "state", "n_states").select(
        "region",
        "period",
        "total_quantity",
        "total_amount",
        "n_states",
        "n_municipalities",
    )


def period_totals(facts: DataFrame) -> DataFrame:
    """Return the monthly time series of total quantity and amount."""
    monthly_df = with_position(facts.groupBy("period").agg(*sum_measures()), ["period"])
    return monthly_df.select("period", "position", "total_quantity", "total_amount")


def compute_region_totals(facts: DataFrame) -> DataFrame:
    """Compute totals by known region, ranked by descending quantity."""
    totals_df = (
        filter_active(facts, known=["region"]).groupBy("region").agg(*sum_measures())
    )
    ranked_df = with_position(totals_df, [F.desc("total_quantity"), "region"])
    return ranked_df.select("region", "position", "total_quantity", "total_amount")


def region_share(facts: DataFrame) -> DataFrame:
    """Add each region's percentage of both measures to the ``compute_region_totals`` result."""

    def percent_of_total(column: str) -> Column:
        return percentage(F.col(column), F.sum(column).over(Window.partitionBy()))

    return compute_region_totals(facts).withColumns(
        {
            "quantity_pct": percent_of_total("total_quantity"),
            "amount_pct": percent_of_total("total_amount"),
        }
    )


def period_region_totals(facts: DataFrame) -> DataFrame:
    """Compute totals by month and known region, including reversals (negative values)."""
    return (
        filter_active(facts, known=["region"])
        .groupBy("period", "region")
        .agg(*sum_measures())
    )


def stacked_region_series(facts: DataFrame) -> DataFrame:
    """Return each region's monthly quantity with its stacked-chart bounds, in region name order."""
    totals_df = period_region_totals(filter_active(facts, [QUANTITY])).drop(
        "total_amount"
    )
    lower_edge = sum_before(
        "total_quantity", Window.partitionBy("period").orderBy("region")
    )
    return totals_df.withColumns(
        {"lower_edge": lower_edge, "upper_edge": lower_edge + F.col("total_quantity")}
    )


def geo_hierarchy(facts: DataFrame) -> DataFrame:
    """Sum positive quantities by state within region, with a subtotal row for each region."""
    state_totals_df = (
        filter_active(facts, [QUANTITY], known=["region", "state"])
        .groupBy("region", "state")
        .agg(total_quantity())
    )
    return (
        state_totals_df.groupingSets(
            [["region", "state"], ["region"]], "region", "state"
        )
        .agg(total_quantity("total_quantity"))
        .select(
            F.when(F.col("state").isNull(), "region").otherwise("state").alias("level"),
            "*",
        )
        .fillna("", "state")
    )


def state_quantity_vs_amount(facts: DataFrame) -> DataFrame:
    """Compute scatter chart totals by known state, over rows where both measures are positive."""
    return (
        filter_active(facts, MEASURES, ["state"])
        .groupBy("state", "region")
        .agg(*sum_measures())
    )


def label_totals(
    facts: DataFrame, by: Sequence[str] = ("state", "subgroup")
) -> DataFrame:
    """Compute group totals, with compact labels like '1.2K' and full ones like 'R$ 1,234.50'."""
    quantity = F.col("total_quantity")
    amount = F.col("total_amount")
    labels = {
        "quantity_short": format_compact(quantity, decimals=1),
        "amount_short": format_currency(format_compact(amount, decimals=2)),
        "quantity_full": F.format_number(quantity, 0),
        "amount_full": format_currency(F.format_number(amount, 2)),
    }
    return facts.groupBy(*by).agg(*sum_measures()).withColumns(labels)


def compute_measure_stats(
    facts: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] = MEASURES,
    count_municipalities: bool = False,
) -> DataFrame:
    """Compute the count, total, mean, min and max of each measure's positive values per group.

    Measures are aggregated in wide format, and only the result is unpivoted to one row per measure.
    """

    def build_stats_struct(measure: str) -> Column:
        positive_value = F.when(F.col(measure) > 0, F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(positive_value).alias("n"),
            F.sum(positive_value).cast(TOTAL).alias("total"),
            F.min(positive_value).cast(TOTAL).alias("min_value"),
            F.max(positive_value).cast(TOTAL).alias("max_value"),
        )

    grain = [*by, "municipality"] if count_municipalities else by
    stats_df = (
        facts.groupBy(*grain)
        .agg(
            F.array([build_stats_struct(measure) for measure in measures]).alias(
                "figures"
            )
        )
        .select(*by, F.inline_outer("figures"))
        .filter(F.col("n") > 0)
    )
    if count_municipalities:
        stats_df = stats_df.groupBy("measure", *by).agg(
            F.sum("n").alias("n"),
            F.sum("total").cast(TOTAL).alias("total"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.count("*").alias("n_municipalities"),
        )
    return stats_df.withColumn("mean", rounded_mean(F.col("total"), F.col("n")))


def region_stats(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each measure's statistics by known region, ranked by descending total."""
    stats_df = compute_measure_stats(
        filter_active(facts, known=["region"]), ["region"], measures
    )
    return with_position(
        stats_df, [F.desc("total"), "region"], within=["measure"]
    ).select(
        "measure", "region", "position", "n", "total", "mean", "min_value", "max_value"
    )


def period_stats(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each measure's monthly total and mean, and the number of active municipalities."""
    stats_df = compute_measure_stats(
        facts, ["period"], measures, count_municipalities=True
    )
    return stats_df.select("measure", "period", "total", "n_municipalities", "mean")
