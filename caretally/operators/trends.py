"""Time series analysis: seasonality, moving averages and change alerts.

All months of all years in the input are included; filter the facts first to narrow the range. Facts
are aggregated by month first, so a window partition has at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero, total_quantity
from caretally.functions.numbers import percentage
from caretally.functions.periods import month_index, month_of, format_period, year_of
from caretally.operators.filters import (
    Selection,
    filter_active,
    filter_dated,
    filter_facts,
)
from caretally.schemas import QUANTITY


def seasonal_index(facts: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio to the monthly average, per known region and subgroup.

    Months without positive quantities are omitted, not zero-filled. A group's indexes average 1.
    """
    series_keys = ("region", "subgroup")
    monthly_average = F.avg("mean_quantity").over(Window.partitionBy(*series_keys))
    return (
        filter_active(filter_dated(facts), [QUANTITY], known=["region"])
        .groupBy(*series_keys, "period")
        .agg(total_quantity())
        .groupBy(*series_keys, month_of(F.col("period")).alias("calendar_month"))
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg("total_quantity").alias("mean_quantity"),
        )
        .withColumn("seasonal_index", F.col("mean_quantity") / monthly_average)
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compute the like-for-like year-over-year change in quantity per known state and month.

    Only municipalities with rows in both months are included, so that a missing report is not
    mistaken for a decrease.
    """
    prior_year_window = (
        Window.partitionBy("state", "municipality_code")
        .orderBy(month_index(F.col("period")))
        .rangeBetween(-12, -12)
    )
    quantity = F.col("total_quantity")
    prior_quantity = F.col("earlier_quantity")
    return (
        filter_active(filter_dated(facts), known=["state", "municipality_code"])
        .groupBy("state", "municipality_code", "period")
        .agg(total_quantity())
        .withColumn("earlier_quantity", F.max(quantity).over(prior_year_window))
        .filter(prior_quantity.isNotNull())
        .groupBy("state", "period")
        .agg(
            F.count("*").alias("n_municipalities"),
            total_quantity(quantity),
            F.sum(prior_quantity).alias("earlier_quantity"),
        )
        .withColumn(
            "change_pct",
            F.when(
                prior_quantity > 0,
                percentage(quantity - prior_quantity, prior_quantity),
            ),
        )
    )


def get_latest_populations(populations: DataFrame) -> DataFrame:
    """Return the latest positive estimate per municipality and year, taking the largest on ties."""
    return (
        populations.filter(F.col("population") > 0)
        .groupBy("municipality_code", "estimate_year")
        .agg(
            F.max(F.struct("published_on", "population"))["population"].alias(
                "population"
            )
        )
    )


def weighted_moving_average(
    facts: DataFrame, populations: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute each state's population-weighted moving average of monthly municipality volume.

    Also returns the rate per thousand inhabitants. Municipalities without a population estimate
    are excluded.
    """
    quantity = F.col("total_quantity").cast("decimal(19,0)")
    weight = F.col("population")
    state_monthly_df = (
        filter_active(filter_dated(facts), known=["state"])
        .groupBy("state", "municipality_code", "period")
        .agg(total_quantity())
        .withColumn("estimate_year", year_of(F.col("period")))
        .join(
            get_latest_populations(populations), ["municipality_code", "estimate_year"]
        )
        .groupBy("state", "period")
        .agg(
            F.count("*").alias("observations"),
            F.sum(quantity).alias("volume"),
            F.sum(quantity * weight).alias("weighted_volume"),
            F.sum(weight).alias("inhabitants"),
        )
    )
    trailing_window = (
        Window.partitionBy("state")
        .orderBy(month_index(F.col("period")))
        .rangeBetween(1 - window_months, Window.currentRow)
    )
    volume, weighted_volume, inhabitants = (
        F.sum(name).over(trailing_window).cast("double")
        for name in ("volume", "weighted_volume", "inhabitants")
    )
    return state_monthly_df.select(
        "state",
        "period",
        F.sum("observations").over(trailing_window).alias("n_observations"),
        (weighted_volume / inhabitants).alias("moving_average"),
        (1000 * volume / inhabitants).alias("per_thousand"),
    )


def build_monthly_series(
    facts: DataFrame, volume: Column, periods: Sequence[str]
) -> DataFrame:
    """Sum a volume per municipality code and subgroup into an array of ``volumes``, one per period.

    Periods without rows are null. The series is built in a single aggregation, because grouping by
    month and then sorting the months would shuffle nearly every fact twice.
    """
    period_sums = [
        F.sum(F.when(F.col("period") == period, volume)) for period in periods
    ]
    return (
        filter_facts(facts, Selection(periods=periods), known=["municipality_code"])
        .groupBy("municipality_code", "subgroup")
        .agg(F.array(period_sums).alias("volumes"))
    )


def sum_with_previous_month(
    facts: DataFrame, keys: Sequence[str], **metrics: Column
) -> DataFrame:
    """Sum each metric per key and ``period``, adding the prior month's sum as ``previous_<name>``.

    A month without rows has null sums and is included only if the previous month has rows. Each key
    and year is built in a single aggregation, with December duplicated as month 0 of the next year.
    Grouping by month and then sorting the months would shuffle nearly every fact twice.
    """
    month = month_of(F.col("period"))
    year_offset = F.col("carried")
    month_slot = F.col("slot")
    monthly_sums = [
        F.array([F.sum(F.when(month_slot == n, F.col(name))) for n in range(13)]).alias(
            name
        )
        for name in metrics
    ]
    yearly_df = (
        filter_dated(facts)
        .select(*keys, "period", *[expr.alias(name) for name, expr in metrics.items()])
        .withColumn(
            "carried",
            F.explode(F.when(month == 12, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn("slot", month - 12 * year_offset)
        .groupBy(*keys, (year_of(F.col("period")) + year_offset).alias("year"))
        .agg(*monthly_sums)
    )
    first_metric = next(iter(metrics))
    return (
        yearly_df.withColumn("slot", F.explode(F.lit(list(range(1, 13)))))
        .filter(
            F.get(first_metric, month_slot).isNotNull()
            | F.get(first_metric, month_slot - 1).isNotNull()
        )
        .select(
            *keys,
            format_period(F.col("year"), month_slot).alias("period"),
            *[F.get(name, month_slot).alias(name) for name in metrics],
            *[
                F.get(name, month_slot - 1).alias(f"previous_{name}")
                for name in metrics
            ],
        )
    )


def monthly_change_alerts(
    facts: DataFrame, min_previous: int = 100, min_change_pct: int = 50
) -> DataFrame:
    """Flag large month-over-month changes in volume per municipality and subgroup.

    A month without rows is more likely a missing report than a zero, so it raises no alert.
    """
    filtered_df = filter_active(facts, known=["municipality_code"])
    previous = F.col("previous_quantity")
    change = F.col(QUANTITY) - previous
    return (
        sum_with_previous_month(
            filtered_df, ["municipality_code", "subgroup"], quantity=or_zero(QUANTITY)
        )
        .filter(
            (previous >= min_previous)
            & (F.abs(change) * 100 >= previous * min_change_pct)
        )
        .withColumn("direction", F.when(change > 0, "rise").otherwise("fall"))
        .withColumn("change_pct", percentage(change, previous))
    )
