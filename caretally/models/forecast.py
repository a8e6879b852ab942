"""Demand forecasts for every municipality and subgroup.

Log demand is modelled as a per-series level plus a per-subgroup seasonal effect. A series has at
most two observations per calendar month, so seasonality is pooled across municipalities. The level
is a median, because one-off campaigns and missing reports would heavily skew a mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.functions.periods import add_months, month_of
from caretally.operators.filters import filter_dated
from caretally.operators.scaling import broadcast_if_small, materialize
from caretally.operators.trends import build_monthly_series
from caretally.schemas import QUANTITY
from caretally.session import small_tasks
from caretally.sources.table import collect_periods

MIN_TRAINING_MONTHS = 6

# The level is estimated from the most recent year of a series.
_LEVEL_MONTHS = 12
# Clip log deviations to this magnitude to limit the impact of spikes on a seasonal effect.
_MAX_DEVIATION = 1.0
# Shrink each seasonal effect toward 0 by adding this many pseudo-observations with no effect.
_SEASON_PRIOR = 5


def demand_forecast(
    facts: DataFrame, last_training_period: str, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months past the last training month, for series with enough history.

    ``baseline`` is the demand in the series' last training month. ``actual`` is the observed demand
    in the forecast month, or null if there is none; it never affects a forecast.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one month.")
    forecast_periods = [
        add_months(last_training_period, step + 1) for step in range(horizon)
    ]
    prior_periods = collect_periods(
        filter_dated(facts).filter(F.col("period") < last_training_period)
    )
    with small_tasks(facts.sparkSession):
        series = materialize(
            _build_series(
                facts, [*sorted(prior_periods), last_training_period], forecast_periods
            )
        )

    def get_seasonal_effect(month: Column) -> Column:
        return or_zero(F.try_element_at("seasons", month))

    def deseasonalize(observation: Column) -> Column:
        demand = observation["demand"]
        return F.when(
            demand > 0, F.log1p(demand) - get_seasonal_effect(observation["month"])
        ).otherwise(0.0)

    recent_log_demand = F.transform(F.slice("history", 1, _LEVEL_MONTHS), deseasonalize)
    level = F.col("level")
    period = F.get(F.lit(forecast_periods), F.col("step"))
    prediction = F.greatest(
        F.expm1(level + get_seasonal_effect(month_of(period))), F.lit(0.0)
    )
    return (
        series.join(
            broadcast_if_small(_compute_seasonal_effects(series)), "subgroup", "left"
        )
        .withColumn("level", _median(recent_log_demand))
        .select("*", F.posexplode("later").alias("step", "actual"))
        .select(
            "municipality_code",
            "subgroup",
            period.alias("period"),
            "actual",
            F.col("history")[0]["demand"].alias("baseline"),
            F.when(level > 0, prediction).otherwise(0.0).alias("forecast"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and baseline on months with actuals."""

    def mean_abs_log_error(col_name: str) -> Column:
        return F.avg(F.abs(F.log1p(col_name) - F.log1p("actual"))).alias(
            f"{col_name}_error"
        )

    return forecasts.agg(
        F.count("actual").alias("n"),
        mean_abs_log_error("forecast"),
        mean_abs_log_error("baseline"),
    )


def _build_series(
    facts: DataFrame, training_periods: Sequence[str], forecast_periods: Sequence[str]
) -> DataFrame:
    """Return one row per series: training ``history``, newest first, and actuals in ``later``."""
    demand = F.greatest(QUANTITY, F.lit(0))
    months = (
        F.lit([int(period[5:]) for period in training_periods])
        .cast("array<int>")
        .alias("month")
    )
    observations = F.arrays_zip(
        months, F.slice("volumes", 1, len(training_periods)).alias("demand")
    )
    return (
        build_monthly_series(facts, demand, [*training_periods, *forecast_periods])
        .withColumns(
            {
                "history": F.reverse(
                    F.filter(observations, lambda obs: obs["demand"].isNotNull())
                ),
                "later": F.slice(
                    "volumes", len(training_periods) + 1, len(forecast_periods)
                ),
            }
        )
        .filter(F.size("history") >= MIN_TRAINING_MONTHS)
        .drop("volumes")
    )


def _compute_seasonal_effects(series: DataFrame) -> DataFrame:
    """Per subgroup, map each calendar month to its mean log deviation from the series medians."""
    active_months = F.filter("history", lambda obs: obs["demand"] > 0)
    deviation = F.log1p("demand") - F.log1p("usual")
    clipped = F.greatest(
        F.least(deviation, F.lit(_MAX_DEVIATION)), F.lit(-_MAX_DEVIATION)
    )
    # Decimal sums are independent of row order, which makes forecasts exactly reproducible.
    effect = F.sum(clipped.cast("decimal(7,6)")).cast("double") / (
        F.count("*") + _SEASON_PRIOR
    )
    return (
        series.select("subgroup", active_months.alias("active"))
        .withColumn("usual", _median(F.col("active.demand")))
        .select("subgroup", "usual", F.inline_outer("active"))
        .dropna(subset="month")
        .groupBy("subgroup", "month")
        .agg(effect.alias("effect"))
        .groupBy("subgroup")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "effect"))).alias(
                "seasons"
            )
        )
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            sorted_values[F.shiftright(size - 1, 1)]
            + sorted_values[F.shiftright(size, 1)]
        ) / 2

    # Bind the array to a lambda variable so it is evaluated and sorted once, not per reference.
    return F.transform(
        F.array(F.sort_array(values)),
        lambda v: F.when(F.size(v) > 0, median_of_sorted(v)),
    )[0]
