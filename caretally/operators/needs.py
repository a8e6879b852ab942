"""Compare each municipality's care volume with the volume expected for its population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.periods import month_of, year_of
from caretally.operators.filters import filter_dated
from caretally.operators.scaling import broadcast_if_small, materialize
from caretally.operators.trends import get_latest_populations
from caretally.schemas import QUANTITY
from caretally.session import small_tasks


def compute_care_gaps(facts: DataFrame, populations: DataFrame) -> DataFrame:
    """Compare ``observed`` and ``expected`` volume per municipality, subgroup and year.

    Expected volume is population times the subgroup's per capita rate, summed over reported months
    only, so a missing report is not a gap. Negative values count as 0, and municipalities without a
    population estimate are excluded. ``is_gap`` flags zero observed but positive expected volume.
    """
    month = month_of(F.col("period"))
    volume = F.greatest(QUANTITY, F.lit(0))
    monthly_totals = F.array(
        [F.sum(F.when(F.col("month") == n, volume)) for n in range(1, 13)]
    )
    latest_populations = get_latest_populations(populations).withColumnRenamed(
        "estimate_year", "year"
    )
    yearly_volumes = (
        filter_dated(facts.dropna(subset=QUANTITY))
        .withColumn("month", month)
        .groupBy(
            "municipality_code", "subgroup", year_of(F.col("period")).alias("year")
        )
        .agg(monthly_totals.alias("volumes"), F.sum(volume).alias("observed"))
        .join(latest_populations, ["municipality_code", "year"])
    )
    with small_tasks(facts.sparkSession):
        yearly_volumes = materialize(yearly_volumes)
    monthly_volumes = [F.get("volumes", n) for n in range(12)]
    covered_populations = [
        F.when(month_volume.isNotNull(), F.col("population").cast("double"))
        for month_volume in monthly_volumes
    ]
    rates = [
        F.sum(month_volume.cast("double")) / F.sum(population)
        for month_volume, population in zip(monthly_volumes, covered_populations)
    ]
    subgroup_rates = yearly_volumes.groupBy("subgroup", "year").agg(
        F.array(rates).alias("rates")
    )
    expected = sum(
        F.zeroifnull(population * F.get("rates", n))
        for n, population in enumerate(covered_populations)
    )
    return yearly_volumes.join(
        broadcast_if_small(subgroup_rates), ["subgroup", "year"]
    ).select(
        "municipality_code",
        "subgroup",
        "year",
        "population",
        F.size(F.array_compact("volumes")).cast("long").alias("n_months"),
        "observed",
        expected.alias("expected"),
        F.try_divide("observed", expected).alias("ratio"),
        ((F.col("observed") == 0) & (expected > 0)).alias("is_gap"),
    )
