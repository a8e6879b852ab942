"""Extreme outliers: values strictly above the fence Q3 + 3 * (Q3 - Q1), using exact quartiles.

Volumes have a long upper tail and are bounded at zero, so there is no lower fence.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import from_units, to_units
from caretally.functions.numbers import integer_divide
from caretally.operators.filters import filter_active
from caretally.operators.order_statistics import (
    OUTER_QUARTILES,
    compute_exact_quantiles,
    unpivot_positive_values,
    quantile,
    rank_values,
)
from caretally.operators.scaling import broadcast_if_small, materialize, top
from caretally.schemas import AMOUNT, FACT_KEY, MEASURES, QUANTITY, TOTAL

FENCE_IQR_MULTIPLIER = Decimal(3)


def compute_upper_fences(
    values: DataFrame, keys: Sequence[str], reach: Decimal = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's upper ``fence``, Q3 + ``reach`` * IQR, and its floor as ``limit``."""
    return compute_exact_quantiles(values, keys, OUTER_QUARTILES).select(
        *keys, *_fence(reach)
    )


def extreme_outliers(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    reach: Decimal = FENCE_IQR_MULTIPLIER,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` largest facts above each measure's upper fence."""
    id_cols = ["position", "fact_id", "municipality", "state", "region", "value"]

    def get_top_values(measure: str) -> DataFrame:
        top_facts = top(
            filter_active(facts, [measure]), n, [F.desc(measure), "fact_id"]
        )
        with_value = top_facts.withColumn("value", F.col(measure).cast(TOTAL))
        return unpivot_positive_values(with_value, [measure], id_cols)

    fences = compute_upper_fences(
        unpivot_positive_values(facts, measures), ["measure"], reach
    )
    return (
        reduce(DataFrame.union, map(get_top_values, measures))
        .join(F.broadcast(fences), "measure")
        .filter(F.col("units") > F.col("limit"))
        .select("measure", *id_cols, from_units("fence").alias("fence"))
    )


def unit_cost_outliers(
    facts: DataFrame, reach: Decimal = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Return facts whose cost per procedure, truncated to cents, is an outlier in their subgroup.

    A large amount often just reflects a large municipality. A high unit cost suggests an error,
    such as a quantity and an amount from different versions of a report.
    """
    unit_cents = integer_divide(to_units(AMOUNT), F.col(QUANTITY))
    costs = filter_active(facts, MEASURES).withColumn("units", unit_cents)
    return (
        costs.join(
            broadcast_if_small(compute_upper_fences(costs, ["subgroup"], reach)),
            "subgroup",
        )
        .filter(F.col("units") > F.col("limit"))
        .select(
            "fact_id",
            *FACT_KEY,
            *MEASURES,
            (F.col("units") / 100).alias("unit_cost"),
            (F.col("fence").cast("double") / 100).alias("fence"),
        )
    )


def hub_municipalities(
    facts: DataFrame, reach: Decimal = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Find likely care hubs: municipalities whose volume is an outlier for a subgroup and month.

    Care is recorded where it is delivered, so a municipality serving its neighbours stands out.
    """
    code_col = "municipality_code"
    peer_keys = ["subgroup", "period"]
    volumes = materialize(
        filter_active(facts, [QUANTITY], known=[code_col])
        .groupBy(code_col, *peer_keys)
        .agg(F.sum(QUANTITY).alias("units"))
    )
    outlier_stats = (
        volumes.join(
            broadcast_if_small(compute_upper_fences(volumes, peer_keys, reach)),
            peer_keys,
        )
        .filter(F.col("units") > F.col("limit"))
        .groupBy(code_col)
        .agg(
            F.count("*").alias("n_extreme"),
            F.count_distinct("subgroup").alias("n_subgroups"),
            F.count_distinct("period").alias("n_periods"),
            F.sum("units").alias("extreme_quantity"),
        )
    )
    return (
        volumes.groupBy(code_col)
        .agg(F.count("*").alias("n_cells"))
        .join(outlier_stats, code_col)
    )


def peel_outliers(facts: DataFrame, reach: Decimal = FENCE_IQR_MULTIPLIER) -> DataFrame:
    """Iteratively trim each subgroup's quantity outliers until no value exceeds the fence.

    The facts are scanned once to build ranked counts of their distinct quantities. Trimming only
    removes the largest values, so the ranks stay valid and each iteration updates just one number
    per subgroup: the count of remaining values.
    """
    ranked = rank_values(
        unpivot_positive_values(facts, [QUANTITY], ["subgroup"]), ["subgroup"]
    )
    ranked = materialize(ranked.select("subgroup", "units", "frequency", "below", "n"))
    pending = ranked.filter("below = 0").select("subgroup", F.col("n").alias("n_left"))
    has_converged = F.col("n_kept") == F.col("n_left")
    results = []
    while not results or not pending.isEmpty():
        trimmed = materialize(_trim_outliers_once(ranked, pending, reach))
        results.append(
            trimmed.filter(has_converged).withColumn("rounds", F.lit(len(results)))
        )
        pending = trimmed.filter(~has_converged).select(
            "subgroup", F.col("n_kept").alias("n_left")
        )
    n_removed = (F.col("n") - F.col("n_kept")).alias("n_removed")
    return reduce(DataFrame.union, results).select(
        "subgroup",
        "rounds",
        "n_kept",
        n_removed,
        F.col("fence").cast("double"),
        "mean_kept",
    )


def _trim_outliers_once(
    ranked: DataFrame, pending: DataFrame, reach: Decimal
) -> DataFrame:
    """Compute the fence of each subgroup's ``n_left`` lowest values and summarize the inliers."""
    units = F.col("units")
    frequency = F.col("frequency")
    quartiles = [
        quantile(percent, "n_left").alias(q) for q, percent in OUTER_QUARTILES.items()
    ]
    fences = (
        ranked.join(pending, "subgroup").groupBy("subgroup", "n_left").agg(*quartiles)
    )
    return (
        ranked.join(fences.select("subgroup", "n_left", *_fence(reach)), "subgroup")
        .filter((F.col("below") < F.col("n_left")) & (units <= F.col("limit")))
        .groupBy("subgroup", "n", "n_left", "fence")
        .agg(
            F.sum(frequency).alias("n_kept"),
            (F.sum(units.cast("double") * frequency) / F.sum(frequency)).alias(
                "mean_kept"
            ),
        )
    )


def _fence(reach: Decimal) -> tuple[Column, Column]:
    fence = F.col("q3") + (F.col("q3") - F.col("q1")) * reach
    return fence.alias("fence"), F.floor(fence).cast("long").alias("limit")
