"""Concentration metrics for procedure volume across the municipalities of a region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import percentage, integer_divide
from caretally.operators.filters import filter_active
from caretally.operators.order_statistics import rank_values
from caretally.schemas import QUANTITY


def regional_concentration(facts: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share per region and month.

    Gini is defined over all pairs of municipalities, but ranking avoids a self-join. To sum the
    pairwise differences, add each volume once per smaller one and subtract it once per larger one.
    """
    volumes = (
        filter_active(facts, [QUANTITY], known=["region", "municipality_code"])
        .groupBy("region", "period", "municipality_code")
        .agg(F.sum(QUANTITY).alias("units"))
    )
    units = F.col("units")
    frequency = F.col("frequency")
    n = F.col("n")
    n_above = n - F.col("below") - frequency
    n_in_top_decile = F.greatest(
        F.least(integer_divide(n + 9, 10) - n_above, frequency), F.lit(0)
    )
    total = F.sum(units * frequency)
    pairwise_diff_sum = F.sum(
        (units * frequency).cast("decimal(19,0)") * (F.col("below") - n_above)
    )
    return (
        rank_values(volumes, ["region", "period"])
        .groupBy("region", "period")
        .agg(
            F.max(n).alias("n_municipalities"),
            total.alias("total_quantity"),
            (pairwise_diff_sum.cast("double") / F.max(n) / total).alias("gini"),
            percentage(F.sum(units * n_in_top_decile), total).alias("top_tenth_pct"),
        )
    )
