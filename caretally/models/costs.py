"""Imputation of missing amounts, trained on the facts that have both measures.

A procedure's unit cost is modelled as its subgroup's typical price times its municipality's price
level. Both are means on the log scale, which limits the influence of large outliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.operators.filters import filter_active
from caretally.operators.scaling import broadcast_if_small, materialize
from caretally.schemas import AMOUNT, QUANTITY

# Shrink each price level by adding this many pseudo-observations at the typical price.
_LEVEL_PRIOR = 5


def impute_missing_amounts(
    facts: DataFrame, holdout_periods: Sequence[str] = ()
) -> DataFrame:
    """Return an ``estimate`` for each row with a positive quantity and a null amount.

    Complete rows in ``holdout_periods`` are excluded from training and also estimated for
    evaluation, with ``role`` set to 'holdout'. ``baseline`` prices a row at its subgroup's overall
    unit cost. Subgroups with no paid training rows are omitted.
    """
    active = filter_active(facts, [QUANTITY])
    is_paid = F.col(AMOUNT) > 0
    is_holdout = F.col("period").isin(*holdout_periods)
    prices, price_levels = _fit(active.filter(is_paid & ~is_holdout))
    is_missing = F.col(AMOUNT).isNull()
    return (
        active.filter(is_missing | (is_paid & is_holdout))
        .join(prices, "subgroup")
        .join(price_levels, "municipality_code", "left")
        .select(
            "fact_id",
            F.when(is_missing, "missing").otherwise("holdout").alias("role"),
            QUANTITY,
            AMOUNT,
            (F.col(QUANTITY) * F.col("unit_cost")).alias("baseline"),
            (F.col(QUANTITY) * F.exp(F.col("log_price") + or_zero("log_level"))).alias(
                "estimate"
            ),
        )
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the estimate and baseline on the holdout rows."""

    def mean_abs_log_error(col_name: str) -> Column:
        return F.avg(F.abs(F.log(F.col(col_name) / F.col(AMOUNT)))).alias(
            f"{col_name}_error"
        )

    return estimates.agg(
        F.count(AMOUNT).alias("n"),
        mean_abs_log_error("estimate"),
        mean_abs_log_error("baseline"),
    )


def _fit(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the subgroup prices and municipality price levels in a single scan."""
    amount = F.col(AMOUNT).cast("double")
    aggregates = materialize(
        training.groupBy("municipality_code", "subgroup").agg(
            F.count("*").alias("n"),
            F.sum(F.log(amount / F.col(QUANTITY))).alias("log_sum"),
            F.sum(amount).alias("paid"),
            F.sum(QUANTITY).alias("done"),
        )
    )
    prices = broadcast_if_small(
        aggregates.groupBy("subgroup").agg(
            (F.sum("paid") / F.sum("done")).alias("unit_cost"),
            (F.sum("log_sum") / F.sum("n")).alias("log_price"),
        )
    )
    residual_sum = F.sum(F.col("log_sum") - F.col("n") * F.col("log_price"))
    price_levels = (
        filter_active(aggregates, known=["municipality_code"])
        .join(prices, "subgroup")
        .groupBy("municipality_code")
        .agg((residual_sum / (F.sum("n") + _LEVEL_PRIOR)).alias("log_level"))
    )
    return prices, broadcast_if_small(price_levels)
