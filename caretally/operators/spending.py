"""Decomposition of month-over-month spending changes by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero, to_units
from caretally.functions.numbers import rounded_share
from caretally.operators.filters import filter_active
from caretally.operators.trends import sum_with_previous_month
from caretally.schemas import AMOUNT, QUANTITY, TOTAL


def spending_change_breakdown(facts: DataFrame) -> DataFrame:
    """Decompose each state's monthly spending change into four components that sum to it exactly.

    A *service* is one subgroup in one municipality, and is active in a month if both its measures
    have positive totals. For services active in both months, ``volume_effect`` is the change in
    quantity at the previous unit cost, and ``cost_effect`` is the residual. Services active in
    only one month count as ``entered`` or ``exited``. Only states active in both months are
    returned.
    """
    services_df = sum_with_previous_month(
        filter_active(facts, known=["state", "municipality_code"]),
        ["state", "municipality_code", "subgroup"],
        quantity=or_zero(QUANTITY),
        cents=or_zero(to_units(AMOUNT)),
    )
    quantity, cents, previous_quantity, previous_cents = map(
        F.col, ("quantity", "cents", "previous_quantity", "previous_cents")
    )
    is_active = (or_zero(quantity) > 0) & (cents > 0)
    was_active = (or_zero(previous_quantity) > 0) & (previous_cents > 0)
    volume_effect = rounded_share(
        previous_cents, quantity - previous_quantity, previous_quantity
    )
    components = {
        "previous_amount": F.when(was_active, previous_cents),
        "total_amount": F.when(is_active, cents),
        "volume_effect": F.when(was_active & is_active, volume_effect),
        "cost_effect": F.when(was_active & is_active, cents - previous_cents),
        "entered": F.when(is_active & ~was_active, cents),
        "exited": F.when(was_active & ~is_active, previous_cents),
    }
    agg_exprs = [
        (or_zero(F.sum(component)).cast("decimal(30,0)") / 100).cast(TOTAL).alias(name)
        for name, component in components.items()
    ]
    return (
        services_df.groupBy("state", "period")
        .agg(*agg_exprs)
        .filter((F.col("previous_amount") > 0) & (F.col("total_amount") > 0))
        .withColumn(
            "cost_effect", (F.col("cost_effect") - F.col("volume_effect")).cast(TOTAL)
        )
    )
