"""Column expressions for the two measures, quantity and amount."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.schemas import AMOUNT, QUANTITY, TOTAL

# Below this threshold, doubles are accurate to a quarter of a cent, and are cheaper than decimals.
_MAX_EXACT_CENTS = 2**50


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total_quantity(quantity: Column | str = QUANTITY) -> Column:
    """Sum quantities as ``total_quantity``, returning 0 for empty or all-null input."""
    return or_zero(F.sum(quantity)).alias("total_quantity")


def total_amount(amount: Column | str = AMOUNT) -> Column:
    """Sum amounts exactly as ``total_amount``, returning 0 for empty or all-null input."""
    return or_zero(F.sum(amount)).cast(TOTAL).alias("total_amount")


def sum_measures() -> list[Column]:
    """Sum both measures."""
    return [total_quantity(), total_amount()]


def count_and_sum_measures() -> list[Column]:
    """Count rows as ``n_rows`` and sum both measures."""
    return [F.count("*").alias("n_rows"), *sum_measures()]


def merge_partial_totals() -> list[Column]:
    """Merge partial aggregates produced by ``count_and_sum_measures``."""
    return [
        or_zero(F.sum("n_rows")).alias("n_rows"),
        total_quantity("total_quantity"),
        total_amount("total_amount"),
    ]


def reported_value() -> Column:
    """Return a half row's quantity or amount, depending on its ``measure`` column."""
    measure = F.col("measure")
    value = F.when(measure == QUANTITY, F.col(QUANTITY)).when(
        measure == AMOUNT, F.col(AMOUNT)
    )
    return value.cast(TOTAL)


def to_units(measure: str) -> Column:
    """Convert a measure to an integer in its smallest unit (procedures or cents)."""
    if measure != AMOUNT:
        return F.col(measure)
    cents = F.col(AMOUNT).cast("double") * 100
    rounded = F.when(F.abs(cents) < _MAX_EXACT_CENTS, F.rint(cents).cast("long"))
    return rounded.otherwise((F.col(AMOUNT) * 100).cast("long"))


def units_per_value() -> Column:
    """Return the scale factor for a row's ``measure``: 100 for amounts, otherwise 1."""
    return F.when(F.col("measure") == AMOUNT, 100).otherwise(1)


def from_units(units: Column | str) -> Column:
    """Convert a value in smallest units back to the measure's original scale, as a double."""
    units = F.col(units) if isinstance(units, str) else units
    return units.cast("double") / units_per_value()
