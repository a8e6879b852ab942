"""Number parsing for report cells, exact arithmetic, and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from caretally.schemas import TOTAL

CELL_VALUE_TYPE = DecimalType(24, 6)

# Placeholders that reports use for missing values.
MISSING_VALUE_MARKERS = ("", "-", "...", "....")

# Magnitude suffixes for compact labels, and the currency symbol.
MAGNITUDES = ((1_000_000_000, "B"), (1_000_000, "M"), (1_000, "K"))
CURRENCY = "R$ "

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]{1,15}(?:,[0-9]*)?|,[0-9]+)\z"


def _strip_thousands_separators(cell: Column) -> Column:
    return F.replace(cell, F.lit("."), F.lit(""))


def locale_number(cell: Column) -> Column:
    """Parse a number in Brazilian format, e.g. '1.234,56'. Return 0 for any other input."""
    number_text = _strip_thousands_separators(cell)
    number = F.replace(number_text, F.lit(","), F.lit(".")).try_cast(CELL_VALUE_TYPE)
    return F.when(number_text.rlike(_NUMBER_PATTERN), number).otherwise(
        F.lit(0).cast(CELL_VALUE_TYPE)
    )


def format_locale_number(number: Column, decimals: int) -> Column:
    """Format a number for reports, e.g. '1.234,56', using '-' for 0 or null."""
    formatted = F.translate(F.format_number(number, decimals), ",.", ".,")
    return F.when(number != 0, formatted).otherwise("-")


def is_unparsable(cell: Column) -> Column:
    """Check whether a cell is neither a valid number nor a missing-value marker."""
    return ~cell.isin(*MISSING_VALUE_MARKERS) & ~_strip_thousands_separators(
        cell
    ).rlike(_NUMBER_PATTERN)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact, truncating integer division. Spark's ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide a positive total by a count, rounding once (half up) to two decimal places."""
    hundredths = integer_divide(total % count * 200 + count, count * 2)
    return (integer_divide(total, count) + hundredths.cast("decimal(3,0)") / 100).cast(
        TOTAL
    )


def rounded_share(units: Column, part: Column, total: Column) -> Column:
    """Compute ``units * part / total`` exactly, rounded half away from zero to an integer.

    All inputs must be integers, and only ``part`` may be negative.
    """
    units, abs_part, total = (
        value.cast("decimal(19,0)") for value in (units, F.abs(part), total)
    )
    numerator = 2 * units * abs_part + total
    rounded = ((numerator - numerator % (2 * total)) / (2 * total)).cast(
        "decimal(28,0)"
    )
    return F.when(part < 0, -rounded).otherwise(rounded)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def format_scaled(total: Column, unit: int, decimals: int, suffix: str) -> Column:
    """Format ``total`` in multiples of ``unit``, with half-even rounding and no thousands separators."""
    pattern = F.lit("0." + "0" * decimals)
    formatted = F.call_function("format_number", total.cast("double") / unit, pattern)
    return F.concat(formatted, F.lit(suffix))


def format_compact(total: Column, decimals: int) -> Column:
    """Format a total in compact notation, e.g. '1.2K'. Values below 1,000 are not abbreviated."""
    scaled_labels = [
        F.when(total >= unit, format_scaled(total, unit, decimals, suffix))
        for unit, suffix in MAGNITUDES
    ]
    return F.coalesce(*scaled_labels, total.cast("string"))


def format_currency(number_text: Column) -> Column:
    """Prefix a formatted number with the currency symbol."""
    return F.concat(F.lit(CURRENCY), number_text)
