"""The reporting window for the named download, seasonality and forecast queries.

Operators and jobs do not use this window: they process all months in their input.
"""

from pyspark.sql import DataFrame

from caretally.functions.periods import month_range
from caretally.operators.filters import Selection, filter_in

REPORTING_WINDOW = month_range("2024-01", "2026-01")


def filter_reporting_window(facts: DataFrame) -> DataFrame:
    """Filter facts to the periods in the reporting window."""
    return filter_in(facts, Selection(periods=REPORTING_WINDOW))
