"""Row filters, all pushed down to the scan. Values are bound as literals, never spliced into SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.periods import is_month, month_range
from caretally.functions.text import is_non_empty, matches_search


@dataclass(frozen=True)
class Selection:
    """The dashboard's four filter lists. An empty list matches all rows."""

    regions: Sequence[str] = ()
    states: Sequence[str] = ()
    periods: Sequence[str] = ()
    subgroups: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(isinstance(values, str) for values in vars(self).values()):
            raise TypeError("A selection takes lists of values, also for a single one.")

    def restrictions(self) -> dict[str, Sequence[str]]:
        """Return the non-empty filter lists, keyed by column name."""
        values_by_column = {
            "region": self.regions,
            "state": self.states,
            "period": self.periods,
            "subgroup": self.subgroups,
        }
        return {column: values for column, values in values_by_column.items() if values}


SELECT_ALL = Selection()


def filter_in(facts: DataFrame, selection: Selection) -> DataFrame:
    """Keep the facts that match every filter list in the selection."""
    for column, values in selection.restrictions().items():
        facts = facts.filter(F.col(column).isin(*values))
    return facts


def filter_equals(
    facts: DataFrame,
    region: str | None = None,
    state: str | None = None,
    period: str | None = None,
    subgroup: str | None = None,
) -> DataFrame:
    """Keep the facts that match all of the given values. ``None`` disables that filter."""
    filter_values = (region, state, period, subgroup)
    return filter_in(
        facts,
        Selection(*[() if value is None else (value,) for value in filter_values]),
    )


def filter_active(
    facts: DataFrame, positive: Sequence[str] = (), known: Sequence[str] = ()
) -> DataFrame:
    """Keep facts whose ``positive`` measures are above 0 and ``known`` dimensions are non-empty."""
    for measure in positive:
        facts = facts.filter(F.col(measure) > 0)
    for dimension in known:
        facts = facts.filter(is_non_empty(dimension))
    return facts


def filter_dated(df: DataFrame) -> DataFrame:
    """Keep the rows whose period is a valid month in any year."""
    return df.filter(is_month(F.col("period")))


def list_months_spanned(
    df: DataFrame,
    start: str | None = None,
    end: str | None = None,
    first_n: int | None = None,
) -> tuple[str, ...]:
    """List the months from ``start`` to ``end``, which default to the first and last in ``df``."""
    if not (start and end):
        min_period, max_period = (
            filter_dated(df).agg(F.min("period"), F.max("period")).first()
        )
        start = start or min_period
        end = end or max_period
    return month_range(start, end, first_n) if start and end else ()


def filter_facts(
    facts: DataFrame,
    selection: Selection = SELECT_ALL,
    positive: Sequence[str] = (),
    known: Sequence[str] = (),
) -> DataFrame:
    """Keep the facts that match the selection and pass ``filter_active``."""
    return filter_active(filter_in(facts, selection), positive, known)


def search_municipality(facts: DataFrame, search_text: str | None) -> DataFrame:
    """Keep facts whose municipality matches the search text, with ``_`` and ``%`` as wildcards."""
    return (
        facts.filter(matches_search(F.col("municipality"), search_text))
        if search_text
        else facts
    )
