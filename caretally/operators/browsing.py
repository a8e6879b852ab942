"""Queries for the data page: filter options, name search, and sorted pagination of facts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import integer_divide
from caretally.functions.text import is_non_empty, matches_search
from caretally.operators.filters import filter_equals, search_municipality
from caretally.operators.paging import get_sorted_slice
from caretally.operators.scaling import with_position
from caretally.schemas import BUSINESS_COLUMNS

# The last two columns are tiebreakers that make the order deterministic, so pages never overlap.
BROWSE_ORDER = ("municipality", "period", "subgroup", "municipality_code", "fact_id")

# User-facing column headers.
DISPLAY_NAMES = {
    "municipality": "Município",
    "municipality_code": "Código IBGE",
    "state": "UF",
    "region": "Região",
    "subgroup": "Subgrupo de Procedimento",
    "period": "Período",
    "quantity": "Qtd. Aprovada",
    "amount": "Valor Aprovado (R$)",
}

PAGE_SIZE = 50


@dataclass(frozen=True)
class PageFilter:
    """The data page's four single-select filters and search text. ``None`` disables a filter."""

    region: str | None = None
    state: str | None = None
    period: str | None = None
    subgroup: str | None = None
    search_text: str | None = None

    def apply(self, facts: DataFrame) -> DataFrame:
        """Return the facts that match the filters and search text."""
        filtered = filter_equals(
            facts, self.region, self.state, self.period, self.subgroup
        )
        return search_municipality(filtered, self.search_text)


NO_FILTER = PageFilter()


def dimension_values(facts: DataFrame) -> DataFrame:
    """List the four filters' sorted options in one scan, excluding unknown regions and states."""
    dimensions = ["region", "state", "period", "subgroup"]
    values = (
        facts.select(dimensions)
        .distinct()
        .unpivot([], dimensions, "dimension", "value")
    )
    options = values.filter(
        F.col("dimension").isin("period", "subgroup") | is_non_empty("value")
    )
    return with_position(options.distinct(), ["value"], within=["dimension"])


def states_in_regions(facts: DataFrame, regions: Sequence[str] = ()) -> DataFrame:
    """List the states recorded under ``regions``, or all known states if no regions are given."""
    condition = F.col("region").isin(*regions) if regions else is_non_empty("state")
    return with_position(
        facts.filter(condition).select("state").dropna().distinct(), ["state"]
    )


def count_search_matches(facts: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """Count the facts per matching municipality for each search text, in a single pass."""
    name = F.col("municipality")
    matches = F.array(
        [F.when(matches_search(name, text), text) for text in set(search_texts)]
    )
    municipality_counts = facts.groupBy("municipality", "state").agg(
        F.count("*").alias("n_rows")
    )
    return municipality_counts.select(
        F.explode(F.array_compact(matches)).alias("search_text"), "*"
    )


def count_pages(matches: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row with ``total_rows`` and ``total_pages``. Empty input counts as one page."""
    if page_size < 1:
        raise ValueError("The page size must be at least 1.")
    n_pages = integer_divide(F.count("*") + (page_size - 1), page_size)
    return matches.agg(
        F.count("*").alias("total_rows"),
        F.greatest(n_pages, F.lit(1)).alias("total_pages"),
    )


def get_page(
    facts: DataFrame,
    page_filter: PageFilter = NO_FILTER,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of matching facts with the total row and page counts. ``page`` is 1-based."""
    if page < 1:
        raise ValueError("Pages are counted from 1.")
    matches = page_filter.apply(facts).select("fact_id", *BUSINESS_COLUMNS)
    counts = count_pages(matches, page_size).select(F.struct("*")).scalar()
    return (
        get_sorted_slice(matches, BROWSE_ORDER, (page - 1) * page_size, page_size)
        .withColumn("counts", counts)
        .select("position", *BUSINESS_COLUMNS, "counts.*")
        .orderBy("position")
    )


def select_display_columns(facts: DataFrame) -> DataFrame:
    """Select the business columns, aliased to their display names."""
    return facts.select(
        [
            F.col(name).alias(display_name)
            for name, display_name in DISPLAY_NAMES.items()
        ]
    )
