"""Selective fact lookups on a large store, using partition pruning and predicate pushdown.

Facts are partitioned by month. In a store prepared for lookups, files are sorted by region, state,
subgroup and name, and written in small pages with Parquet min/max indexes. A filter on any of the
first three columns then skips most pages. A name is first resolved to its states and months via the
places rollup, so the same filters apply. Other stores return the same rows but scan more data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.operators.browsing import NO_FILTER, PageFilter
from caretally.operators.filters import filter_equals, search_municipality
from caretally.sources.rollups import PLACES, read_rollup
from caretally.sources.store import Store

# A search matching more names than this is too broad to push down, and scans its months instead.
MAX_PUSHED_NAMES = 500


def lookup_facts(
    store: Store, choices: PageFilter = NO_FILTER, municipality: str | None = None
) -> DataFrame:
    """Return the facts matching ``choices`` and, if given, the exact ``municipality``.

    Includes all committed writes, merged or not. Duplicates are preserved and nulls never match.
    """
    parts = store.facts.parts(None if choices.period is None else [choices.period])
    name_filter = (
        F.lit(True) if municipality is None else F.col("municipality") == municipality
    )
    if municipality is not None or choices.search_text:
        places = read_rollup(store.facts, PLACES, parts).filter(name_filter)
        places = filter_equals(places, choices.region, choices.state)
        periods_agg = F.collect_set("period").alias("periods")
        places = search_municipality(places, choices.search_text).groupBy(
            "municipality", "state"
        )
        matches = places.agg(periods_agg).take(MAX_PUSHED_NAMES + 1)
        if len(matches) <= MAX_PUSHED_NAMES:
            periods = {period for place in matches for period in place["periods"]}
            parts = [part for part in parts if part.period in periods]
            name_filter = _isin_null_safe("municipality", matches) & _isin_null_safe(
                "state", matches
            )
    return choices.apply(store.read_facts(parts).filter(name_filter))


def _isin_null_safe(name: str, places: list) -> Column:
    values = {place[name] for place in places}
    in_values = F.col(name).isin(sorted(values - {None}))
    return in_values | F.col(name).isNull() if None in values else in_values
