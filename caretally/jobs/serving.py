"""Serve recurring dashboard queries from a store while loads are running.

Results come from the store's rollups; facts are only read for writes that were never rolled up.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caretally.operators.browsing import dimension_values, states_in_regions
from caretally.operators.kpis import kpi_summary
from caretally.operators.rankings import heat_map
from caretally.operators.summaries import period_totals, region_share
from caretally.sources.rollups import CELLS, read_condensed_facts, read_rollup
from caretally.sources.store import VIEWS, Store

_RESULTS_WITH_NAMES = VIEWS | {"kpi_summary": kpi_summary}
_CELL_RESULTS = {
    "cross_section_matrix": heat_map,
    "dimension_values": dimension_values,
    "period_totals": period_totals,
    "region_share": region_share,
}
RESULTS = (*_RESULTS_WITH_NAMES, *_CELL_RESULTS, "states_in_regions")


def get_result(store: Store, name: str, regions: Sequence[str] = ()) -> DataFrame:
    """Return one of the ``RESULTS`` as of the fact table's latest commit.

    That commit may come from any session or process. The DataFrame reads a fixed snapshot and is
    unaffected by concurrent writes. ``regions`` selects the regions for ``states_in_regions``.
    """
    if name not in RESULTS:
        raise ValueError(f"A store serves {RESULTS}, not {name!r}.")
    if name in _RESULTS_WITH_NAMES:
        return _RESULTS_WITH_NAMES[name](read_condensed_facts(store.facts))
    cells = read_rollup(store.facts, CELLS)
    return (
        _CELL_RESULTS[name](cells)
        if name in _CELL_RESULTS
        else states_in_regions(cells, regions)
    )
