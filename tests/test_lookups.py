"""Test that lookups and served results match full-scan queries while skipping most fact rows."""

import pytest
from pyspark.sql import DataFrame

from caretally.jobs import loading, lookups, maintenance, serving
from caretally.operators import browsing, kpis, rankings, summaries
from caretally.operators.browsing import PageFilter
from caretally.sources.inputs import read_table
from caretally.sources.store import Store
from tests.comparing import rows_of
from tests.test_jobs import VALID_FILES

FACT_QUERIES = {
    "cross_section_matrix": rankings.heat_map,
    "dimension_values": browsing.dimension_values,
    "kpi_summary": kpis.kpi_summary,
    "period_totals": summaries.period_totals,
    "region_period_summary": summaries.region_period_summary,
    "region_share": summaries.region_share,
    "state_period_summary": summaries.state_period_summary,
    "states_in_regions": browsing.states_in_regions,
}


@pytest.fixture(scope="module")
def changed_store(spark, awkward_dir, tmp_path_factory):
    """Return a store after a merge, a partial reload and an append."""
    store = Store(spark, str(tmp_path_factory.mktemp("changed")))
    half_rows = read_table(spark, awkward_dir, "half_rows")
    store.facts.prepare_for_lookups()
    maintenance.append_and_merge(read_table(spark, awkward_dir, "facts"), store)
    serving.get_result(store, "kpi_summary")
    maintenance.reload_periods(half_rows.filter("half_id < 30"), store, ["2025-12"])
    maintenance.append_facts(half_rows.filter("period != '2025-12'"), store)
    return store


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Load a month of unsorted synthetic facts: 8,000 municipalities (8 states) x 49 subgroups."""
    store = Store(spark, str(tmp_path_factory.mktemp("large")))
    facts = spark.range(8_000 * 49).selectExpr(
        "id AS fact_id",
        "'place ' || id % 8000 AS municipality",
        "'S' || id % 8 AS state",
        "'R' || id % 4 AS region",
        "'G' || id % 49 AS subgroup",
        "'2025-01' AS period",
    )
    maintenance.append_facts(facts.filter("state < 'S4'"), store)
    store.facts.prepare_for_lookups()
    maintenance.append_facts(
        facts.filter("state >= 'S4'"), Store(spark, store.location)
    )
    return store


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("choices", "municipality", "n_found"),
    [
        (PageFilter(subgroup="G7"), None, 8_000),
        (PageFilter(state="S3"), None, 49_000),
        (PageFilter(), "place 4321", 49),
        (PageFilter(search_text="ACE 432_"), "place 4321", 49),
        (PageFilter(search_text="E 4321"), None, 49),
    ],
)
def test_selective_lookup_skips_most_rows(large_store, choices, municipality, n_found):
    result_df = lookups.lookup_facts(large_store, choices, municipality).select(
        "fact_id"
    )
    assert (
        n_found
        == result_df.count()
        <= count_scanned_rows(result_df)
        < 0.15 * 8_000 * 49
    )


@pytest.mark.parametrize("max_names", [0, 500], ids=["too many names", "pushed names"])
def test_lookups_match_full_scan_after_merge_and_reload(
    changed_store, monkeypatch, max_names
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_NAMES", max_names)
    for period, text in ((None, "%"), ("2025-12", "a"), (None, "no such name")):
        page_filter = PageFilter(period=period, search_text=text)
        result_df = lookups.lookup_facts(changed_store, page_filter)
        assert rows_of(result_df) == rows_of(
            page_filter.apply(changed_store.read_facts())
        )


@pytest.mark.parametrize("name", serving.RESULTS)
def test_served_result_matches_fact_query_and_reads_only_rollup(changed_store, name):
    served_df = serving.get_result(changed_store, name)
    expected_df = FACT_QUERIES[name](changed_store.read_facts())
    assert served_df.dtypes == expected_df.dtypes and rows_of(served_df) == rows_of(
        expected_df
    )
    assert all("/_rollup/" in path for path in served_df.inputFiles())


def test_refresh_scans_new_rows_once_and_serving_does_not_rescan(
    make, store, monkeypatch
):
    scan, scan_calls = store.facts._scan, []
    monkeypatch.setattr(
        store.facts, "_scan", lambda parts: scan_calls.append(parts) or scan(parts)
    )
    loading.full_refresh(make.reports(VALID_FILES), make.geo(), store)
    assert (
        serving.get_result(store, "kpi_summary").first().n_rows == 3
        and len(scan_calls) == 1
    )
