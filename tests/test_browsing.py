"""Tests for filters, pagination, the heat map pivot and CSV export."""

import csv

import pytest

from caretally.operators import browsing, filters, kpis, rankings
from caretally.schemas import BUSINESS_COLUMNS, FACTS_SCHEMA
from caretally.sources import csv_export
from caretally.sources.inputs import read_table
from tests.comparing import rows_of


def test_filter_values_are_safe_from_sql_injection(make):
    injection = "x') OR ('1' = '1"
    facts = make.facts({"region": injection}, {"region": "x"}, {"region": None})
    selection = filters.Selection(regions=[injection, injection])
    assert rows_of(filters.filter_in(facts, selection), "region") == [(injection,)]
    assert filters.filter_in(facts, filters.SELECT_ALL).count() == 3


def test_selection_rejects_bare_string():
    with pytest.raises(TypeError, match="lists of values"):
        filters.Selection(regions="North")


def test_filter_equals_matches_empty_string_and_ignores_none(make):
    facts = make.facts({"state": ""}, {"state": "NA"}, {"state": None})
    assert rows_of(filters.filter_equals(facts, state=""), "state") == [("",)]
    assert filters.filter_equals(facts, state=None).count() == 3


def test_home_dashboard_is_all_zeros_when_no_rows_match(facts):
    dashboard = kpis.home_dashboard(facts, filters.Selection(states=["nowhere"]))
    assert rows_of(dashboard, "panel", "value") == [("kpi", 0)] * 7


@pytest.mark.parametrize(("n_rows", "pages"), [(0, 1), (50, 1), (51, 2)])
def test_page_count(spark, n_rows, pages):
    assert rows_of(browsing.count_pages(spark.range(n_rows))) == [(n_rows, pages)]


def test_shallow_and_deep_pagination_returns_each_row_once(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, "facts")
    expected = facts.orderBy(*browsing.BROWSE_ORDER).select(*BUSINESS_COLUMNS).collect()
    pages = [
        browsing.get_page(facts, page=number, page_size=900) for number in range(1, 6)
    ]
    actual = [row for page in pages for row in page.collect()]
    assert [row[1:-2] for row in actual] == [tuple(row) for row in expected]
    assert [row.position for row in actual] == list(range(1, len(expected) + 1))
    assert {row[-2:] for row in actual} == {(len(expected), 4)}


def test_deep_pagination_numbers_rows_across_range_partitions(facts):
    expected = facts.orderBy(*browsing.BROWSE_ORDER).select(*BUSINESS_COLUMNS).collect()
    page = browsing.get_page(facts, page=1200).select(*BUSINESS_COLUMNS)
    assert page.collect() == expected[59_950:60_000]


def test_deep_pagination_handles_duplicate_rows(make):
    facts = make.facts(*[{"fact_id": 1}] * 3_000, {"municipality": "Z"})
    page = browsing.get_page(facts, page=2, page_size=2_999)
    assert rows_of(page, "position", "municipality") == [
        (3_000, "Vila Alta"),
        (3_001, "Z"),
    ]


@pytest.mark.parametrize("paging", [{"page": 0}, {"page_size": 0}])
def test_rejects_invalid_pagination_arguments(facts, paging):
    with pytest.raises(ValueError):
        browsing.get_page(facts, **paging)


def test_heat_map_table_has_a_column_per_subgroup(make):
    facts = make.facts(
        {"state": "A", "subgroup": "x.y", "quantity": 3},
        {"state": "B", "subgroup": "X.Y", "quantity": 5},
    )
    table = rankings.pivot_cross_section(rankings.top_cross_section(facts))
    assert table.columns == ["state", "X.Y", "x.y"]
    assert rows_of(table) == [("A", 0, 3), ("B", 5, 0)]


def test_csv_export_writes_headers_and_preserves_order(
    spark, awkward_dir, tmp_path, setting
):
    facts = read_table(spark, awkward_dir, "facts")
    export_dir = tmp_path / "export"
    page_filter = browsing.PageFilter(search_text="o")
    csv_export.export_csv(facts, str(export_dir), page_filter, records_per_file=400)

    records = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, delimiter=";")
        assert header == FACTS_SCHEMA.names and len(rows) <= 400
        records += rows
    expected = page_filter.apply(facts).orderBy(*browsing.BROWSE_ORDER).collect()
    assert [record[:2] for record in records] == [
        [str(row[0]), row[1]] for row in expected
    ]

    # Tiny partitions split the files at arbitrary offsets, including inside quoted line breaks.
    setting("spark.sql.files.maxPartitionBytes", "1500")
    record_numbers, raw_records = zip(
        *rows_of(csv_export.read_csv_records(spark, str(export_dir)))
    )
    assert record_numbers == tuple(range(len(expected) + 1))
    assert list(csv.reader(raw_records, delimiter=";")) == [
        FACTS_SCHEMA.names,
        *records,
    ]


def test_page_export_uses_display_names_and_decimal_commas(make, tmp_path):
    facts = make.facts(
        {"municipality": "B; b", "state": None}, {"quantity": 2, "amount": "1234.5"}
    )
    csv_export.export_page(browsing.get_page(facts), str(tmp_path / "page"))
    (path,) = (tmp_path / "page").glob("*.csv")
    assert path.read_text(encoding="utf-8").splitlines() == [
        ";".join(browsing.DISPLAY_NAMES.values()),
        '"B; b";220001;;North;1101 Visits;2025-01;0;0,00',
        "Vila Alta;220001;NA;North;1101 Visits;2025-01;2;1234,50",
    ]
