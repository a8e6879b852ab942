"""Test summaries and rankings on a small synthetic dataset against hand-computed values."""

from decimal import Decimal

import pytest

from caretally.operators import browsing, rankings, summaries
from tests.comparing import rows_of

COLUMNS = (
    "region",
    "state",
    "municipality",
    "subgroup",
    "period",
    "quantity",
    "amount",
)
ROWS = [
    ("North", "NA", "Vila", "a", "2025-01", 10, "1.00"),
    ("North", "NA", "VILA", "b", "2025-01", 5, "0.01"),
    ("North", "", "Serra", "a", "unknown", 5, None),
    ("Coast", "CA", "Porto", "b", "2025-01", 24, "-2.00"),
    ("Coast", "NA", "Vila", "", "2025-01", -4, "3.00"),
    ("", "NA", "Vila", "a", "2025-01", 1, "4.00"),
    (None, "NA", "Vila", "c", "2025-01", 1, "4.00"),
    ("South", None, "Lago", "c", "2025-02", None, "0.00"),
]


@pytest.fixture(scope="module")
def few(make):
    return make.facts(*[dict(zip(COLUMNS, row)) for row in ROWS])


def test_dimension_values_exclude_only_unknown_locations(few):
    expected = {
        "period": ["2025-01", "2025-02", "unknown"],
        "region": ["Coast", "North", "South"],
        "state": ["CA", "NA"],
        "subgroup": ["", "a", "b", "c"],
    }
    assert rows_of(
        browsing.dimension_values(few), "dimension", "position", "value"
    ) == [
        (name, *choice)
        for name, values in expected.items()
        for choice in enumerate(values, 1)
    ]


def test_empty_state_is_listed_only_when_filtering_by_region(few):
    assert rows_of(browsing.states_in_regions(few, ["North", "South"])) == [
        ("", 1),
        ("NA", 2),
    ]
    assert rows_of(browsing.states_in_regions(few)) == [("CA", 1), ("NA", 2)]


def test_region_totals_and_shares_use_net_values_and_break_ties_by_name(few):
    columns = "region", "position", "total_quantity", "total_amount"
    expected = [
        ("Coast", 1, 20, 1),
        ("North", 2, 20, Decimal("1.01")),
        ("South", 3, 0, 0),
    ]
    assert rows_of(summaries.compute_region_totals(few), *columns) == expected
    assert rows_of(summaries.region_share(few), *columns) == expected
    assert rows_of(
        summaries.region_share(few), "position", "quantity_pct", "amount_pct"
    ) == [
        (1, 50, pytest.approx(100 / 2.01)),
        (2, 50, pytest.approx(101 / 2.01)),
        (3, 0, 0),
    ]


def test_region_share_is_null_when_grand_total_is_zero(make):
    facts = make.facts({"quantity": 3}, {"quantity": -3, "region": "Coast"})
    assert rows_of(summaries.region_share(facts), "quantity_pct") == [(None,), (None,)]


def test_region_stats_use_positive_values_and_round_half_up(few):
    columns = (
        "measure",
        "position",
        "region",
        "n",
        "total",
        "mean",
        "min_value",
        "max_value",
    )
    assert rows_of(summaries.region_stats(few), *columns) == [
        ("amount", 1, "Coast", 1, 3, 3, 3, 3),
        ("amount", 2, "North", 2, Decimal("1.01"), Decimal("0.51"), Decimal("0.01"), 1),
        ("quantity", 1, "Coast", 1, 24, 24, 24, 24),
        ("quantity", 2, "North", 3, 20, Decimal("6.67"), 5, 10),
    ]


def test_period_stats_count_name_variants_and_unknown_locations(few):
    columns = "measure", "period", "total", "n_municipalities", "mean"
    assert rows_of(summaries.period_stats(few), *columns) == [
        ("amount", "2025-01", Decimal("12.01"), 2, Decimal("2.40")),
        ("quantity", "2025-01", 41, 3, Decimal("8.20")),
        ("quantity", "unknown", 5, 1, 5),
    ]


def test_geo_hierarchy_rolls_up_known_states_to_regions(make, few):
    facts = few.union(make.facts({"region": "Coast", "state": "NA", "quantity": 2}))
    assert rows_of(summaries.geo_hierarchy(facts)) == [
        ("region", "Coast", "", 26),
        ("region", "North", "", 15),
        ("state", "Coast", "CA", 24),
        ("state", "Coast", "NA", 2),
        ("state", "North", "NA", 15),
    ]


def test_quantity_vs_amount_requires_both_measures_and_separates_null_and_empty_regions(
    few,
):
    assert rows_of(summaries.state_quantity_vs_amount(few)) == [
        ("NA", None, 1, 4),
        ("NA", "", 1, 4),
        ("NA", "North", 15, Decimal("1.01")),
    ]


def test_period_region_totals_are_net_and_stacked_series_uses_positive_quantities(few):
    assert rows_of(summaries.period_region_totals(few)) == [
        ("2025-01", "Coast", 20, 1),
        ("2025-01", "North", 15, Decimal("1.01")),
        ("2025-02", "South", 0, 0),
        ("unknown", "North", 5, 0),
    ]
    assert rows_of(summaries.stacked_region_series(few)) == [
        ("2025-01", "Coast", 24, 0, 24),
        ("2025-01", "North", 15, 24, 39),
        ("unknown", "North", 5, 0, 5),
    ]


def test_top_subgroups_break_ties_by_name_and_truncate_labels(make, few):
    facts = few.union(make.facts({"subgroup": "é" * 41, "quantity": 16}))
    assert rows_of(rankings.top_subgroups(facts, n=3)) == [
        (1, "b", "b", 29, Decimal("-1.99")),
        (2, "a", "a", 16, 5),
        (3, "é" * 41, "é" * 40, 16, 0),
    ]


def test_top_state_stats_sort_null_region_before_empty_region(few):
    assert rows_of(rankings.top_state_stats(few, n=3)) == [
        ("amount", 1, "NA", None, 1, 4, 4, 1),
        ("amount", 2, "NA", "", 1, 4, 4, 1),
        ("amount", 3, "NA", "Coast", 1, 3, 3, 1),
        ("quantity", 1, "CA", "Coast", 1, 24, 24, 1),
        ("quantity", 2, "NA", "North", 2, 15, 7.5, 2),
        ("quantity", 3, "NA", None, 1, 1, 1, 1),
    ]


def test_top_subgroup_stats_ignore_geography(few):
    assert rows_of(rankings.top_subgroup_stats(few, n=2)) == [
        ("amount", 1, "a", 2, 5, 2.5),
        ("amount", 2, "c", 1, 4, 4),
        ("quantity", 1, "b", 2, 29, 14.5),
        ("quantity", 2, "a", 3, 16, Decimal("5.33")),
    ]


def test_leading_subgroup_shares_account_for_rows_outside_top_n(few):
    assert rows_of(rankings.leading_subgroups_by_region(few, n=1)) == [
        ("Coast", 1, "b", 24, 100, pytest.approx(100 * 29 / 44)),
        ("North", 1, "a", 15, 75, pytest.approx(100 * 15 / 44)),
    ]
