"""Tests for data quality and outlier checks, using synthetic rows and hand-computed results."""

import pytest

from caretally.operators import (
    dimensions,
    outliers,
    report_quality,
    statistics,
    table_quality,
)
from tests.builders import make_report_text
from tests.comparing import rows_of


def test_quality_profile(make):
    facts = make.facts(
        {"subgroup": "conflict", "quantity": 1, "amount": 1},
        {"subgroup": "conflict", "quantity": 2, "amount": 1},
        {"subgroup": "halves", "quantity": 3},
        {"subgroup": "halves", "quantity": None, "amount": 3},
        {"subgroup": "halves", "quantity": -1, "amount": 3},
        {"municipality_code": None, "state": None, "amount": None},
        {"municipality_code": "", "state": ""},
    )
    assert table_quality.fact_quality_profile(facts).first().asDict() == (
        {"period": "2025-01", "n_rows": 7, "n_keys": 4, "n_repeated_keys": 2}
        | {"n_conflicting_keys": 1, "n_null": 2, "n_negative": 1, "n_empty": 2}
        | {"n_one_sided": 2, "n_unplaced": 2}
    )


def test_name_key_collisions_report_measures_lost_from_later_codes(make):
    rows = make.half_rows(
        {"municipality_code": "220001", "quantity": 3},
        {"municipality_code": None, "quantity": 5, "amount": 2},
        {"municipality_code": "", "amount": 7},
        {"municipality_code": "", "subgroup": "other", "quantity": 1},
        {"municipality": "VILA ALTA", "quantity": 100},
    )
    assert rows_of(table_quality.find_name_key_collisions(rows)) == [
        ("Vila Alta", 3, 4, 2, 9, 4, 9, 2)
    ]


def test_half_row_with_zero_or_null_measure_counts_as_present(make):
    rows = make.half_rows(
        {"subgroup": "paired", "quantity": 4},
        {"subgroup": "paired", "measure": "amount", "amount": None},
        {"subgroup": "s", "municipality_code": None, "source_file": "z.csv"},
        {"subgroup": "s", "municipality_code": None},
        {"subgroup": "s", "municipality_code": None, "measure": "other"},
        {"subgroup": "s", "municipality_code": "", "measure": "amount"},
    )
    assert rows_of(table_quality.find_unpaired_half_rows(rows)) == [
        (None, "Vila Alta", "s", "2025-01", "amount", 2, 3, "z.csv"),
        ("", "Vila Alta", "s", "2025-01", "quantity", 1, 6, "a.csv"),
    ]


def test_canonical_name_is_most_frequent_with_ties_broken_by_sort_order(make):
    spellings = {"1": ["Vila", "Vila", "VILA"], "2": ["b", "B"], "": ["x", "y"]}
    rows = [
        {"municipality_code": code, "municipality": name, "quantity": 2}
        for code, names in spellings.items()
        for name in names
    ]
    result = dimensions.name_variants(make.facts(*rows))
    assert rows_of(
        result, "municipality", "usual_name", "n_rows", "total_quantity"
    ) == [
        ("VILA", "Vila", 1, 2),
        ("b", "B", 1, 2),
    ]


def test_duplicate_downloads_distinguish_copies_from_revisions(make):
    original = make_report_text("220001 Vila;1")
    revised = make_report_text("220001 Vila;2")
    files = {
        "a/qtd_Jan-2025.csv": original,
        "b/qtd_2025_01.csv": original,
        "a/valor_Jan-2025.csv": original,
        "b/valor_Jan-2025.csv": revised,
        "c/valor_Jan-2025.csv": revised,
        "a/qtd_Fev-2025.csv": original,
    }
    assert rows_of(report_quality.find_duplicate_downloads(make.reports(files))) == [
        (1, "amount", "2025-01", 3, 2, "c/valor_Jan-2025.csv"),
        (1, "quantity", "2025-01", 2, 1, "b/qtd_2025_01.csv"),
    ]


def test_hub_total_volume_must_strictly_exceed_upper_fence(make):
    # For volumes 1, 2, 3, 4 and one larger value, Q1 = 2 and Q3 = 4, so the upper fence is 10.
    rows = [
        {"municipality_code": code, "period": period, "quantity": quantity}
        for period, extra in (("2025-01", 4), ("2025-02", 5), ("unknown", 14))
        for code, quantity in zip([*"abcdhh", ""], (1, 2, 3, 4, 6, extra, 999))
    ]
    assert rows_of(outliers.hub_municipalities(make.facts(*rows))) == [
        ("h", 3, 2, 1, 2, 31)
    ]


def test_unit_cost_outliers_are_detected_per_subgroup(make):
    rows = [
        {"subgroup": subgroup, "quantity": 100, "amount": amount}
        for subgroup, max_amount in (
            ("on the fence", "1000.99"),
            ("above it", "1001.00"),
        )
        for amount in (100, 200, 300, 400, max_amount)
    ]
    result = outliers.unit_cost_outliers(
        make.facts(*rows, {"subgroup": "above it", "amount": 9999})
    )
    assert rows_of(result, "fact_id", "unit_cost", "fence") == [(10, 10.01, 10)]


def test_normality_selects_mean_or_median(make):
    groups = {
        "even": [1] * 5 + [9] * 3,
        "spike": [1] * 7 + [9],
        "few": range(8),
        "flat": [4] * 9,
    }
    rows = [
        {"subgroup": name, "quantity": q}
        for name, values in groups.items()
        for q in values
    ]
    # A two-point distribution with probabilities p and q has S^2 = 1/pq - 4 and K = 1/pq - 6.
    even_jb, spike_jb = (
        8 * ((x - 4) + (x - 6) ** 2 / 4) / 6 for x in (64 / 15, 64 / 7)
    )
    assert rows_of(statistics.normality_test(make.facts(*rows))) == [
        ("quantity", "NA", "even", 8, pytest.approx(even_jb), True, 4),
        ("quantity", "NA", "spike", 8, pytest.approx(spike_jb), False, 1),
    ]


def test_slope_and_correlation_are_null_where_values_are_constant(make):
    groups = {
        "mixed": [(1, 2), (2, 6), (3, 4), (0, 50), (50, None)],
        "same amount": [(1, 5), (3, 5)],
        "same quantity": [(2, 1), (2, 5)],
    }
    rows = [
        {"subgroup": s, "quantity": q, "amount": a}
        for s in groups
        for q, a in groups[s]
    ]
    assert rows_of(statistics.quantity_amount_correlation(make.facts(*rows))) == [
        ("NA", "mixed", 3, 2, pytest.approx(1), pytest.approx(0.5)),
        ("NA", "same amount", 2, 2.5, 0, None),
        ("NA", "same quantity", 2, 1.5, None, None),
    ]
