"""Test time-series analyses on synthetic rows against hand-computed values and on future years."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caretally.operators import dimensions, needs, responses, spending, trends
from caretally.sources.inputs import read_table
from tests.builders import NOON
from tests.comparing import rows_of


def volumes(make, rows: list[tuple]):
    columns = "municipality_code", "period", "quantity"
    return make.facts(*[dict(zip(columns, row)) for row in rows])


def populations(make, *estimates: tuple):
    columns = "municipality_code", "estimate_year", "population", "published_on"
    rows = [
        dict(zip(columns, (*rest, NOON.date().replace(day=day))))
        for *rest, day in estimates
    ]
    return make.table("populations", rows)


def shift_three_years(df):
    def shift_period(name: str):
        shifted = F.concat(
            (F.left(name, F.lit(4)).cast("int") + 3).cast("string"), F.col(name)[5:3]
        )
        return F.when(F.col(name).rlike("^[0-9]{4}-[0-9]{2}$"), shifted).otherwise(
            F.col(name)
        )

    return df.withColumns(
        {name: shift_period(name) for name, dtype in df.dtypes if dtype == "string"}
    )


@pytest.mark.parametrize(
    "analysis",
    [
        trends.year_over_year,
        trends.seasonal_index,
        trends.monthly_change_alerts,
        dimensions.subgroup_lineage,
        dimensions.reporting_gaps,
        spending.spending_change_breakdown,
    ],
)
def test_shifting_input_three_years_only_shifts_output_periods(
    spark, small_dir, analysis
):
    def collect_rounded(df):
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        return rows_of(df.withColumns({name: F.round(name, 9) for name in double_cols}))

    facts = read_table(spark, small_dir, "facts")
    expected = collect_rounded(shift_three_years(analysis(facts)))
    assert expected and collect_rounded(analysis(shift_three_years(facts))) == expected


def test_request_outcomes_and_report_coverage_support_any_year(make):
    log = make.responses(
        {"period": "2030-12"}, {"period": "2031-02"}, {"period": "2031-13"}
    )
    assert rows_of(responses.get_request_outcomes(log), "period") == [
        ("2030-12",),
        ("2031-02",),
    ]
    assert rows_of(
        responses.compute_report_coverage(log, measures=["quantity"]),
        "period",
        "status",
    ) == [
        ("2030-12", "failed"),
        ("2031-01", "missing"),
        ("2031-02", "failed"),
    ]


def test_seasonal_index_excludes_months_without_quantities(make):
    months = [
        ("2024-01", 4),
        ("2024-01", 6),
        ("2025-01", 30),
        ("2024-02", 60),
        ("2025-02", 0),
    ]
    facts = make.facts(
        *[{"period": p, "quantity": q} for p, q in [*months, ("unknown", 9)]]
    )
    columns = "calendar_month", "n_years", "mean_quantity", "seasonal_index"
    assert rows_of(trends.seasonal_index(facts), *columns) == [
        (1, 2, 20, 0.5),
        (2, 1, 60, 1.5),
    ]


def test_year_over_year_compares_only_municipalities_present_in_both_years(make):
    rows = [
        ("a", "2024-03", 10),
        ("a", "2025-03", 15),
        ("b", "2024-03", 99),
        ("c", "2025-03", 99),
    ]
    rows += [
        ("a", "2024-04", None),
        ("a", "2025-04", 7),
        ("a", "2023-05", 1),
        ("a", "2025-05", 1),
    ]
    facts = volumes(make, rows)
    assert rows_of(trends.year_over_year(facts)) == [
        ("NA", "2025-03", 1, 15, 10, 50),
        ("NA", "2025-04", 1, 7, 0, None),
    ]


def test_moving_average_uses_calendar_window_and_latest_population_estimate(make):
    rows = [
        ("a", "2024-12", 10),
        ("a", "2025-01", 20),
        ("b", "2025-01", 999),
        ("a", "2025-04", 6),
    ]
    facts = volumes(make, rows)
    # The 2025 estimate of 900 is revised twice on the same day, then to an invalid value of 0.
    revisions = [
        ("a", 2025, 900, 1),
        ("a", 2025, 200, 2),
        ("a", 2025, 300, 2),
        ("a", 2025, 0, 3),
    ]
    estimates = populations(make, ("a", 2024, 100, 1), ("b", 2024, 5, 1), *revisions)
    assert rows_of(trends.weighted_moving_average(facts, estimates)) == [
        ("NA", "2024-12", 1, 10, 100),
        ("NA", "2025-01", 2, (1_000 + 6_000) / 400, 75),
        ("NA", "2025-04", 1, 6, 20),
    ]


def test_change_alerts_trigger_at_exactly_50_percent_and_skip_missing_months(make):
    months = {
        "2024-11": 99,
        "2024-12": 200,
        "2025-01": 100,
        "2025-02": 149,
        "2025-04": 900,
    }
    months |= {"2025-05": 1350, "2025-06": None}
    facts = make.facts(
        *[{"period": period, "quantity": q} for period, q in months.items()]
    )
    columns = "period", "quantity", "previous_quantity", "direction", "change_pct"
    assert rows_of(trends.monthly_change_alerts(facts), *columns) == [
        ("2025-01", 100, 200, "fall", -50),
        ("2025-05", 1350, 900, "rise", 50),
        ("2025-06", 0, 1350, "fall", -100),
    ]


def test_subgroup_lineage_links_to_next_label_with_same_code(make):
    rows = [("11 Old", "2024-01"), ("11 Old", "2024-03"), ("11 New", "2024-04")]
    rows += [
        ("11 Old", "unknown"),
        ("110 X", "2024-05"),
        ("Other", "2024-01"),
        ("Rest", "2024-02"),
    ]
    facts = make.facts(
        *[{"subgroup": subgroup, "period": period} for subgroup, period in rows]
    )
    assert rows_of(dimensions.subgroup_lineage(facts)) == [
        ("11 New", "2024-04", "2024-04", 1, None),
        ("11 Old", "2024-01", "2024-03", 2, "11 New"),
        ("110 X", "2024-05", "2024-05", 1, None),
        ("Other", "2024-01", "2024-01", 1, None),
        ("Rest", "2024-02", "2024-02", 1, None),
    ]


def test_reporting_gap_can_span_year_boundary(make):
    periods = "2024-10", "2024-11", "2024-11", "2025-02", "unknown"
    facts = make.facts(*[{"period": period} for period in periods])
    assert rows_of(dimensions.reporting_gaps(facts)) == [
        ("220001", "2024-11", "2025-02", 2)
    ]


def test_expected_care_counts_only_months_reported_by_municipality(make):
    rows = [
        ("a", "2031-01", 30),
        ("a", "2031-01", 10),
        ("b", "2031-01", -5),
        ("c", "2031-01", 99),
    ]
    rows += [("a", "2031-02", 7), ("b", "2031-02", None), ("b", "2032-01", 0)]
    facts = volumes(make, rows)
    estimates = populations(
        make, ("a", 2031, 100, 1), ("b", 2031, 300, 1), ("b", 2032, 50, 1)
    )
    # The per-capita rates are 40 / 400 in January and 7 / 100 in February.
    assert rows_of(needs.compute_care_gaps(facts, estimates).drop("subgroup")) == [
        ("a", 2031, 100, 2, 47, pytest.approx(17), pytest.approx(47 / 17), False),
        ("b", 2031, 300, 1, 0, pytest.approx(30), 0, True),
        ("b", 2032, 50, 1, 0, 0, None, False),
    ]


def test_spending_change_decomposes_into_volume_cost_entry_and_exit_effects(make):
    services = {
        "grows": [(2, "0.01"), (3, "1.00")],
        "shrinks": [(4, "10.02"), (3, "9.00")],
        "enters": [(0, "5.00"), (1, "7.00")],
        "exits": [(1, "4.00"), (1, None)],
    }
    rows = [
        {"subgroup": name, "period": period, "quantity": quantity, "amount": amount}
        for name, months in services.items()
        for period, (quantity, amount) in zip(("2024-12", "2025-01"), months)
    ]
    facts = make.facts(*rows, {"period": "2025-03", "quantity": 1, "amount": 1})
    # The volume effects of 0.005 and -2.505 are rounded away from zero.
    amounts = map(Decimal, ("14.03", "17.00", "-2.50", "2.47", "7.00", "4.00"))
    assert rows_of(spending.spending_change_breakdown(facts)) == [
        ("NA", "2025-01", *amounts)
    ]
