"""Test column expressions against hand-computed cases and Python reference implementations."""

import re
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.functions import file_names, markup, numbers, periods, text
from caretally.plans.window import REPORTING_WINDOW

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def apply(make, column_fn, values) -> list:
    return [
        row[0]
        for row in make.column("x", values).select(column_fn(F.col("x"))).collect()
    ]


def assert_maps(make, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(make, column_fn, cases))) == cases


def test_period_is_parsed_from_basename_using_first_matching_pattern(make):
    cases = {
        "x_Fev-2025.csv": "2025-02",
        "x_fev_2025.html": "2025-02",
        "DEZ2024.htm": "2024-12",
        "valor_aprovado_2024_03.csv": "2024-03",
        "qabr2401.CSV": "2024-01",
        "2023_05_Out-2025_2401.csv": "2025-10",
        "resumar2024_Jul-2025.csv": "2025-07",
        "2024_13_2025_04.csv": "2025-04",
        "2024_07_11/x_Foo-2024.csv": "unknown",
        "qabr2401.csv.tmp": "unknown",
        "qabr2401.csv\n": "unknown",
    }
    assert_maps(make, file_names.period_in_name, cases)


def test_quantity_takes_precedence_over_amount_in_file_name(make):
    cases = {
        "QTD_valor.csv": "quantity",
        "Valor.csv": "amount",
        "valor/other.csv": "unknown",
    }
    assert_maps(make, file_names.measure_in_name, cases)


def test_period_round_trips_through_saved_report_path(make):
    def round_trip(period):
        path = file_names.saved_report_path(F.lit(7), F.lit("amount"), period)
        return file_names.period_in_name(path)

    assert tuple(apply(make, round_trip, REPORTING_WINDOW)) == REPORTING_WINDOW


def test_month_range():
    assert len(REPORTING_WINDOW) == 25
    assert periods.month_range("2024-11", "2025-06", first_n=3) == (
        "2024-11",
        "2024-12",
        "2025-01",
    )
    assert periods.month_range("2025-02", "2025-01") == ()
    with pytest.raises(ValueError, match="YYYY-MM"):
        periods.month_range("2025-13", "2026-01")


def test_parses_locale_numbers(make):
    cases = {
        "1.234,56": "1234.56",
        "1.5": "15",
        "-3,5": "-3.5",
        ",0000005": "0.000001",
        "-": "0",
    }
    assert_maps(
        make, numbers.locale_number, {cell: Decimal(n) for cell, n in cases.items()}
    )


def test_only_unparsable_cells_are_flagged(make):
    parsable = ["", "-", "...", "....", "+5,", "9" * 15, "1.2.3"]
    unparsable = [
        "nan",
        "inf",
        "12d",
        "1e3",
        "1 234",
        "1,2,3",
        "..",
        ",",
        "9" * 16,
        "1\n",
    ]
    cases = dict.fromkeys(parsable, False) | dict.fromkeys(unparsable, True)
    assert_maps(make, numbers.is_unparsable, cases)
    assert set(apply(make, numbers.locale_number, unparsable)) == {0}


@few_examples
@given(st.lists(st.decimals(-(10**14), 10**14, places=2), min_size=1, max_size=30))
def test_locale_numbers_round_trip_exactly(make, values):
    formatted = [f"{value:,}".translate(str.maketrans(",.", ".,")) for value in values]
    assert apply(make, numbers.locale_number, formatted) == values


@few_examples
@given(
    st.lists(st.decimals("0.01", 10**17, places=2), min_size=1), st.integers(1, 10**13)
)
def test_mean_avoids_double_rounding(make, totals, count):
    expected = [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP) for total in totals
    ]
    n = F.lit(count).cast("long")
    assert apply(make, lambda total: numbers.rounded_mean(total, n), totals) == expected


def test_format_compact_rounds_exact_double_value(make):
    cases = {999: "999", 1150: "1.1K", 1250: "1.2K", 999_999: "1000.0K", -5000: "-5000"}
    assert_maps(
        make, lambda n: numbers.format_compact(n, 1), cases | {2 * 10**12: "2000.0B"}
    )


def test_strip_trims_unicode_whitespace_but_preserves_bom(make):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {"\xa0\t a b\r\N{IDEOGRAPHIC SPACE}": "a b", f"{bom}a": f"{bom}a", "à": "à"}
    assert_maps(make, text.strip, cases)


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("são", ["São Paulo"]),
        ("s_o p", ["São Paulo", "SÃO PAULO"]),
        ("S%o%LO", ["São Paulo", "SÃO PAULO"]),
        (".\\E(", ["a.\\e(b"]),
        ("a_b", ["a\nb"]),
    ],
)
def test_search_ignores_only_ascii_case_and_has_no_escape_character(
    make, search, found
):
    names = ["São Paulo", "SÃO PAULO", "a.\\e(b", "a\nb"]
    matches = apply(make, lambda name: text.matches_search(name, search), names)
    assert [name for name, is_match in zip(names, matches) if is_match] == found


@few_examples
@given(st.text("aAbã%_\\*", max_size=5), st.lists(st.text("aAbãÃ\\*"), min_size=10))
def test_search_matches_backtracking_regex_reference(make, search, names):
    pattern = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in search
    )
    expected = [
        bool(re.search(pattern, name, re.ASCII | re.IGNORECASE)) for name in names
    ]
    assert (
        apply(make, lambda name: text.matches_search(name, search), names) == expected
    )


def test_tags_are_stripped_before_entities_are_decoded(make):
    cases = {
        "<b>a</b>&nbsp;&lt;i>": "a <i>",
        "&amp;lt;&amp;nbsp;": "<&nbsp;",
        "a <> b < $1": "a <> b < $1",
    }
    assert_maps(make, markup.plain_text, cases)


def test_table_lines(make):
    cases = {
        "<table><tr><td>a;b</td><th>h</th></tr></table>": ["h;a,b"],
        "<TABLE a=1><thead><tr></tr></thead><tr><td> </td><td>x</td></tr></table>": [
            "",
            ";x",
        ],
        "<table><tr><td>a<td>b</td><td>c</tr><tr><td>d</td></table>": ["ab"],
        "<table><tr><td>never closed</td></tr>": [],
    }
    assert_maps(make, markup.table_lines, cases)


def test_large_page_with_unclosed_tags_is_parsed_in_linear_time(make):
    # Synthetic, intentionally malformed HTML.
    pages = [
        f"<table>{'<tr><td>x' * 200_000}</table>",
        "<table " * 300_000,
        "< " * 1_000_000,
    ]
    start_time = time.monotonic()
    assert apply(make, markup.table_lines, pages) == [[], [], []]
    assert apply(make, markup.plain_text, pages)[1:] == pages[1:]
    assert time.monotonic() - start_time < 30
