"""Test ingestion of synthetic report files into half rows (one measure per row)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caretally.functions.measures import count_and_sum_measures
from caretally.operators import framing, merge, report_quality
from caretally.operators.geography import default_geography, enrich_geography
from caretally.operators.ingest import ingest_reports, parse_labelled_lines
from caretally.operators.payloads import extract_payloads
from caretally.schemas import BUSINESS_COLUMNS, NAME_KEY
from caretally.sources.inputs import read_table
from tests.builders import make_report_text
from tests.comparing import sort_rows, rows_of

ARRIVAL_COLUMNS = ["source_file", "line_no", "col_no"]

REPORT_PAIR = {
    "rel_quantidade_aprovada_Jan-2024.csv": """Atendimentos por local
Período:Jan/2024
"Município";"0101 Ações coletivas";"0202 Diagnóstico";"Total"
"2 Região Norte";1.234;10;1.244
"..22 Estado NA";1.234;10;1.244
"....220190 Bom Lugar";1.234;10;1.244
"430230 Bom Lugar";7;-;7
"355030 Vila Grande";2.000.000;...;2.000.000
"5300108 Capital";12,9
"990000 Exterior";abc;3;3
"Ignorado";5;0;5
"Total";2.001.258;13;2.001.271
Fonte: exemplo sintético
"110001 Depois do rodapé";9;9;18
""",
    "rel_valor_aprovado_Jan_2024.html": """<html><body><PRE class="x">
"Município";"0101 Ações coletivas";"0202 Diagnóstico";"0301 Consultas";"Total"
"220190&nbsp;Bom Lugar";1.234,56;20,00;-;1.254,56
"<b>430230 Bom Lugar</b>";70,10;-;5,00;75,10
"355030 Vila Grande";3.500.000,00;0,50;-;3.500.000,50
"Total";3.501.304,66;20,50;5,00;3.501.330,16
</PRE></body></html>
""",
}


@pytest.mark.parametrize(
    ("step", "n_rows", "quantity", "amount"),
    [
        (lambda df: df, 20, 2_001_271, "3501330.16"),
        (
            lambda df: merge.consolidate(df, ARRIVAL_COLUMNS),
            14,
            2_001_271,
            "3501330.16",
        ),
        (
            lambda df: merge.consolidate(df, ARRIVAL_COLUMNS, NAME_KEY),
            11,
            2_001_264,
            "3501260.06",
        ),
        (
            lambda df: merge.dedup_keep_first(df, ARRIVAL_COLUMNS, NAME_KEY),
            11,
            2_001_264,
            "0",
        ),
    ],
    ids=["parsed", "merged", "merged by name", "first rows only"],
)
def test_report_pair_row_count_and_totals(make, step, n_rows, quantity, amount):
    df = step(ingest_reports(make.reports(REPORT_PAIR), make.geo()))
    assert rows_of(df.agg(*count_and_sum_measures())) == [
        (n_rows, quantity, Decimal(amount))
    ]


def test_facts_round_trip_through_reports(spark, make, small_dir):
    geo = read_table(spark, small_dir, "geo")
    serializable_df = read_table(spark, small_dir, "facts").filter(
        "municipality_code != '' AND period != 'unknown' AND municipality RLIKE '^[A-Z].*[a-z]$'"
    )
    facts = enrich_geography(merge.consolidate(serializable_df, ["fact_id"]), geo)

    grids: dict[str, dict[str, dict[str, str]]] = {}
    for fact in facts.collect():
        for prefix, value in (("qtd", fact.quantity), ("valor", fact.amount)):
            grid = grids.setdefault(f"{prefix}_{fact.period.replace('-', '_')}.csv", {})
            cells = grid.setdefault(
                f'"....{fact.municipality_code} {fact.municipality}"', {}
            )
            cells[fact.subgroup] = f"{value:,}".translate(str.maketrans(",.", ".,"))
    files = {}
    for name, grid in grids.items():
        columns = sorted({subgroup for cells in grid.values() for subgroup in cells})
        lines = [
            ";".join([label, *(grid[label].get(c, "-") for c in columns)])
            for label in grid
        ]
        files[name] = make_report_text(*lines, header=";".join(["Município", *columns]))

    parsed_df = merge.consolidate(
        ingest_reports(make.reports(files), geo), ARRIVAL_COLUMNS
    )
    nonzero_filter = "quantity != 0 OR amount != 0"
    # Amounts are ingested after quantities, and the merge does not backfill negative values.
    expected_df = facts.withColumn("amount", F.greatest("amount", F.lit(0)))
    expected = rows_of(expected_df.filter(nonzero_filter), *BUSINESS_COLUMNS)
    assert len(expected) > 1000
    assert rows_of(parsed_df.filter(nonzero_filter), *BUSINESS_COLUMNS) == expected


def test_payload_formats_and_minimum_size(make):
    min_payload = "x" * 100
    files = {
        "plain": min_payload,
        "short": min_payload[1:],
        "pre": f"<html><pre>{min_payload}</pre><pre>second</pre>",
        "shrinks": f"<pre><b>{min_payload[1:]}</b></pre>",
        "table": f"<html><table><tr><td>{min_payload}</td></tr></table>",
        "page": f"<html>MUNICIPIO;{min_payload[10:]}",
        "error": f"<html><p style='a;b'>{min_payload}</p>",
    }
    payloads = extract_payloads(make.reports(files))
    assert rows_of(payloads.select("source_file", "form", F.length("payload"))) == [
        (form, form, 100) for form in ("page", "plain", "pre", "table")
    ]


@pytest.mark.parametrize(
    ("payload", "lenient", "strict"),
    [
        ("h;h\na;1\n\nb;2", [2, 4], [2]),
        ("Nota: x\nh;h\na;1", [], [3]),
        ('"Nota";x\nh;h\na;1', [2, 3], [3]),
        ('h;h\r\n"";1\r\n"Total";1\r\nb;2\r\n  SELEÇÃO;\r\nc;3', [3, 4], []),
        ('h;h\n"total";1\nTotal;1\nFonte;1', [2, 3], [2, 3, 4]),
        ("no header at all", [], []),
    ],
)
def test_lenient_and_strict_framing(make, payload, lenient, strict):
    payloads = make.column("payload", [payload])
    assert [
        row.line_no for row in framing.split_report_rows(payloads).collect()
    ] == lenient
    assert [
        row.line_no for row in framing.split_report_block(payloads).collect()
    ] == strict


def test_parses_row_labels(make):
    cases = {
        "....120040 Acrelândia": ("municipality", "120040", "Acrelândia", True),
        "1200401\xa0Total Novo": ("municipality", "1200401", "Total Novo", True),
        "1 Região Norte": ("region", "1", "Região Norte", False),
        "..12 Acre": ("state", "12", "Acre", False),
        "12001 Micro": ("subtotal", "12001", "Micro", False),
        "..TOTAL": ("total", "", "TOTAL", False),
        "12345678 X": ("uncoded", "", "12345678 X", True),
        "120040": ("uncoded", "", "120040", True),
        "-": ("uncoded", "", "-", False),
        "...": ("uncoded", "", "", False),
    }
    lines = parse_labelled_lines(
        make.reports({"a": make_report_text(*[f'"{label}";1' for label in cases])})
    )
    label = F.col("cells")[0]
    parsed_df = lines.select(
        label, "level", "municipality_code", "municipality", "is_leaf"
    )
    assert {row[0]: row[1:] for row in rows_of(parsed_df)} == cases


def test_default_geography_maps_codes_to_state_and_region(spark, make):
    geo = default_geography(spark)
    assert geo.count() == geo.select("prefix").distinct().count() == 32
    codes = make.column("municipality_code", ["355030", "5", "990000", "", None])
    assert rows_of(enrich_geography(codes, geo)) == sort_rows(
        [("355030", "SP", "Sudeste"), ("5", "", "Centro-Oeste")]
        + [(code, "", "") for code in ("990000", "", None)]
    )


def test_reconciliation_detects_missing_line_in_all_parent_totals(make):
    lines = [
        "2 R;9;1",
        "22 S;9;1",
        "220001 A;4;1",
        "35 S;2;0",
        "350001 C;2;-",
        "Total;11;1",
    ]
    mismatches = report_quality.reconcile_report_totals(
        make.reports({"a": make_report_text(*lines)})
    )
    assert rows_of(mismatches, "level", "subgroup", "difference") == [
        (level, "1101 Visits", 5) for level in ("region", "state", "total")
    ]


def test_header_drift_is_detected_across_missing_month(make):
    files = {
        "qtd_Jan-2025.csv": make_report_text("A;1;1", header="M;old;same"),
        "qtd_Fev-2025.csv": make_report_text(header="M;never filled"),
        "qtd_Abr-2025.csv": make_report_text("A;1;1", header="M;same;new"),
    }
    drift = report_quality.detect_header_drift(make.reports(files)).drop(
        "feed_id", "measure"
    )
    assert rows_of(drift) == [
        ("2025-04", "2025-01", "new", "added"),
        ("2025-04", "2025-01", "old", "removed"),
    ]
