"""Test publishing synthetic facts as a curated table and as crosstab reports."""

from caretally.jobs import crosstabs, curation, loading
from caretally.operators.scaling import numbered
from caretally.schemas import BUSINESS_COLUMNS
from caretally.sources.report_files import scan_reports
from tests.comparing import rows_of


def test_curation_quarantines_repairs_and_merges_rows(spark, make, tmp_path):
    facts = make.facts(
        {"municipality": "VILA ALTA", "state": None, "quantity": None, "amount": -1},
        {"quantity": -2, "amount": 4},
        {"quantity": 3},
        {"period": "2025-13", "municipality_code": None, "municipality": "VILA ALTA"},
        {"period": "2025-01\n", "municipality": "VILA ALTA"},
        {"municipality_code": "22000", "quantity": None},
        {"municipality_code": "2900011"},
    )
    location = str(tmp_path)
    curation.curate_facts(facts, make.geo(), location)
    clean_df = curation.open_clean_table(spark, location).read()
    merged_row = (
        1,
        "Vila Alta",
        "220001",
        "NA",
        "North",
        "1101 Visits",
        "2025-01",
        3,
        -1,
    )
    assert rows_of(clean_df) == [(*merged_row, 3)]
    quarantine = curation.open_quarantine_table(spark, location)
    assert rows_of(quarantine.read(), "fact_id", "status", "quantity") == [
        (4, "undated", 0),
        (5, "undated", 0),
        (6, "uncoded", None),
        (7, "unplaced", 0),
    ]

    curation.curate_facts(clean_df, make.geo(), location)
    assert rows_of(curation.open_clean_table(spark, location).read()) == [
        (*merged_row, 1)
    ]
    assert quarantine.read().isEmpty()


def test_report_overwrites_previous_output_and_reads_back_from_multiple_files(
    spark, make, tmp_path
):
    facts = make.facts(
        {"subgroup": "b;\r\n", "amount": "-1234.5"},
        {"subgroup": "a", "amount": 1},
        {"subgroup": "a", "amount": 1},
        {
            "subgroup": "a",
            "municipality": 'X"',
            "municipality_code": None,
            "amount": -2,
        },
        {
            "subgroup": "a",
            "municipality": 'X"',
            "municipality_code": "",
            "amount": None,
        },
    )
    crosstabs.publish_crosstabs(make.facts({"period": "2020-01"}), str(tmp_path))
    crosstabs.publish_crosstabs(facts, str(tmp_path), lines_per_file=2)
    lines = crosstabs.read_crosstabs(spark, str(tmp_path)).filter("measure = 'amount'")
    assert rows_of(lines, "line_no", "line") == [
        (1, '"Município";"a";"b,  ";"Total"'),
        (2, '"X"";-2,00;-;-2,00'),
        (3, '"220001 Vila Alta";2,00;-1.234,50;-1.232,50'),
        (4, '"Total";-;-1.234,50;-1.234,50'),
    ]


def test_facts_round_trip_through_published_reports(spark, make, store, tmp_path):
    rows = [
        {
            "municipality_code": f"22000{n}",
            "period": period,
            "quantity": 37**n,
            "amount": n / 4,
        }
        for n in range(7)
        for period in ("2031-02", "unknown")
    ]
    facts = make.facts(
        *[row | {"subgroup": f"110{n} Visits"} for row in rows for n in range(4)]
    )
    output_dir = str(tmp_path / "published")
    crosstabs.publish_crosstabs(facts, output_dir, lines_per_file=3)
    loading.load_and_consolidate(scan_reports(spark, output_dir), make.geo(), store)
    assert rows_of(store.facts.read(), *BUSINESS_COLUMNS) == rows_of(
        facts, *BUSINESS_COLUMNS
    )


def test_republishing_writes_one_file_per_report_and_removes_stale_reports(
    spark, make, tmp_path
):
    (tmp_path / "notes.csv").write_text("not ours")
    rows = [{"municipality_code": f"22000{n}", "quantity": 1} for n in range(3)]
    crosstabs.publish_crosstabs(
        make.facts(*rows, {"period": "2020-01"}), str(tmp_path), 2
    )
    crosstabs.publish_crosstabs(make.facts(*rows), str(tmp_path))
    files = rows_of(scan_reports(spark, str(tmp_path)))
    assert [(name, content.splitlines()[-1]) for name, content, _ in files] == [
        ("notes.csv", "not ours"),
        ("rel_1_quantidade_aprovada_Jan_2025.csv", '"Total";3;3'),
        ("rel_1_valor_aprovado_Jan_2025.csv", '"Total";-;-'),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(1_000).selectExpr("nullif(id % 2, 0) AS half", "id")
    expected = [(n, n // 2 + 1) for n in range(1_000)]
    assert rows_of(numbered(df, ["id"], "half"), "id", "position") == expected
