"""Test batch job idempotency, crash recovery and result reporting."""

import pytest

from caretally.jobs import charts, downloads, loading, maintenance
from caretally.operators.table_quality import reconcile_load_audit
from caretally.schemas import NAME_KEY
from caretally.sources.inputs import read_table
from tests.builders import NOON, make_report_page, make_report_text
from tests.comparing import rows_of

FIGURE_COLUMNS = ("municipality_code", "subgroup", "period", "quantity", "amount")

# Synthetic reports: two valid and three intentionally invalid.
VALID_FILES = {
    "qtd_Jan-2025.csv": make_report_text('"220001 Vila";3;4'),
    "valor_Jan-2025.csv": make_report_text('"220001 Vila";9,50'),
}
INVALID_FILES = {
    "qtd_Jan-2025.txt": VALID_FILES["qtd_Jan-2025.csv"],
    "other_Jan-2025.csv": VALID_FILES["qtd_Jan-2025.csv"],
    "qtd_Fev-2025.csv": "cut off",
}


class SimulatedCrash(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedCrash


def test_full_refresh_overwrites_table_and_reports_rejected_files(make, store, caplog):
    maintenance.append_facts(make.quantities(1000, period="2020-01"), store)
    for _ in range(2):
        result = loading.full_refresh(
            make.reports(VALID_FILES | INVALID_FILES), make.geo(), store
        )
        assert list(result.table_summary.values()) == [3, 7, 9.5, 1, 1, 1]
        assert result.n_rejected == 3
    assert "3 files gave no rows" in caplog.text
    assert dict(rows_of(store.rejected.read(), "source_file", "reason")) == dict(
        zip(INVALID_FILES, ["wrong_extension", "unknown_measure", "no_rows"])
    )
    assert store.read_facts().dropna().select("fact_id").distinct().count() == 3


def test_full_refresh_without_report_files_preserves_table(make, store):
    maintenance.append_facts(make.quantities(5), store)
    loading.full_refresh(make.reports({"notes.txt": "x"}), make.geo(), store)
    assert rows_of(store.facts.read(), "quantity") == [(5,)]


def test_files_removed_by_full_refresh_can_be_reloaded(make, store):
    reports = make.reports(VALID_FILES)
    loading.resume_load(reports, make.geo(), store)
    loading.full_refresh(reports.filter("source_file LIKE 'qtd%'"), make.geo(), store)
    loading.resume_load(reports, make.geo(), store)
    assert store.facts.read().count() == 3
    assert reconcile_load_audit(store.facts.read(), store.audit.read()).isEmpty()


def test_load_and_consolidate_rerun_preserves_existing_facts(make, store):
    loading.load_and_consolidate(make.reports(VALID_FILES), make.geo(), store)
    merged_rows = rows_of(store.facts.read())
    assert rows_of(store.facts.read(), "quantity", "amount") == [(3, 9.5), (4, 0)]
    file_sorting_first = {"a_qtd_Jan-2025.csv": make_report_text('"220001 Vila";8;8')}
    loading.load_and_consolidate(
        make.reports(VALID_FILES | file_sorting_first), make.geo(), store
    )
    assert rows_of(store.facts.read()) == merged_rows


def test_audit_row_counts_match_facts_after_repeated_loads(make, store):
    reports = make.reports(VALID_FILES | INVALID_FILES)
    for _ in range(2):
        assert loading.audited_csv_load(reports, make.geo(), store) == 2
    entries = store.audit.read().orderBy("audit_id").collect()
    assert [entry.load_id for entry in entries] == [1, 1, 2, 2]
    assert len({entry.audit_id for entry in entries}) == 4
    assert (
        sum(entry.rows_loaded for entry in entries) == store.facts.read().count() == 6
    )


@pytest.mark.parametrize("stopped_at", ["facts", "audit"])
def test_resume_after_crash_loads_files_exactly_once(
    make, store, monkeypatch, stopped_at
):
    reports = make.reports(VALID_FILES | INVALID_FILES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(store, stopped_at), "append", stop)
        loading.resume_load(
            reports.filter("source_file LIKE 'qtd%'"), make.geo(), store
        )

    for _ in range(2):
        loading.resume_load(reports, make.geo(), store)
        assert store.facts.read().count() == 3
        entries = rows_of(store.audit.read(), "source_file", "rows_loaded")
        assert entries == list(zip(VALID_FILES, [2, 1]))
    assert reconcile_load_audit(store.facts.read(), store.audit.read()).isEmpty()


def test_quarantine_records_rejection_reasons(make, store):
    loading.quarantine_reports(make.reports(VALID_FILES | INVALID_FILES), store)
    assert dict(rows_of(store.quarantine.read(), "source_file", "reason")) == dict(
        zip(INVALID_FILES, ["wrong_extension", "unknown_measure", "no_payload"])
    )


def test_merge_by_name_combines_rows_with_different_codes(make, store):
    df = make.half_rows(
        {"quantity": 3}, {"municipality_code": "430001", "amount": 5}, {}
    )
    maintenance.append_facts(df, store)
    assert maintenance.merge_facts(store) == 2
    assert maintenance.merge_facts(store, NAME_KEY) == 1
    assert rows_of(store.facts.read(), "quantity", "amount") == [(3, 5)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (maintenance.append_and_merge, [("kept", 1, 0), ("new", 6, 0), ("old", 2, 7)]),
        (maintenance.upsert_revisions, [("kept", 1, 0), ("new", 6, 0), ("old", 0, 7)]),
        (
            lambda df, store: maintenance.reload_periods(
                df, store, ["2025-01", "2024-12"]
            ),
            [("new", 6, 0), ("old", 0, 7)],
        ),
    ],
    ids=["append", "revise", "reload"],
)
def test_update_is_idempotent_and_preserves_other_partitions(
    make, store, job, expected
):
    facts = make.facts(
        {"subgroup": "kept", "quantity": 1},
        {"subgroup": "old", "quantity": 2},
        {"period": "2024-12"},
    )
    maintenance.reload_facts(facts, store, merge=True)
    unaffected_files = store.facts.read(["2024-12"]).inputFiles()
    changes = make.half_rows(
        {"subgroup": "old", "quantity": 0},
        {"subgroup": "old", "measure": "amount", "amount": 7},
        {"subgroup": "new", "quantity": 6},
    )
    for _ in range(2):
        job(changes, store)
        assert (
            rows_of(store.facts.read(["2025-01"]), "subgroup", "quantity", "amount")
            == expected
        )
        assert store.facts.read(["2024-12"]).inputFiles() == unaffected_files


def test_saves_latest_valid_response_and_reports_failures(make, tmp_path):
    latest_body = make_report_page('"220001 São";2')
    responses = make.responses(
        {"body": latest_body, "fetched_at": NOON.replace(day=2)},
        {"body": make_report_page('"220001 São";1')},
        {"http_status": None, "fetched_at": NOON.replace(day=3)},
        {"measure": "amount", "body": b"menu"},
    )
    result = downloads.save_accepted_responses(responses, str(tmp_path))
    assert rows_of(result.failed) == [(1, "amount", "2025-01", "too_small")]
    assert result.n_failed == 1
    rerun = downloads.save_accepted_responses(
        responses, str(tmp_path), measures=["quantity"]
    )
    assert rerun.n_failed == 0
    (path,) = (tmp_path / "feed_1").iterdir()
    assert path.name == "rel_quantidade_aprovada_Jan_2025.html"
    assert path.read_bytes() == latest_body.decode("latin-1").encode("utf-8")


def test_pipeline_matches_file_load_and_is_noop_without_valid_reports(
    make, store, tmp_path
):
    reports_dir = str(tmp_path / "reports")
    responses = make.responses({"body": make_report_page('"220001 São";2;3')})
    downloads.responses_to_facts(responses, make.geo(), reports_dir, store)
    loaded_rows = rows_of(store.facts.read(), *FIGURE_COLUMNS)
    assert len(loaded_rows) == 2

    downloads.responses_to_facts(
        make.responses({"body": None}), make.geo(), reports_dir, store
    )
    assert rows_of(store.facts.read(), *FIGURE_COLUMNS) == loaded_rows
    downloads.load_saved_reports(make.geo(), reports_dir, store)
    assert rows_of(store.facts.read(), *FIGURE_COLUMNS) == loaded_rows


def test_published_charts_match_charts_computed_from_facts(
    spark, make, awkward_dir, tmp_path
):
    facts = read_table(spark, awkward_dir, "facts")
    charts.publish_chart_tables(make.quantities(1), str(tmp_path))
    charts.publish_chart_tables(facts, str(tmp_path))
    for name, build_chart in charts.CHARTS.items():
        published_df = charts.open_chart_table(spark, str(tmp_path), name).read()
        assert rows_of(published_df) == rows_of(build_chart(facts)), name
