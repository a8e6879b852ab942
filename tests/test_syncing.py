"""Test syncing a store across repeated downloads, using synthetic reports."""

import pytest

from caretally.jobs import loading, maintenance
from caretally.jobs.syncing import sync_latest_reports
from tests.builders import NOON, make_report_text
from tests.comparing import rows_of
from tests.test_ledger import run_with_write_failure


def make_report_version(
    path: str, day: int, quantity: int | None, feed_id: int = 1
) -> dict:
    content = make_report_text(f"220001 Vila;{quantity}") if quantity else "cut off"
    saved_at = NOON.replace(day=day)
    return {
        "source_file": path,
        "saved_at": saved_at,
        "feed_id": feed_id,
        "content": content,
    }


INITIAL_REPORTS = [
    make_report_version("a/qtd_Jan-2025.csv", 5, 1),
    make_report_version("b/qtd_Jan-2025.csv", 5, 2, feed_id=2),
    make_report_version("a/qtd_Fev-2025.csv", 5, 3),
    make_report_version("a/qtd.csv", 5, 4),
]
LATER_REPORTS = [
    make_report_version("c/qtd_Jan-2025.csv", 9, 10),
    make_report_version("d/qtd_2025_01.csv", 9, 11),
    make_report_version("late/qtd_Fev-2025.csv", 1, 30),
    make_report_version("broken/qtd_Fev-2025.csv", 9, None),
    make_report_version("c/qtd.csv", 9, 40),
]
EXPECTED_CURRENT_ROWS = [(2,), (3,), (4,), (11,), (40,)]


@pytest.fixture
def sync(make, store):
    return lambda reports: sync_latest_reports(
        make.table("reports", reports), make.geo(), store
    )


def test_newer_report_version_replaces_older_in_one_commit(make, store, sync, tmp_path):
    assert sync(INITIAL_REPORTS) == (4, 0)
    unchanged_parts = store.facts.parts(["2025-02", "unknown"])
    assert sync(LATER_REPORTS) == (2, 1)
    assert (
        rows_of(store.facts.read(), "quantity") == EXPECTED_CURRENT_ROWS
        and store.facts.version() == 2
    )
    assert set(unchanged_parts) < set(store.facts.parts())

    files_before = set(tmp_path.rglob("*"))
    assert sync(INITIAL_REPORTS + LATER_REPORTS) == (0, 0)
    loading.resume_load(
        make.table("reports", INITIAL_REPORTS + LATER_REPORTS), make.geo(), store
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_sync_recovers_from_failure_at_any_write(store, sync, monkeypatch):
    store.keep_half_rows()
    sync(INITIAL_REPORTS)
    for table in (
        store.editions,
        store.facts,
        store.superseded_files,
        store.audit,
        store.half_rows,
    ):
        run_with_write_failure(monkeypatch, table, lambda: sync(LATER_REPORTS))
    sync(LATER_REPORTS)
    assert rows_of(store.facts.read(), "quantity") == EXPECTED_CURRENT_ROWS
    assert rows_of(store.half_rows.read()) == rows_of(store.facts.read())
    assert rows_of(store.audit.read(), "source_file") == rows_of(
        store.facts.read(), "source_file"
    )
    assert [path[0] for (path,) in rows_of(store.superseded_files.read())] == [
        "a",
        "c",
        "l",
    ]


def test_sync_rejects_merged_month(store, sync):
    sync(INITIAL_REPORTS)
    maintenance.merge_facts(store)
    with pytest.raises(ValueError, match="not just the rows of their reports"):
        sync(LATER_REPORTS)
