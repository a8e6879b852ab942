"""Tests for concurrent writes to a single store. All rows and reports are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from caretally.jobs import maintenance
from caretally.sources import paths, table
from caretally.sources.store import Store
from caretally.streaming import ingest
from tests.builders import make_report_text
from tests.comparing import rows_of
from tests.test_jobs import SimulatedCrash, stop


@pytest.fixture
def other(spark, store):
    return Store(spark, store.location)


def inject_concurrent_write(monkeypatch, store: Store, concurrent_write) -> None:
    """Call `concurrent_write` after the next facts write stages its rows but before it commits."""
    commit = store.facts._commit

    def delayed_commit(version):
        monkeypatch.setattr(store.facts, "_commit", commit)
        concurrent_write()
        return commit(version)

    store.create()
    monkeypatch.setattr(store.facts, "_commit", delayed_commit)


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    barrier = Barrier(2)

    def create_files(writer_id: str) -> list[bool]:
        file_paths = (
            f"{tmp_path}/{n}.json" for n in range(100) if barrier.wait(60) >= 0
        )
        return [
            paths.create_file_if_absent(spark, path, writer_id) for path in file_paths
        ]

    with ThreadPoolExecutor(2) as pool:
        results = list(zip(*pool.map(create_files, "ab")))
    winners = [(tmp_path / f"{n}.json").read_text() for n in range(100)]
    assert results == [(winner == "a", winner == "b") for winner in winners]
    assert len(list(tmp_path.iterdir())) == 100


def test_file_system_without_atomic_create_requires_single_writer_config(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.races.link./to", tmp_path.as_uri()
    )
    session = spark.newSession()
    path = "viewfs://races/to/a.json"
    with pytest.raises(ValueError, match="cannot keep two writers apart"):
        paths.create_file_if_absent(session, path, "a")
    session.conf.set(paths.SINGLE_WRITER_KEY, "true")
    assert [paths.create_file_if_absent(session, path, text) for text in "ab"] == [
        True,
        False,
    ]


def test_conflicting_load_commits_after_concurrent_writes(
    make, store, other, monkeypatch
):
    def concurrent_write() -> None:
        maintenance.append_and_merge(
            make.half_rows({"half_id": 9, "quantity": 2}), other
        )
        assert (
            rows_of(other.facts.read(), "quantity") == [(2,)]
            and other.read_audit().isEmpty()
        )
        assert not other.facts.superseded()

    inject_concurrent_write(monkeypatch, store, concurrent_write)
    assert maintenance.load_half_rows(make.half_rows({"quantity": 1}), store) == 3
    assert rows_of(store.facts.read(), "load_id", "quantity") == [(1, 2), (3, 1)]
    assert len(paths.glob(store.spark, store.facts.location, "write=*")) == 3
    maintenance.merge_facts(store)
    assert rows_of(store.facts.read(), "quantity") == [(2,)]


def test_file_load_is_idempotent_across_concurrent_writers(
    make, store, other, monkeypatch
):
    rows = make.half_rows(
        {"quantity": 1}, {"quantity": 2}, {"load_id": 2, "quantity": 3}
    )
    inject_concurrent_write(
        monkeypatch, store, lambda: maintenance.load_half_rows(rows.limit(2), other)
    )
    assert maintenance.load_half_rows(rows, store) == 2
    assert maintenance.load_half_rows(rows, store) is None
    assert rows_of(store.facts.read(), "load_id", "quantity") == [
        (1, 1),
        (1, 2),
        (2, 3),
    ]
    assert rows_of(store.read_audit(), "load_id", "rows_loaded") == [(1, 2), (2, 1)]


def test_facts_and_audit_entries_appear_atomically_despite_crash(
    make, store, other, monkeypatch
):
    counts_sql = (
        "SELECT (SELECT count(*) FROM facts), (SELECT sum(rows_loaded) FROM load_audit)"
    )
    store.create()
    for failing_table, expected in ((store.facts, (0, None)), (store.audit, (2, 2))):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(failing_table, "_commit", stop)
            maintenance.load_half_rows(make.half_rows({}, {}), store)
        assert rows_of(other.sql(counts_sql)) == [expected]
    assert (
        maintenance.load_half_rows(make.half_rows({}, {}, {"load_id": 2}), other) == 2
    )
    assert rows_of(other.audit.read(), "load_id", "rows_loaded") == [(1, 2), (2, 1)]


def test_append_raises_after_retry_timeout(make, store, other, monkeypatch):
    monkeypatch.setattr(table, "PATIENCE_SECONDS", -1)
    inject_concurrent_write(
        monkeypatch, store, lambda: maintenance.append_facts(make.quantities(2), other)
    )
    with pytest.raises(table.TableChanged):
        maintenance.append_facts(make.quantities(1), store)
    assert (
        rows_of(store.facts.read(), "quantity") == [(2,)]
        and len(store.facts.superseded()) == 1
    )


def test_merge_does_not_conflict_with_idle_ingest_poll(
    make, store, other, tmp_path, monkeypatch
):
    def poll() -> None:
        ingest.load_new_files(str(input_dir), make.geo(), other)

    (input_dir := tmp_path / "reports").mkdir()
    (input_dir / "qtd_Jan-2025.csv").write_text(
        make_report_text("220001 Vila;5", "220001 Vila;6"), "utf-8"
    )
    (input_dir / "valor_Jan-2025.csv").write_text("cut off")
    poll()
    inject_concurrent_write(monkeypatch, store, poll)
    assert maintenance.merge_facts(store) == 1
    assert store.facts.version() == len(
        paths.glob(store.spark, store.facts.location, "write=*")
    )
