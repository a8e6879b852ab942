"""Test exactly-once file loading across sequential and concurrent jobs, using synthetic reports."""

import time

import pytest

from caretally.jobs import loading, maintenance, serving, withdrawal
from caretally.schemas import NAME_KEY
from caretally.sources import report_files, table
from caretally.sources.store import Store
from caretally.streaming import ingest
from tests.builders import make_report_text
from tests.comparing import rows_of
from tests.test_jobs import SimulatedCrash, stop

FILES = {
    "qtd_Fev-2025.csv": make_report_text('"220001 Vila Alta";2'),
    "qtd_Jan-2025.csv": make_report_text('"220001 Vila Alta";5'),
    "valor_Jan-2025.csv": make_report_text('"220001 Vila Alta";100,00'),
}


@pytest.fixture
def load(make, store):
    return lambda job, files=FILES: job(make.reports(files), make.geo(), store)


def assert_loaded_once(store: Store, quantity: int = 7) -> None:
    assert rows_of(store.facts.read().groupBy().sum("quantity", "amount")) == [
        (quantity, 100)
    ]
    assert rows_of(store.audit.read(), "source_file", "rows_loaded") == [
        (f, 1) for f in FILES
    ]


def run_with_write_failure(monkeypatch, target: table.Table, job) -> None:
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, "_write", stop)
        job()


@pytest.mark.parametrize("key", [(), (NAME_KEY,)], ids=["by code", "by name"])
def test_resume_after_crash_and_merge_loads_files_once(store, load, monkeypatch, key):
    run_with_write_failure(monkeypatch, store.audit, lambda: load(loading.resume_load))
    maintenance.merge_facts(store, *key)
    load(loading.resume_load)
    assert_loaded_once(store)


@pytest.mark.parametrize("first", [loading.load_and_consolidate, loading.full_refresh])
def test_resume_skips_already_loaded_files(store, load, first):
    load(first)
    load(loading.resume_load)
    assert_loaded_once(store)


def test_resume_after_interrupted_reload_loads_files_once(
    make, store, load, monkeypatch
):
    load(loading.audited_csv_load)
    run_with_write_failure(
        monkeypatch,
        store.audit,
        lambda: maintenance.reload_facts(make.quantities(30), store),
    )
    load(loading.resume_load)
    assert_loaded_once(store, quantity=37)


def test_resume_skips_files_superseded_by_period_reload(make, store, load, monkeypatch):
    def reload() -> None:
        maintenance.reload_periods(
            make.half_rows({"quantity": 30}), store, ["2025-01", "2025-02"]
        )

    load(loading.resume_load)
    run_with_write_failure(monkeypatch, store.audit, reload)
    assert rows_of(store.read_audit(), "period") == [("2025-02",)]
    load(loading.resume_load)
    assert rows_of(store.facts.read(), "quantity", "amount") == [(2, 0), (30, 0)]

    load(loading.full_refresh, dict(list(FILES.items())[:1]))
    load(loading.resume_load)
    assert_loaded_once(store)


def test_next_load_preserves_revision_to_zero(make, store, load):
    load(loading.load_and_consolidate)
    maintenance.upsert_revisions(make.half_rows({"quantity": 0}), store)
    load(loading.load_and_consolidate)
    assert_loaded_once(store, quantity=2)


def test_merge_fails_on_concurrent_append_without_data_loss(
    spark, make, store, monkeypatch
):
    original_merge = maintenance.consolidate_by_month

    def merge_with_concurrent_append(*args):
        merged_df = original_merge(*args)
        maintenance.append_facts(
            make.quantities(2, subgroup="late"), Store(spark, store.location)
        )
        return merged_df

    maintenance.append_facts(make.quantities(1, 1), store)
    with monkeypatch.context() as patch, pytest.raises(table.TableChanged):
        patch.setattr(maintenance, "consolidate_by_month", merge_with_concurrent_append)
        maintenance.merge_facts(store)
    assert rows_of(store.facts.read(), "quantity") == [(1,), (1,), (2,)]
    assert maintenance.merge_facts(store) == 2


def test_views_and_served_results_reflect_external_writes(spark, make, store, tmp_path):
    maintenance.setup_store(store)
    initial_df = serving.get_result(store, "state_period_summary")
    maintenance.append_facts(
        make.quantities(3), Store(spark, f"file:{store.location}/")
    )
    maintenance.append_facts(
        make.quantities(50), Store(spark, str(tmp_path / "elsewhere"))
    )
    for name in ("state_period_summary", "region_period_summary"):
        assert rows_of(spark.table(name), "total_quantity") == [(3,)]
        assert rows_of(serving.get_result(store, name), "total_quantity") == [(3,)]
    assert initial_df.isEmpty()


def test_watch_folder_loads_each_file_once_and_compacts(
    make, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MAX_SMALL_PARTS", 2)
    reports_dir = str(tmp_path / "reports")
    text = FILES["qtd_Jan-2025.csv"]
    report_files.write_report_files(
        make.reports({"_old/qtd_Jan-2025.csv": text}), reports_dir
    )
    ingest.load_new_files(reports_dir, make.geo(), store)
    report_files.write_report_files(
        make.reports({".qtd_Jan-2025.csv": text}), reports_dir
    )
    query = ingest.watch_folder(reports_dir, make.geo(), store, "1000 days")
    while query.isActive and not query.lastProgress:
        time.sleep(0.2)
    query.stop()
    assert rows_of(store.facts.read(), "quantity") == [(5,), (5,)]
    assert len(store.facts.parts()) == len(store.audit.parts()) == 1


def test_rollback_rebuilds_from_remaining_loads_and_allows_reload(
    spark, store, load, monkeypatch
):
    bad_files = {"qtd_Jan-2025.csv": make_report_text('"220001 Vila Alta";999;999')}
    maintenance.setup_store(store, keep_half_rows=True)
    load(loading.load_and_consolidate, bad_files)
    load(
        loading.load_and_consolidate,
        FILES | {"x/qtd_Jan-2025.csv": FILES["qtd_Jan-2025.csv"]},
    )
    unaffected_parts = store.facts.parts(["2025-02"])

    loads = spark.createDataFrame(
        [(1, "qtd_Jan-2025.csv")], "load_id long, source_file string"
    )
    for target in (store.half_rows, store.audit):
        run_with_write_failure(
            monkeypatch, target, lambda: withdrawal.roll_back_loads(loads, store)
        )
    withdrawal.roll_back_loads(loads, store)
    versions = [tbl.version() for tbl in (store.facts, store.half_rows, store.audit)]
    withdrawal.roll_back_loads(loads, store)

    assert versions == [
        tbl.version() for tbl in (store.facts, store.half_rows, store.audit)
    ]
    assert rows_of(store.facts.read(), "quantity", "amount") == [(2, 0), (5, 100)]
    assert store.facts.parts(["2025-02"]) == unaffected_parts
    assert withdrawal.find_mismatched_loads(store).isEmpty()
    load(loading.resume_load, bad_files)
    assert store.facts.read().count() == 4


def test_rollback_can_empty_partition_but_preserves_revisions(make, store):
    maintenance.setup_store(store, keep_half_rows=True)
    df = make.half_rows(
        {"load_id": 70, "quantity": 1}, {"load_id": 70, "period": "2025-02"}
    )
    maintenance.append_and_merge(df, store)
    maintenance.upsert_revisions(make.half_rows({"quantity": 8}), store)
    withdrawal.roll_back_loads(df, store)
    assert rows_of(store.facts.read(), "period", "quantity") == [("2025-01", 8)]


def test_half_row_retention_must_be_enabled_before_first_load(make, store):
    maintenance.append_facts(make.quantities(1), store)
    with pytest.raises(ValueError, match="while it is empty"):
        store.keep_half_rows()
    with pytest.raises(ValueError, match="keep its half rows"):
        withdrawal.roll_back_loads(make.half_rows({}), store)
