"""Keep a store's audit table and optional half-row table in sync with its fact table.

The audit and superseded-files tables determine which files must not be loaded again, so they must
stay correct across merges, reloads and interrupted jobs. Every job first applies any commits they
do not yet reflect. This is incremental: it reads only the data added by those commits.
"""

from pyspark.sql import DataFrame

from caretally.operators.dealing import size_tasks_by_rows
from caretally.operators.scaling import materialize
from caretally.operators.table_quality import load_audit
from caretally.sources import audit
from caretally.sources.store import Store
from caretally.sources.table import APPEND, REPLACE, retry_on_conflict


def sync_ledger(store: Store) -> int:
    """Apply pending loads to the audit and half-row tables, and return the fact table version.

    Safe to run concurrently: each step is committed by only one job.
    """
    version = store.facts.version()
    if store.audit.exists():
        retry_on_conflict(lambda: _sync_audit(store, version))
    if store.half_rows.exists():
        retry_on_conflict(lambda: _sync_half_rows(store, version))
    return version


def get_loaded_files(store: Store) -> DataFrame:
    """Return the ``source_file`` of every stored (merged or unmerged) or superseded report."""
    sync_ledger(store)
    return store.audit.read().select("source_file").union(store.superseded_files.read())


def append_audit_entries(
    stored_rows: DataFrame, store: Store, only: DataFrame | None = None
) -> None:
    """Append an audit entry for each parsed file in ``stored_rows`` that does not have one.

    ``only`` filters by ``source_file``. Rows are aggregated first, so no stored row is shuffled.
    """
    version = store.audit.version()
    entries = load_audit(stored_rows.dropna(subset="line_no"))
    with size_tasks_by_rows(stored_rows):
        if only is not None:
            entries = entries.join(only, "source_file", "semi")
        store.audit.append(
            audit.assign_audit_ids(entries, store.audit.read()), based_on=version
        )


def mark_superseded(files: DataFrame, store: Store) -> None:
    """Record the given files as superseded by newer data."""
    file_names = files.select("source_file").distinct()
    new_files = materialize(
        file_names.join(store.superseded_files.read(), "source_file", "anti")
    )
    if not new_files.isEmpty():
        store.superseded_files.append(new_files)


def _sync_audit(store: Store, version: int) -> None:
    snapshot = store.audit.current()
    for load in audit.get_pending_loads(snapshot, store.facts, version):
        entries = store.audit.read_parts(snapshot.parts)
        label = f"{audit.SYNCED_THROUGH_LABEL}{load.number}"
        if load.mode == APPEND:
            new_entries = audit.build_new_audit_entries(entries, store.facts, load)
            snapshot = store.audit.append(new_entries, label, based_on=snapshot.number)
            continue
        if load.mode != REPLACE:
            mark_superseded(
                audit.find_replaced_audit_entries(entries, store.facts, load), store
            )
        elif store.superseded_files.parts():
            store.superseded_files.replace(store.superseded_files.read().limit(0))
        updated_entries = audit.apply_load_to_audit(entries, store.facts, load)
        snapshot = store.audit.replace(updated_entries, label, based_on=snapshot.number)


def _sync_half_rows(store: Store, version: int) -> None:
    table = store.half_rows
    snapshot = store.half_rows.current()
    for load in audit.get_pending_loads(snapshot, store.facts, version):
        rows = store.facts.read_parts(load.added)
        label = f"{audit.SYNCED_THROUGH_LABEL}{load.number}"
        # A pre-merged row combines several files, so it cannot be attributed to any one of them.
        rows = rows.drop("source_file") if load.label == audit.RELOADED else rows
        if load.mode in (APPEND, REPLACE):
            write = table.append if load.mode == APPEND else table.replace
            snapshot = write(rows, label, based_on=snapshot.number)
        else:
            snapshot = table.exchange(
                rows, audit.get_replaced_periods(load), label, snapshot.number
            )
