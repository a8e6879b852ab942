"""Update a store's fact table with already parsed rows.

Each write is atomic and covers only the affected months, so an interrupted job loses no data and
is safe to rerun. So is a job that conflicts with a concurrent writer: it raises
``TableChanged`` rather than overwriting the other change. Appends overwrite nothing, so
they simply commit after it.
"""

import logging
from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.jobs.ledger import sync_ledger
from caretally.operators.dealing import estimate_slices_by_rows
from caretally.operators.merge import consolidate, consolidate_by_month
from caretally.operators.revisions import apply_revisions, extract_reported_values
from caretally.operators.scaling import broadcast_if_small
from caretally.schemas import ARRIVAL_ORDER, AUDIT_KEY, FACT_KEY
from caretally.sources.audit import AUDITED, MERGED, REGROUPED, RELOADED
from caretally.sources.rollups import FILES, read_rollup
from caretally.sources.store import Store
from caretally.sources.table import Version, collect_periods, retry_on_conflict

logger = logging.getLogger(__name__)


def setup_store(
    store: Store, keep_half_rows: bool = False, for_lookups: bool = False
) -> None:
    """Create any missing tables and define the summary views. Existing rows are unchanged."""
    store.create()
    if keep_half_rows:
        store.keep_half_rows()
    if for_lookups:
        store.facts.prepare_for_lookups()
    store.define_views()


def append_facts(rows: DataFrame, store: Store) -> int:
    """Append facts or half rows without deduplicating, and return the load id.

    Empty input is a no-op, and no row has the returned id.
    """
    version = _sync_and_get_version(store)
    new_rows = _assign_load_order(rows, version + 1)
    commit = store.facts.append(new_rows, based_on=version, may_follow=lambda _: True)
    sync_ledger(store)
    return max(commit.number, version + 1)


def load_half_rows(half_rows: DataFrame, store: Store) -> int | None:
    """Append and audit the file loads in ``half_rows`` that are not yet stored, in one commit.

    Return the committed version number, or None if there was nothing to add. Any number of loaders
    can run concurrently across machines. Each writes its rows once and commits optimistically,
    without a lock, so a failed loader leaves no visible data and blocks no others. A loader only
    restarts if another commits one of the same file loads first, and then skips those loads.
    """

    def try_append() -> Version:
        version = sync_ledger(store)
        files = half_rows.select(*AUDIT_KEY).distinct()
        files = broadcast_if_small(
            files.join(store.audit.read(), list(AUDIT_KEY), "anti")
        )

        def is_disjoint(other: Version) -> bool:
            other_files = read_rollup(
                store.facts, FILES, other.added if other.label == AUDITED else []
            )
            return other_files.join(files, list(AUDIT_KEY), "semi").isEmpty()

        new_rows = _assign_load_order(
            half_rows.join(files, list(AUDIT_KEY), "semi"), version + 1
        )
        return store.facts.append(
            new_rows, AUDITED, based_on=version, may_follow=is_disjoint
        )

    store.create()
    commit = retry_on_conflict(try_append)
    sync_ledger(store)
    return commit.number if commit.added else None


def reload_facts(rows: DataFrame, store: Store, merge: bool = False) -> int:
    """Overwrite the whole table with facts or half rows, optionally merged. Return the load id.

    Previously loaded files are no longer considered loaded.
    """
    version = _sync_and_get_version(store)
    new_rows = _assign_load_order(rows, version + 1)
    if merge:
        merged = consolidate_by_month(
            new_rows, ["fact_id"], estimate_slices_by_rows(new_rows)
        )
        store.facts.replace(merged, RELOADED, clustered=True, based_on=version)
    else:
        store.facts.replace(new_rows, based_on=version)
    sync_ledger(store)
    return version + 1


def merge_facts(store: Store, key: Sequence[str] = FACT_KEY) -> int:
    """Merge stored facts to one row per key, preferring earlier loads. Return the new row count."""
    if set(key) == set(FACT_KEY):
        merge_loaded_months(store)
    else:
        version = _sync_and_get_version(store)
        merged = consolidate(store.facts.read(), ARRIVAL_ORDER, key)
        store.facts.replace(merged, REGROUPED, based_on=version)
    n_rows = store.facts.read().count()
    logger.info("%d rows are left after the merge.", n_rows)
    return n_rows


def merge_loaded_months(store: Store) -> None:
    """Merge, on ``FACT_KEY``, the months that have received rows since their last merge."""
    version = _sync_and_get_version(store)
    if periods := _get_unmerged_periods(store):
        rows = store.facts.read(periods)
        merged = consolidate_by_month(
            rows, ARRIVAL_ORDER, estimate_slices_by_rows(rows)
        )
        store.facts.replace_periods(merged, MERGED, version, clustered=True)


def read_merged(store: Store, periods: Set[str]) -> DataFrame:
    """Return the given months with one row per key, merging on read only if needed."""
    rows = store.facts.read(periods)
    return (
        consolidate(rows, ARRIVAL_ORDER)
        if periods & _get_unmerged_periods(store)
        else rows
    )


def append_and_merge(half_rows: DataFrame, store: Store) -> int:
    """Append and merge a load: fill missing values and insert new keys, but overwrite nothing.

    Return the load id, which is set on the rows of new keys.
    """
    load_id = append_facts(half_rows, store)
    merge_loaded_months(store)
    return load_id


def upsert_revisions(half_rows: DataFrame, store: Store) -> int:
    """Update existing keys with the latest reported values, and insert new keys.

    Return the load id. Inserted rows have it as ``load_id`` and updated rows as ``revised_in``.
    """
    version = _sync_and_get_version(store)
    updates = extract_reported_values(half_rows).select("period")
    periods = collect_periods(updates)
    slices = estimate_slices_by_rows(
        store.facts.read(periods).select("period").union(updates)
    )
    revised = apply_revisions(
        read_merged(store, periods), half_rows, version + 1, slices
    )
    store.facts.replace_periods(revised, MERGED, version, clustered=True)
    return version + 1


def reload_periods(half_rows: DataFrame, store: Store, periods: Sequence[str]) -> int:
    """Overwrite the given months with their merged half rows, and return the load id.

    Months missing from ``half_rows`` are left unchanged, so a failed download deletes no data.
    The files of an overwritten month are marked as superseded, so later loads skip them.
    """
    version = _sync_and_get_version(store)
    new_rows = _assign_load_order(
        half_rows.filter(F.col("period").isin(*periods)), version + 1
    )
    store.facts.replace_periods(consolidate(new_rows, ["fact_id"]), RELOADED, version)
    sync_ledger(store)
    return version + 1


def _sync_and_get_version(store: Store) -> int:
    store.facts.create()
    return sync_ledger(store)


def _get_unmerged_periods(store: Store) -> set[str]:
    return {
        part.period
        for part in store.facts.parts()
        if part.label not in (MERGED, RELOADED)
    }


def _assign_load_order(rows: DataFrame, load_id: int) -> DataFrame:
    """Set ``load_id`` so the rows sort after all stored rows, preserving their own id order."""
    source_load_col = "imported_load" if "imported_load" in rows.columns else "load_id"
    renamed = rows.withColumnsRenamed(
        {"half_id": "fact_id", source_load_col: "imported_load"}
    )
    return renamed.withColumn("load_id", F.lit(load_id))
