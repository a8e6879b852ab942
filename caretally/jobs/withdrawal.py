"""Roll back file loads, even after their values have been merged with those of other loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.jobs.ledger import sync_ledger
from caretally.jobs.maintenance import read_merged
from caretally.operators.dealing import size_tasks_by_rows
from caretally.operators.merge import consolidate
from caretally.operators.scaling import broadcast_if_small, join_null_safe
from caretally.operators.table_quality import reconcile_load_audit
from caretally.schemas import ARRIVAL_ORDER, FACT_KEY, FILE_LOAD_KEY
from caretally.sources.audit import MERGED
from caretally.sources.store import Store
from caretally.sources.table import collect_periods

MISMATCH_STATUSES = ("count_differs", "no_rows")


def find_mismatched_loads(store: Store) -> DataFrame:
    """Return the file loads whose audited row count differs from the stored half-row count."""
    _prepare_store(store)
    half_rows = store.half_rows.read().withColumn(
        "load_id", F.coalesce("imported_load", "load_id")
    )
    discrepancies = reconcile_load_audit(
        half_rows.dropna(subset="source_file"), store.audit.read()
    )
    return discrepancies.filter(F.col("problem").isin(*MISMATCH_STATUSES)).select(
        *FILE_LOAD_KEY
    )


def roll_back_loads(loads: DataFrame, store: Store) -> None:
    """Roll back the given ``(load_id, source_file)`` pairs as if they had never been loaded.

    Affected keys are re-merged from the remaining half rows, or deleted if none remain. Revised
    rows are preserved because they no longer depend on any load. Other months are not rewritten.

    The fact table is updated first and the audit table last, so an interrupted run can be retried.
    Afterwards the files are no longer considered loaded.
    """
    version = _prepare_store(store)
    with size_tasks_by_rows(store.half_rows.read()):
        _apply_rollback(loads, store, version)


def _apply_rollback(loads: DataFrame, store: Store, version: int) -> None:
    loads = broadcast_if_small(
        loads.select(*FILE_LOAD_KEY).distinct().toDF("load", "file")
    )
    same_file = F.col("source_file") == F.col("file")
    same_load = same_file & (F.coalesce("imported_load", "load_id") == F.col("load"))

    if periods := collect_periods(
        store.half_rows.read().join(loads, same_load, "semi")
    ):
        half_rows_version = store.half_rows.version()
        half_rows = store.half_rows.read(periods)
        remaining = half_rows.join(loads, same_load, "anti")
        affected_keys = (
            half_rows.join(loads, same_load, "semi").select(*FACT_KEY).distinct()
        )
        facts = _remerge_affected_keys(
            read_merged(store, periods), affected_keys, remaining
        )
        store.facts.replace_periods(facts, MERGED, version, periods)
        store.half_rows.replace_periods(
            remaining, based_on=half_rows_version, periods=periods
        )

    audit_version = store.audit.version()
    audit = store.audit.read()
    same_entry = same_file & (F.col("load_id") == F.col("load"))
    if not audit.join(loads, same_entry, "semi").isEmpty():
        store.audit.replace(
            audit.join(loads, same_entry, "anti"), based_on=audit_version
        )


def _prepare_store(store: Store) -> int:
    if not store.half_rows.exists():
        raise ValueError(
            f"The store at {store.location} was not set up to keep its half rows."
        )
    return sync_ledger(store)


def _remerge_affected_keys(
    merged: DataFrame, affected_keys: DataFrame, remaining: DataFrame
) -> DataFrame:
    revised_keys = merged.filter(F.col("revised_in").isNotNull()).select(*FACT_KEY)
    keys_to_rebuild = broadcast_if_small(
        join_null_safe(affected_keys, revised_keys, FACT_KEY, "anti")
    )
    rebuilt = consolidate(
        join_null_safe(remaining, keys_to_rebuild, FACT_KEY, "semi"), ARRIVAL_ORDER
    )
    return join_null_safe(merged, keys_to_rebuild, FACT_KEY, "anti").unionByName(
        rebuilt
    )
