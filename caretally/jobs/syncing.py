"""Keep the fact table in sync with reports that are downloaded repeatedly.

Files that yield rows and share a feed, measure and month are *editions* (versions) of one report.
Only the latest edition is stored, so a new download replaces old values instead of duplicating them.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.jobs.ledger import sync_ledger, mark_superseded
from caretally.jobs.loading import prepare_half_rows
from caretally.operators import ingest
from caretally.operators.dealing import repartition_by_file
from caretally.operators.scaling import broadcast_if_small, materialize
from caretally.operators.table_quality import reconcile_load_audit
from caretally.schemas import REPORT_VERSIONS_SCHEMA, REPORTS_SCHEMA, UNKNOWN
from caretally.sources.store import Store

logger = logging.getLogger(__name__)


class SyncResult(NamedTuple):
    """Number of editions a run loaded, and number of stored editions they replaced."""

    n_loaded: int
    n_replaced: int


def sync_latest_reports(reports: DataFrame, geo: DataFrame, store: Store) -> SyncResult:
    """Sync the store to the unmerged half rows of each report's current edition.

    The current edition is the most recently saved of the incoming and stored files, with ties going
    to the path that sorts last. A file with an unknown month is treated as its own report, and a
    file with no rows supersedes nothing.

    Editions are swapped in one atomic write, which rewrites only the months with a removed file.
    No job ever reloads a superseded file. A run with nothing new writes nothing, and an interrupted
    run is safe to retry. Months that were merged, or not loaded from reports, have no file-level
    lineage and are rejected.
    """
    store.create()
    version = sync_ledger(store)
    incoming = ingest.filter_loadable_reports(reports.select(REPORTS_SCHEMA.names))
    _record_new_editions(incoming, store)
    editions = materialize(_classify_editions(incoming, store))
    to_load = editions.filter("is_current AND NOT is_loaded")
    to_remove = editions.filter("is_loaded AND NOT is_current")
    load_counts, remove_counts = (
        dict(df.groupBy("period").count().collect()) for df in (to_load, to_remove)
    )

    if load_counts or remove_counts:
        _validate_periods_match_audit(store, sorted(load_counts | remove_counts))
        new_rows = prepare_half_rows(
            _join_on_source_file(reports, to_load, "semi"), geo, version + 1
        )
        if remove_counts:
            rows = _join_on_source_file(
                store.facts.read(remove_counts), to_remove, "anti"
            )
            rows = rows.unionByName(new_rows, allowMissingColumns=True)
            store.facts.exchange(rows, remove_counts, based_on=version)
        else:
            store.facts.append(new_rows, clustered=True, based_on=version)
        sync_ledger(store)
    mark_superseded(editions.filter("NOT is_current"), store)
    result = SyncResult(sum(load_counts.values()), sum(remove_counts.values()))
    logger.info("Loaded %d editions, in place of %d.", *result)
    return result


def _record_new_editions(incoming: DataFrame, store: Store) -> None:
    """Append unrecorded files that yield rows to the editions table."""
    new_files = repartition_by_file(
        _join_on_source_file(incoming, store.editions.read(), "anti")
    )
    new_editions = materialize(
        ingest.extract_leaf_cells(new_files)
        .select(REPORT_VERSIONS_SCHEMA.names)
        .distinct()
    )
    if not new_editions.isEmpty():
        store.editions.append(new_editions)


def _classify_editions(incoming: DataFrame, store: Store) -> DataFrame:
    """Return the stored and incoming editions, flagged with ``is_loaded`` and ``is_current``."""
    candidates = (
        incoming.join(store.superseded_files.read(), "source_file", "anti")
        .select("source_file", F.lit(False).alias("is_loaded"))
        .union(store.audit.read().select("source_file", F.lit(True)))
        .groupBy("source_file")
        .agg(F.max("is_loaded").alias("is_loaded"))
    )
    unknown_period_key = F.when(
        F.col("period") == UNKNOWN, F.col("source_file")
    ).otherwise("")
    editions = (
        store.editions.read()
        .join(candidates, "source_file")
        .withColumn("alone", unknown_period_key)
    )
    report_key = ["feed_id", "measure", "period", "alone"]
    recency = F.struct("saved_at", "source_file")
    latest = editions.groupBy(*report_key).agg(
        F.max(recency)["source_file"].alias("latest")
    )
    return editions.join(latest, report_key).withColumn(
        "is_current", F.expr("source_file = latest")
    )


def _validate_periods_match_audit(store: Store, periods: list[str]) -> None:
    audit = store.audit.read().filter(F.col("period").isin(periods))
    if not reconcile_load_audit(store.facts.read(periods), audit).isEmpty():
        raise ValueError(
            f"Some months of {store.location} are not just the rows of their reports."
        )


def _join_on_source_file(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return df.join(broadcast_if_small(files.select("source_file")), "source_file", how)
