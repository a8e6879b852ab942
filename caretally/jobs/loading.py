"""Load report files into a store: full refresh, audited append, merge, or resumed load."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.file_names import has_extension
from caretally.jobs.ledger import sync_ledger, get_loaded_files
from caretally.jobs.maintenance import merge_loaded_months
from caretally.operators import ingest
from caretally.operators.dealing import (
    repartition_by_month,
    estimate_parsing_tasks,
    estimate_slices_by_bytes,
)
from caretally.operators.framing import LENIENT, STRICT, Framing
from caretally.operators.kpis import summarize_load
from caretally.operators.payloads import LINE_SHIFT
from caretally.operators.report_quality import (
    LOADED,
    file_name_error,
    compute_report_outcomes,
)
from caretally.operators.scaling import fits_broadcast, materialize
from caretally.sources.rollups import read_condensed_facts
from caretally.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load. Rejected files are listed in the store's ``rejected`` table."""

    n_rejected: int
    table_summary: dict[str, Any]


def prepare_half_rows(
    reports: DataFrame, geo: DataFrame, load_id: int, framing: Framing = LENIENT
) -> DataFrame:
    """Parse reports into half rows with load metadata, clustered by period.

    Reports are repartitioned before parsing because they are much cheaper to shuffle than their
    rows. Months are split by text size, which bounds the rows each task has to sort and write.
    """
    chunk_key = [
        name for name in ("source_file", LINE_SHIFT) if name in reports.columns
    ]
    content_cols = [name for name in ("content", "n_bytes") if name in reports.columns]
    tagged = ingest.filter_loadable_reports(reports.select(*chunk_key, *content_cols))
    clustered = repartition_by_month(
        tagged, estimate_slices_by_bytes(tagged), *chunk_key
    )
    return _add_load_metadata(
        ingest.parse_tagged_reports(clustered, geo, framing), load_id
    )


def append_reports(
    reports: DataFrame,
    geo: DataFrame,
    store: Store,
    framing: Framing = LENIENT,
    only_new: bool = False,
    label: str = "",
) -> int:
    """Atomically append the reports' half rows, skipping loaded files if ``only_new`` is set.

    Return the load id. The audit table is updated by the next ``sync_ledger`` call.
    """
    store.create()
    version = sync_ledger(store)
    if only_new:
        reports = _filter_new_reports(reports, store)
    half_rows = prepare_half_rows(reports, geo, version + 1, framing)
    store.facts.append(half_rows, label, clustered=True, based_on=version)
    return version + 1


def full_refresh(reports: DataFrame, geo: DataFrame, store: Store) -> LoadResult:
    """Overwrite the fact and audit tables from the reports, unless there are no report files."""
    store.create()
    if (
        reports.select("source_file")
        .filter(has_extension(F.col("source_file")))
        .isEmpty()
    ):
        logger.warning("There is no report file, so the fact table was left untouched.")
        return LoadResult(0, summarise(store))
    version = store.facts.version()
    store.facts.replace(
        prepare_half_rows(reports, geo, version + 1), clustered=True, based_on=version
    )
    sync_ledger(store)
    n_rejected = _record_rejected(reports, store.audit.read(), store, version + 1)
    return LoadResult(n_rejected, summarise(store))


def load_and_consolidate(
    reports: DataFrame, geo: DataFrame, store: Store
) -> LoadResult:
    """Append and merge the reports that are not yet loaded, preserving existing values.

    Each report is parsed once; audit entries and rejected files are derived from the stored rows.
    """
    load_id = append_reports(reports, geo, store, only_new=True)
    merge_loaded_months(store)
    n_rejected = _record_rejected(reports, store.audit.read(), store, load_id)
    return LoadResult(n_rejected, summarise(store))


def audited_csv_load(reports: DataFrame, geo: DataFrame, store: Store) -> int:
    """Append and audit the CSV reports using strict framing. Return the rejected file count.

    Audit entries are computed from the stored rows. If the job fails between the two writes, the
    next job on the store backfills them.
    """
    csv_files = reports.filter(has_extension(F.col("source_file"), ("csv",)))
    load_id = append_reports(csv_files, geo, store, STRICT)
    sync_ledger(store)
    audit_entries = store.audit.read().filter(F.col("load_id") == load_id)
    return _record_rejected(csv_files, audit_entries, store, load_id)


def resume_load(
    reports: DataFrame, geo: DataFrame, store: Store, framing: Framing = LENIENT
) -> None:
    """Ensure every report is stored and audited exactly once, even after interrupted jobs.

    Appends are atomic, so a file with any stored row is fully loaded. Such a file is not parsed
    again; only its missing audit entry is backfilled.
    """
    append_reports(reports, geo, store, framing, only_new=True)
    sync_ledger(store)


def quarantine_reports(reports: DataFrame, store: Store) -> DataFrame:
    """Validate reports without loading them, quarantine the failures, and return all outcomes."""
    outcomes = materialize(compute_report_outcomes(reports))
    failures = outcomes.filter(F.col("outcome") != LOADED)
    store.quarantine.replace(failures.withColumnRenamed("outcome", "reason"))
    return outcomes


def summarise(store: Store) -> dict[str, Any]:
    """Log and return the fact table's validation metrics, computed from its rollups."""
    summary = summarize_load(read_condensed_facts(store.facts)).first().asDict()
    logger.info(
        "The fact table now has %s", ", ".join(f"{k}={v}" for k, v in summary.items())
    )
    return summary


def _filter_new_reports(reports: DataFrame, store: Store) -> DataFrame:
    """Exclude already loaded files. If a sort-merge join is needed, bound the text per task."""
    loaded_files = get_loaded_files(store)
    if fits_broadcast(loaded_files):
        return reports.join(F.broadcast(loaded_files), "source_file", "anti")
    # Spark would push the join below a repartition of the reports, so repartition the file names.
    repartitioned_files = loaded_files.repartition(
        estimate_parsing_tasks(reports), "source_file"
    )
    return reports.join(repartitioned_files, "source_file", "anti")


def _add_load_metadata(df: DataFrame, load_id: int) -> DataFrame:
    now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return df.withColumns({"load_id": F.lit(load_id), "loaded_at": now})


def _record_rejected(
    reports: DataFrame, audit_entries: DataFrame, store: Store, load_id: int
) -> int:
    """Record files with no audit entry as rejected. Only the file names are read again."""
    rejected = (
        reports.select("source_file")
        .join(audit_entries, "source_file", "anti")
        .distinct()
        .transform(ingest.tag_report_files)
        .withColumns(
            {
                "reason": F.coalesce(file_name_error(), F.lit("no_rows")),
                "load_id": F.lit(load_id),
            }
        )
    )
    commit = store.rejected.append(rejected, may_follow=lambda _: True)
    if n_rejected := store.rejected.read_parts(commit.added).count():
        logger.warning(
            "%d files gave no rows; see %s.", n_rejected, store.rejected.location
        )
    return n_rejected
