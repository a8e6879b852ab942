"""Extract validated report files from the download log and load them into the fact table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.jobs.loading import LoadResult, full_refresh
from caretally.operators.dealing import size_tasks_by_pages
from caretally.operators.responses import REQUEST_KEY, get_request_outcomes
from caretally.operators.scaling import materialize
from caretally.schemas import MEASURES
from caretally.sources.large_reports import scan_report_chunks
from caretally.sources.report_files import write_report_files_lazily
from caretally.sources.store import Store
from caretally.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SaveResult:
    """Requests that produced a report, and requests with no usable response."""

    accepted: DataFrame
    failed: DataFrame
    n_failed: int


def save_accepted_responses(
    responses: DataFrame,
    reports_dir: str,
    periods: Sequence[str] | None = None,
    measures: Sequence[str] = MEASURES,
) -> SaveResult:
    """Save each request's latest usable response as a UTF-8 file, overwriting any older one.

    All months are included unless ``periods`` restricts them. Every request's outcome is written
    to the ``_requests`` table in the same directory.
    """
    with size_tasks_by_pages(responses):
        return _save_outcomes(
            get_request_outcomes(responses, periods, measures), reports_dir
        )


def responses_to_facts(
    responses: DataFrame,
    geo: DataFrame,
    reports_dir: str,
    store: Store,
    periods: Sequence[str] | None = None,
) -> tuple[SaveResult, LoadResult]:
    """Save the usable responses and rebuild the fact table from them, if there are any."""
    with size_tasks_by_pages(responses):
        outcomes = materialize(get_request_outcomes(responses, periods))
    save_result = _save_outcomes(outcomes, reports_dir)
    # Parse the materialized content to avoid listing and opening many small files.
    return save_result, full_refresh(outcomes.dropna(subset="content"), geo, store)


def load_saved_reports(geo: DataFrame, reports_dir: str, store: Store) -> LoadResult:
    """Rebuild the fact table from previously saved files, without the download log."""
    return full_refresh(scan_report_chunks(store.spark, reports_dir), geo, store)


def _save_outcomes(outcomes: DataFrame, reports_dir: str) -> SaveResult:
    log = Table(outcomes.sparkSession, f"{reports_dir}/_requests")
    requests = log.read_parts(
        log.replace(write_report_files_lazily(outcomes, reports_dir)).added
    )
    failed = requests.filter(F.col("response_id").isNull()).select(
        *REQUEST_KEY, "last_verdict"
    )
    n_failed = failed.count()
    if n_failed:
        logger.warning(
            "%d requests have no usable response; see %s.", n_failed, log.location
        )
    accepted = requests.dropna(subset="response_id").select(
        *REQUEST_KEY, "response_id", "source_file"
    )
    return SaveResult(accepted, failed, n_failed)
