"""Classify the responses in the download log and identify missing reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.file_names import saved_report_path, source_code
from caretally.functions.periods import is_month, period_label
from caretally.operators.filters import list_months_spanned
from caretally.schemas import MEASURES

REQUEST_KEY = ("feed_id", "measure", "period")

OK = "ok"
VERDICTS = (OK, "http_error", "server_error", "too_small", "no_data")

# Response body substrings that indicate a server error, a truncated report, and report data.
SERVER_ERROR_MARKERS = (
    "EConvertError",
    "not a valid integer",
    "Tabela de conversao nao encontrada",
)
TRUNCATION_MARKER = "VEJA A"
DATA_MARKER = "Munic"

# Shorter pages are menus or error pages.
MIN_RESPONSE_CHARS = 5000


def _decode_body(body: Column) -> Column:
    return F.decode(body, "ISO-8859-1")


def _recency_key() -> Column:
    return F.struct("fetched_at", "response_id")


def with_verdicts(
    responses: DataFrame, min_chars: int = MIN_RESPONSE_CHARS
) -> DataFrame:
    """Add ``n_chars``, ``verdict`` and ``maybe_truncated`` to every row of the log.

    The server returns HTTP 200 for many failures, so the body must be checked too. Bodies are
    Latin-1 (one byte per character), so nearly all can be classified without decoding.
    """
    body = F.coalesce("body", F.lit(b""))

    def contains_any(*markers: str) -> Column:
        return reduce(
            or_,
            [F.contains(body, F.lit(marker.encode("latin-1"))) for marker in markers],
        )

    verdict = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(contains_any(*SERVER_ERROR_MARKERS), "server_error")
        .when(F.length(body) < min_chars, "too_small")
        .when(
            contains_any(DATA_MARKER) | _decode_body(body).rlike(f"(?i){DATA_MARKER}"),
            OK,
        )
        .otherwise("no_data")
    )
    return responses.withColumns(
        {
            "n_chars": F.length(body).cast("long"),
            "verdict": verdict,
            "maybe_truncated": contains_any(TRUNCATION_MARKER),
        }
    )


def classify_responses(
    responses: DataFrame, min_chars: int = MIN_RESPONSE_CHARS
) -> DataFrame:
    """Classify and deduplicate the logged responses without shuffling their bodies."""
    columns = ("response_id", *REQUEST_KEY, "n_chars", "verdict", "maybe_truncated")
    return with_verdicts(responses, min_chars).select(*columns).distinct()


def get_request_outcomes(
    responses: DataFrame,
    periods: Sequence[str] | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return one row per attempted request, with its latest usable response if it has one.

    A later failure never replaces a usable response. If there is none, ``response_id`` and
    ``content`` are null, and ``last_verdict`` gives the latest failure reason. All months are
    included by default.
    """
    in_periods = (
        is_month(F.col("period")) if periods is None else F.col("period").isin(*periods)
    )
    in_scope = in_periods & F.col("measure").isin(*measures)
    usable_recency = F.when(F.col("verdict") == OK, _recency_key())
    return (
        with_verdicts(responses.filter(in_scope))
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max(usable_recency)["response_id"].alias("response_id"),
            F.max_by("verdict", _recency_key()).alias("last_verdict"),
            _decode_body(F.max_by("body", usable_recency)).alias("content"),
        )
        .withColumn("source_file", saved_report_path(*map(F.col, REQUEST_KEY)))
    )


def build_report_manifest(
    feeds: DataFrame, periods: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the expected reports: one per distinct ``feed_id``, month and measure."""

    def explode_distinct(values: Sequence[str]) -> Column:
        return F.explode(F.lit(sorted(set(values))).cast("array<string>"))

    return (
        feeds.select("feed_id")
        .distinct()
        .withColumn("measure", explode_distinct(measures))
        .withColumn("period", explode_distinct(periods))
        .withColumns(
            {
                "period_label": period_label(F.col("period")),
                "source_code": source_code(F.col("period")),
                "source_file": saved_report_path(*map(F.col, REQUEST_KEY)),
            }
        )
    )


def compute_report_coverage(
    responses: DataFrame,
    periods: Sequence[str] | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return the status of each expected report: 'ok', 'failed' or 'missing'.

    Reports are expected for the ``periods``, by default from the log's first month to its last.
    """
    periods = list_months_spanned(responses) if periods is None else periods
    attempts = (
        with_verdicts(responses)
        .select(*REQUEST_KEY, "response_id", "fetched_at", "verdict")
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.when(F.bool_or(F.col("verdict") == OK), OK)
            .otherwise("failed")
            .alias("status"),
            F.max_by("verdict", _recency_key()).alias("last_verdict"),
        )
    )
    return (
        build_report_manifest(responses, periods, measures)
        .drop("source_file")
        .join(attempts, list(REQUEST_KEY), "left")
        .fillna({"n_attempts": 0, "status": "missing"})
    )
