"""Queries over the download log, ``responses``."""

from pyspark.sql import DataFrame, SparkSession

from caretally.jobs import downloads
from caretally.operators import responses
from caretally.operators.kpis import summarize_load_by_period
from caretally.plans.parsing import HALF_ROWS_SQL
from caretally.plans.sql_parts import MONTHS, TOTALS
from caretally.plans.window import REPORTING_WINDOW
from caretally.session import new_scratch_dir
from caretally.sources.inputs import read_table
from caretally.sources.report_files import with_contents
from caretally.sources.store import Store


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as valid reports, HTTP errors, server errors or pages without data."""
    return responses.classify_responses(read_table(spark, data_dir, "responses"))


CLASSIFIED_RESPONSES_SQL = """
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN text LIKE '%EConvertError%' OR text LIKE '%not a valid integer%'
              OR text LIKE '%Tabela de conversao nao encontrada%' THEN 'server_error'
            WHEN length(text) < 5000 THEN 'too_small'
            WHEN text NOT ILIKE '%munic%' THEN 'no_data' ELSE 'ok' END AS verdict
FROM (SELECT * EXCLUDE (body),
             coalesce(array_to_string(
                 [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(body), '..')],
                 ''), '') AS text
      FROM (SELECT DISTINCT * FROM responses))
"""

VERDICTS_SQL = f"""
SELECT response_id, feed_id, measure, period, length(text) AS n_chars, verdict,
       text LIKE '%VEJA A%' AS maybe_truncated
FROM ({CLASSIFIED_RESPONSES_SQL})
"""


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected reports for each feed in the log, with source and output file names."""
    return responses.build_report_manifest(
        read_table(spark, data_dir, "responses"), REPORTING_WINDOW
    )


MANIFEST_SQL = f"""
SELECT feed_id, measure, period,
       split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month(month)]
           || strftime(month, '/%Y') AS period_label,
       strftime(month, 'qabr%y%m.dbf') AS source_code,
       printf('feed_%d/rel_%s_%s.html', feed_id,
              CASE measure WHEN 'amount' THEN 'valor_aprovado' ELSE 'quantidade_aprovada' END,
              replace(period_label, '/', '_')) AS source_file
FROM (SELECT *, unnest((SELECT list(calendar) FROM {MONTHS} AS calendar), recursive := true)
      FROM (SELECT DISTINCT feed_id, unnest(['quantity', 'amount']) AS measure FROM responses))
"""


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download status of each expected report: ok, failed or missing."""
    return responses.compute_report_coverage(
        read_table(spark, data_dir, "responses"), REPORTING_WINDOW
    )


COVERAGE_SQL = f"""
SELECT feed_id, measure, period, period_label, source_code, count(response_id) AS n_attempts,
       CASE WHEN bool_or(verdict = 'ok') THEN 'ok'
            WHEN count(response_id) > 0 THEN 'failed' ELSE 'missing' END AS status,
       last(verdict ORDER BY fetched_at, response_id) AS last_verdict
FROM ({MANIFEST_SQL}) LEFT JOIN ({CLASSIFIED_RESPONSES_SQL}) USING (feed_id, measure, period)
GROUP BY ALL
"""


def save_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one validated UTF-8 report per feed, measure and month, and read the files back."""
    download_log = read_table(spark, data_dir, "responses")
    reports_dir = new_scratch_dir(spark, "reports")
    save_result = downloads.save_accepted_responses(
        download_log, reports_dir, REPORTING_WINDOW
    )
    return with_contents(save_result.accepted, reports_dir)


ACCEPTED_REPORTS_SQL = f"""
SELECT feed_id, measure, period, response_id, source_file, text AS content
FROM ({MANIFEST_SQL}) JOIN ({CLASSIFIED_RESPONSES_SQL}) USING (feed_id, measure, period)
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def responses_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and save downloads, rebuild the fact table from them, and summarize it by month."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    reports_dir = new_scratch_dir(spark, "reports")
    download_log = read_table(spark, data_dir, "responses")
    geo = read_table(spark, data_dir, "geo")
    downloads.responses_to_facts(
        download_log, geo, reports_dir, store, REPORTING_WINDOW
    )
    return summarize_load_by_period(store.facts.read())


DOWNLOADED_FACTS_SUMMARY_SQL = f"""
WITH reports AS MATERIALIZED ({ACCEPTED_REPORTS_SQL})
SELECT coalesce(period, 'all') AS period, count(DISTINCT source_file) AS n_files,
       count(*) AS n_rows, count(DISTINCT municipality) AS n_municipalities,
       count(DISTINCT state) AS n_states, count(DISTINCT half_rows.period) AS n_periods, {TOTALS}
FROM ({HALF_ROWS_SQL}) AS half_rows GROUP BY ROLLUP (half_rows.period)
"""
