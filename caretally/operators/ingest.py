"""Parse report files into half rows in a single query plan, with no shuffles or Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions import file_names
from caretally.operators import cells
from caretally.operators.framing import LENIENT, Framing, split_report_rows
from caretally.operators.geography import enrich_geography
from caretally.operators.payloads import extract_payloads
from caretally.schemas import BUSINESS_COLUMNS, UNKNOWN

HALF_ROW_COLUMNS = ("source_file", "line_no", "col_no", "measure", *BUSINESS_COLUMNS)


def tag_measures(reports: DataFrame) -> DataFrame:
    """Add a ``measure`` column parsed from the file name."""
    return reports.withColumn(
        "measure", file_names.measure_in_name(F.col("source_file"))
    )


def tag_periods(reports: DataFrame) -> DataFrame:
    """Add a ``period`` column parsed from the file name."""
    return reports.withColumn("period", file_names.period_in_name(F.col("source_file")))


def tag_report_files(reports: DataFrame) -> DataFrame:
    """Add ``measure`` and ``period``, and flag files with a report extension as ``loadable``."""
    is_loadable = file_names.has_extension(F.col("source_file"))
    return (
        reports.withColumn("loadable", is_loadable)
        .transform(tag_measures)
        .transform(tag_periods)
    )


def filter_loadable_reports(reports: DataFrame) -> DataFrame:
    """Tag reports and keep the loadable ones with a known measure. Unknown periods are allowed."""
    return tag_report_files(reports).filter(
        F.col("loadable") & (F.col("measure") != UNKNOWN)
    )


def parse_labelled_lines(reports: DataFrame, framing: Framing = LENIENT) -> DataFrame:
    """Return every data line of the reports, with its label parsed."""
    return (
        reports.transform(extract_payloads)
        .transform(split_report_rows, framing)
        .transform(cells.parse_row_labels)
    )


def extract_leaf_cells(reports: DataFrame, framing: Framing = LENIENT) -> DataFrame:
    """Return the raw text of every value cell in the reports' leaf (single-location) rows."""
    return cells.unpivot_cells(
        cells.keep_leaf_rows(parse_labelled_lines(reports, framing))
    )


def parse_tagged_reports(
    tagged_reports: DataFrame, geo: DataFrame, framing: Framing = LENIENT
) -> DataFrame:
    """Parse reports already tagged with ``measure`` and ``period`` into one half row per cell."""
    return (
        parse_labelled_lines(tagged_reports, framing)
        .transform(cells.keep_leaf_rows)
        .transform(enrich_geography, geo)
        .transform(cells.unpivot_cells)
        .transform(cells.parse_locale_numbers)
        .transform(cells.route_measures)
        .select(*HALF_ROW_COLUMNS)
    )


def ingest_reports(
    reports: DataFrame, geo: DataFrame, framing: Framing = LENIENT
) -> DataFrame:
    """Parse ``(source_file, content)`` rows into half rows, keeping zeros and duplicates.

    No step raises on malformed content, so a bad file yields no rows and does not fail the job.
    """
    return parse_tagged_reports(filter_loadable_reports(reports), geo, framing)
