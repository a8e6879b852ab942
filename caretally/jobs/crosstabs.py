"""Publish facts as cross-tab report files that ``load`` can re-ingest.

File names are deterministic, so republishing overwrites the previous version. Obsolete files are
truncated, and loads skip empty files. The ``_files`` manifest tracks published files, so other
files in the folder are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.file_names import published_report_name
from caretally.functions.numbers import integer_divide
from caretally.operators.crosstabs import build_crosstab_lines
from caretally.operators.scaling import materialize
from caretally.sources.large_reports import read_lines
from caretally.sources.report_files import list_reports, write_lines, write_report_files
from caretally.sources.table import Table

_REPORT_KEY = ["measure", "period"]


def open_manifest_table(spark: SparkSession, folder: str) -> Table:
    """Open the manifest of current files, with the report line number of each file's second line."""
    schema = "measure string, period string, source_file string, second_line long"
    return Table(spark, f"{folder}/_files", schema)


def publish_crosstabs(
    facts: DataFrame, folder: str, lines_per_file: int | None = None
) -> None:
    """Write one UTF-8 file per period and measure, replacing all previously published files.

    Each file is streamed by a single task and published atomically. Reports longer than
    ``lines_per_file`` are split into multiple files, which repeat the header and are written in
    parallel. Note that ``load`` treats files under 100 characters as failed downloads.
    """
    if lines_per_file is not None and lines_per_file < 1:
        raise ValueError("A file must have room for at least one line.")
    page = (
        integer_divide(F.col("line_no") - 2, lines_per_file) + 1
        if lines_per_file
        else F.lit(1)
    )
    file_name = published_report_name(F.col("measure"), F.col("period"), page)
    lines = materialize(build_crosstab_lines(facts))
    data_lines = lines.filter("line_no > 1").withColumn("source_file", file_name)
    files = data_lines.groupBy(*_REPORT_KEY, "source_file").agg(
        F.min("line_no").alias("second_line")
    )
    files = materialize(files)
    manifest = open_manifest_table(facts.sparkSession, folder)

    # Track files from before they are written until they are truncated, so a crash leaves no orphans.
    if manifest.exists():
        obsolete_files = manifest.read().join(files, "source_file", "anti")
        write_report_files(obsolete_files.withColumn("content", F.lit("")), folder)
    manifest.replace(files)
    headers = files.drop("second_line").join(lines.filter("line_no = 1"), _REPORT_KEY)
    write_lines(data_lines.unionByName(headers), folder)


def read_crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the currently published reports as ``(measure, period, line_no, line)``."""
    files = (
        open_manifest_table(spark, folder)
        .read()
        .join(list_reports(spark, folder), "source_file")
    )
    is_header = F.col("line_no") == 1
    line_no = F.when(is_header, 1).otherwise(
        F.col("second_line") + F.col("line_no") - 2
    )
    lines = read_lines(materialize(files), folder).filter(
        ~is_header | (F.col("second_line") == 2)
    )
    return lines.select(*_REPORT_KEY, line_no.alias("line_no"), "line")
