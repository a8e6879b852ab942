"""CSV export for spreadsheets, in the reports' locale: UTF-8, semicolons and decimal commas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.operators.browsing import (
    BROWSE_ORDER,
    NO_FILTER,
    PageFilter,
    select_display_columns,
)
from caretally.operators.scaling import (
    broadcast_if_small,
    join_null_safe,
    materialize,
    sum_before,
)
from caretally.schemas import AMOUNT, FACTS_SCHEMA
from caretally.session import small_tasks
from caretally.sources.large_reports import split_into_byte_ranges, with_range_texts
from caretally.sources.report_files import list_files

# Roughly the row limit of a spreadsheet.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_BLOCK_KEY = ("file", "start")


def export_csv(
    facts: DataFrame,
    folder: str,
    page_filter: PageFilter = NO_FILTER,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write all matching facts to a new folder as CSV, in the data page's sort order.

    Every file has a header, and files are numbered in sort order. The sort key ends in
    ``fact_id``, so even a single very large municipality is spread across many tasks.
    """
    sorted_facts = (
        page_filter.apply(facts).select(FACTS_SCHEMA.names).orderBy(*BROWSE_ORDER)
    )
    writer = _with_decimal_comma(sorted_facts).write.option(
        "maxRecordsPerFile", records_per_file
    )
    with small_tasks(facts.sparkSession):
        writer.options(**_CSV_OPTIONS).csv(folder)


def export_page(page: DataFrame, folder: str) -> None:
    """Write a page from ``get_page`` to a new folder as one CSV file with display column names."""
    sorted_page = page.repartition(1).sortWithinPartitions("position")
    select_display_columns(_with_decimal_comma(sorted_page)).write.options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``(record_no, record)``, with the header at 0 and data starting at 1.

    A record's number is its position within the file block a task reads, plus the record counts of
    all preceding blocks. Only those counts are sorted, which avoids shuffling the records.
    """
    records = _read_lines(spark, folder)
    if not records.filter(_has_open_quote()).isEmpty():
        records = materialize(_merge_multiline_records(records))

    is_file_start = F.col("start") == 0
    block_window = Window.orderBy(
        _extract_file_number("^part-"), _extract_file_number(".*-c"), "start"
    )
    blocks = (
        records.groupBy(*_BLOCK_KEY)
        .agg(
            (F.min("id") + is_file_start.cast("int")).alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .withColumns(
            {
                "earlier": sum_before(
                    F.col("last_id") - F.col("first_id") + 1, block_window
                ),
                "keeps_header": F.row_number().over(block_window) == 1,
            }
        )
    )
    position = F.col("id") - F.col("first_id") + 1
    return (
        join_null_safe(records, broadcast_if_small(blocks), _BLOCK_KEY)
        .filter(F.col("keeps_header") | (position > 0))
        .select(
            (F.col("earlier") + position).alias("record_no"),
            F.col("text").alias("record"),
        )
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with their positions in fixed-size blocks, whose boundaries are deterministic."""
    files = list_files(spark, folder).filter(F.col("source_file").startswith("part-"))
    blocks = with_range_texts(split_into_byte_ranges(files), folder)
    blocks = blocks.withColumn("lines", F.split("text", "\n"))
    complete_lines = F.posexplode_outer(F.slice("lines", 1, F.size("lines") - 1)).alias(
        "id", "text"
    )
    return blocks.select(
        F.col("source_file").alias("file"), "start", complete_lines
    ).dropna(subset="id")


def _extract_file_number(prefix: str) -> Column:
    return F.regexp_extract("file", f"{prefix}([0-9]+)", 1).cast("int")


def _has_open_quote() -> Column:
    return F.col("text").contains('"') & (F.regexp_count("text", F.lit('"')) % 2 == 1)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines because a quoted field contains a newline."""
    file_window = Window.partitionBy("file").orderBy("start", "id")
    is_record_start = sum_before(_has_open_quote().cast("int"), file_window) % 2 == 0
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "id", "text")))["text"]
    return (
        lines.withColumn("opens_record", is_record_start)
        .withColumn("record", F.count_if("opens_record").over(file_window))
        .groupBy("file", "record")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .select("file", F.lit(0).alias("start"), F.col("record").alias("id"), "text")
    )


def _with_decimal_comma(df: DataFrame) -> DataFrame:
    return df.withColumn(
        AMOUNT, F.replace(F.col(AMOUNT).cast("string"), F.lit("."), F.lit(","))
    )
