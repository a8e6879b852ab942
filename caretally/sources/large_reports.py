"""Read reports that are too large for a single task by splitting them into byte ranges.

Only one range contains a report's header, and the table may end in any range. A first pass
therefore collects one small metadata row per range, and a window over those rows resolves the
header, the table end and the line numbers. Each range then becomes a *chunk*: a small report with
the same header, parsed like any other. The chunks yield exactly the same rows as the whole file.

Ranges are split on line boundaries, or on row boundaries for HTML tables, whose rows may all be on
one line.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.functions import markup
from caretally.operators.framing import LENIENT, SEPARATOR, Framing
from caretally.operators.payloads import LABEL_HEADING, LINE_SHIFT, MIN_PAYLOAD_CHARS
from caretally.operators.scaling import materialize, sum_before
from caretally.sources import paths
from caretally.sources.report_files import (
    repartition_files_by_size,
    list_reports,
    with_contents,
)

RANGE_BYTES = 4 * 1024 * 1024

_RANGE_COLUMNS = ("source_file", "start", "n_bytes")
_BLOCK_TAGS = ("pre", "table")

# Record delimiters. Until a file's format is known, ranges can split after any line or tag.
_LINE_END = r"\n"
_ROW_END = "(?i)</tr>"
_LINE_OR_TAG_END = r"[\n>]"
_MAX_DELIMITER_LENGTH = len("</tr>")
_SEARCH_BYTES = 64 * 1024


def scan_report_chunks(
    spark: SparkSession,
    folder: str,
    encoding: str = "utf-8",
    skip: DataFrame | None = None,
    framing: Framing = LENIENT,
) -> DataFrame:
    """Read a folder like ``scan_reports``, for loading with the given ``framing``.

    Reports larger than ``RANGE_BYTES`` are split into chunks, each with a ``line_shift``. An HTML
    page is still read unsplit if a tag spans two ranges, if a block's closing tag has no opening
    tag, or if no report is detected in it.
    """
    files = list_reports(spark, folder, skip)
    is_large = F.col("n_bytes") > RANGE_BYTES

    def read_whole_files(selected_files: DataFrame) -> DataFrame:
        return with_contents(
            repartition_files_by_size(selected_files), folder, encoding
        )

    def read_texts(ranges: DataFrame) -> DataFrame:
        delimiter = F.when(F.col("form") == "table", _ROW_END).otherwise(_LINE_END)
        return with_range_texts(ranges, folder, encoding, delimiter)

    def read_payloads(ranges: DataFrame) -> DataFrame:
        return _with_payloads(read_texts(ranges))

    if files.filter(is_large).isEmpty():
        return read_whole_files(files)
    ranges = split_into_byte_ranges(files.filter(is_large))
    is_plain = F.col("form") == "plain"
    classified = _detect_formats(
        with_range_texts(ranges, folder, encoding, _LINE_OR_TAG_END)
    )
    html_ranges = _filter_splittable_ranges(read_texts(classified.filter(~is_plain)))
    splittable = html_ranges.unionByName(
        classified.filter(is_plain), allowMissingColumns=True
    )
    framed = _locate_table_ranges(read_payloads(splittable), framing)
    content = F.when(
        F.col("is_in_table"), F.concat_ws("\n", "header", "payload")
    ).otherwise("")
    chunks = read_payloads(framed).select(
        "source_file", content.alias("content"), "n_bytes", LINE_SHIFT
    )
    unsplit_reports = read_whole_files(files.join(splittable, "source_file", "anti"))
    return chunks.unionByName(unsplit_reports, allowMissingColumns=True)


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Return one row per newline-terminated line, adding ``line_no`` and ``line``.

    ``files`` must have the columns ``source_file`` and ``n_bytes``.
    """
    ranges = with_range_texts(split_into_byte_ranges(files), folder).withColumn(
        "n_lines", _count_newlines("text")
    )
    ranges = materialize(
        ranges.drop("text").withColumn("before", _count_preceding_lines())
    )
    lines = F.posexplode(F.slice(F.split("text", "\n"), 1, F.col("n_lines")))
    exploded = with_range_texts(ranges, folder).select(
        "*", lines.alias("offset", "line")
    )
    return exploded.select(
        *files.columns, F.expr("before + offset + 1 AS line_no"), "line"
    )


def split_into_byte_ranges(files: DataFrame) -> DataFrame:
    """Split each file into byte ranges with offset ``start`` and length ``n_bytes``."""
    step = F.lit(RANGE_BYTES).cast("long")
    start_offsets = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, step))
    ranges = files.filter("n_bytes > 0").withColumn("start", start_offsets)
    return ranges.withColumn(
        "n_bytes", F.least(F.col("n_bytes") - F.col("start"), step)
    )


def with_range_texts(
    ranges: DataFrame,
    folder: str,
    encoding: str = "utf-8",
    delimiter: Column | str = _LINE_END,
) -> DataFrame:
    """Repartition ranges and add a ``text`` column with the complete records that start in each.

    Records end with a match of the ``delimiter`` regex. If no record starts in a range, its text
    is empty.
    """
    root_uri = paths.to_arrow_uri(ranges.sparkSession, folder)

    def find_record_start(
        file: pa.NativeFile, pattern: bytes, offset: int, limit: int
    ) -> int:
        while 0 < offset < limit:
            buffer_start = max(offset - _MAX_DELIMITER_LENGTH, 0)
            data = file.read_at(min(_SEARCH_BYTES, limit - buffer_start), buffer_start)
            for match in re.finditer(pattern, data):
                if buffer_start + match.end() >= offset:
                    return buffer_start + match.end()
            offset = buffer_start + _SEARCH_BYTES
        return min(offset, limit)

    @F.arrow_udf("string")
    def read_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            end = row["start"] + row["n_bytes"]
            pattern = row["ending"].encode()
            data = b""
            with file_system.open_input_file(
                f"{base_path}/{row['source_file']}"
            ) as file:
                if (start := find_record_start(file, pattern, row["start"], end)) < end:
                    data = file.read_at(
                        find_record_start(file, pattern, end, file.size()) - start,
                        start,
                    )
            yield pa.array([data.decode(encoding, errors="replace")])

    range_spec = F.struct(*_RANGE_COLUMNS, F.lit(delimiter).alias("ending"))
    return repartition_files_by_size(ranges, _RANGE_COLUMNS[:2]).withColumn(
        "text", read_ranges(range_spec)
    )


def _detect_formats(ranges: DataFrame) -> DataFrame:
    """Label each range with its file's format (``form``), dropping unrecognized files."""
    text = F.col("text")
    range_flags = {
        "is_html": markup.is_html(text),
        "has_fields": text.contains(SEPARATOR),
        "has_heading": text.rlike(LABEL_HEADING),
    } | {tag: markup.has_closing(text, tag) for tag in _BLOCK_TAGS}
    file_flags = {
        name: _first_range_start(F.col(name)).isNotNull() for name in range_flags
    }
    file_format = (
        F.when(~file_flags["is_html"], "plain")
        .when(file_flags["pre"], "pre")
        .when(file_flags["table"], "table")
        .when(file_flags["has_fields"] & file_flags["has_heading"], "page")
    )
    return materialize(
        ranges.withColumns(range_flags)
        .select(*_RANGE_COLUMNS, file_format.alias("form"))
        .dropna()
    )


def _filter_splittable_ranges(ranges: DataFrame) -> DataFrame:
    """Keep ranges with report text, from HTML pages whose ranges can be parsed independently."""
    text = F.col("text")
    start = F.col("start")
    inner_html = F.col("inside")
    trailing_text = F.substring_index(
        F.regexp_replace(text, rf"{_ROW_END}\z", ""), ">", -1
    )
    metadata = ranges.withColumn(
        "inside", _search_block_tag(markup.after_opening, text)
    ).select(
        *_RANGE_COLUMNS,
        "form",
        inner_html.isNotNull().alias("opens"),
        _search_block_tag(markup.has_closing, inner_html).alias("closes_own"),
        _search_block_tag(markup.has_closing, text).alias("closes"),
        trailing_text.contains("<").alias("ends_in_tag"),
    )
    opening_start = F.col("opening")
    closing_start = F.col("closing")
    is_page = F.col("form") == "page"
    closes_block = F.when(start == opening_start, F.col("closes_own")).when(
        start > opening_start, F.col("closes")
    )
    last_start = F.max(start).over(Window.partitionBy("source_file"))
    return materialize(
        metadata.withColumn("opening", _first_range_start(is_page | F.col("opens")))
        .withColumn(
            "closing",
            F.when(is_page, last_start).otherwise(_first_range_start(closes_block)),
        )
        .withColumn(
            "is_torn",
            _first_range_start(
                F.col("ends_in_tag") & (start < closing_start)
            ).isNotNull(),
        )
        .filter(start.between(opening_start, closing_start) & ~F.col("is_torn"))
        .select(*_RANGE_COLUMNS, "form", (start == opening_start).alias("opens"))
    )


def _with_payloads(ranges: DataFrame) -> DataFrame:
    """Extract each range's ``payload``. All HTML table rows, even the last, end with a newline."""
    text, file_format = F.col("text"), F.col("form")
    inner_html = F.when(
        F.col("opens"), _search_block_tag(markup.after_opening, text)
    ).otherwise(text)
    csv_lines = markup.rows_to_csv_lines(
        markup.extract_before_closing_tag(inner_html, "table")
    )
    payload = (
        F.when(
            file_format == "pre",
            markup.plain_text(markup.extract_before_closing_tag(inner_html, "pre")),
        )
        .when(file_format == "table", F.array_join(F.array_append(csv_lines, ""), "\n"))
        .when(file_format == "page", markup.plain_text(text))
        .otherwise(text)
    )
    return ranges.withColumn("payload", payload)


def _search_block_tag(
    search_fn: Callable[[Column, str], Column], html: Column
) -> Column:
    """Apply ``search_fn`` for the block tag named by ``form``. Return null for other formats."""
    return F.coalesce(
        *(F.when(F.col("form") == tag, search_fn(html, tag)) for tag in _BLOCK_TAGS)
    )


def _locate_table_ranges(ranges: DataFrame, framing: Framing) -> DataFrame:
    """Flag the ranges within each report's table and forward-fill ``header`` to later ranges."""
    lines = F.col("lines")
    start = F.col("start")
    header_start = F.col("header_start")
    header_no = F.array_position(F.transform(lines, framing.is_header), True).cast(
        "int"
    )
    # Treat an empty range as zero lines, since a blank line could terminate the table.
    split_lines = F.split(F.regexp_replace("payload", r"\n\z", ""), "\n")
    metadata = ranges.withColumn(
        "lines", F.when(F.col("payload") != "", split_lines).otherwise(F.array())
    )
    metadata = metadata.withColumn("header_no", header_no).select(
        *_RANGE_COLUMNS,
        "form",
        "opens",
        F.length("payload").alias("n_chars"),
        _count_newlines("payload").alias("n_lines"),
        F.get(lines, F.col("header_no") - 1).alias("header"),
        F.exists(lines, framing.is_end).alias("ends"),
        F.exists(
            F.expr("slice(lines, header_no + 1, size(lines))"), framing.is_end
        ).alias("below"),
    )
    may_end = F.lit(framing.may_end_early) | (start > header_start)
    ends_table = F.when(may_end, F.col("ends")).when(
        start == header_start, F.col("below")
    )
    total_chars = F.sum("n_chars").over(Window.partitionBy("source_file"))
    # An HTML table's trailing newline does not count toward the payload length.
    meets_min_length = (
        total_chars - (F.col("form") == "table").cast("int") >= MIN_PAYLOAD_CHARS
    )
    last_start = F.coalesce(_first_range_start(ends_table), start)
    is_after_header = start > header_start
    header = F.first("header", True).over(
        Window.partitionBy("source_file").orderBy("start")
    )
    chunk_columns = {
        "is_in_table": meets_min_length & start.between(header_start, last_start),
        "header": F.when(is_after_header, header),
        LINE_SHIFT: (_count_preceding_lines() - is_after_header.cast("int")).cast(
            "int"
        ),
    }
    metadata = metadata.withColumn(
        "header_start", _first_range_start(F.col("header").isNotNull())
    )
    return materialize(metadata.withColumns(chunk_columns))


def _first_range_start(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("start"))).over(
        Window.partitionBy("source_file")
    )


def _count_preceding_lines() -> Column:
    return sum_before("n_lines", Window.partitionBy("source_file").orderBy("start"))


def _count_newlines(text: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
