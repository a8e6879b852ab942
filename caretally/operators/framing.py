"""The second step of parsing: find the header and the data lines in a report's text.

Every report has its own columns, so the header is extracted while the report is still a single row
and then copied to each exploded line. This avoids a shuffle and a per-file window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.text import unquote
from caretally.operators.payloads import LINE_SHIFT

SEPARATOR = ";"

# Line prefixes that identify a footer, a quoted note and the quoted total line.
FOOTER_PATTERN = "(?i:fonte|nota|obs|sele)"
QUOTED_NOTE_PATTERN = '"(?:Fonte|Nota)'
QUOTED_TOTAL_PATTERN = '"Total'


@dataclass(frozen=True)
class Framing:
    """Rules for detecting where a report's table begins and ends.

    The header is the first line matching ``is_header``, and the data stops before the first line
    matching ``is_end``. If ``may_end_early`` is set, ``is_end`` also applies at or above the header.
    """

    is_header: Callable[[Column], Column]
    is_end: Callable[[Column], Column]
    may_end_early: bool


def _starts_with(line: Column, pattern: str) -> Column:
    return line.rlike(rf"\A\p{{IsWhite_Space}}*+(?:{pattern})")


# Reads past blank lines and totals, and stops only at a footer.
LENIENT = Framing(
    is_header=lambda line: line.contains(SEPARATOR),
    is_end=lambda line: _starts_with(line, FOOTER_PATTERN),
    may_end_early=True,
)

# Reads only the contiguous block of lines after the header, up to the total line.
STRICT = Framing(
    is_header=lambda line: line.contains(SEPARATOR)
    & ~_starts_with(line, QUOTED_NOTE_PATTERN),
    is_end=lambda line: (
        ~line.contains(SEPARATOR)
        | _starts_with(line, f"{QUOTED_NOTE_PATTERN}|{QUOTED_TOTAL_PATTERN}")
    ),
    may_end_early=False,
)


def split_fields(line: Column) -> Column:
    """Split a line at every separator, even inside quotes, and unquote each field."""
    return F.transform(F.split(line, SEPARATOR), unquote)


def is_data_line(line: Column) -> Column:
    """Check whether a table line contains a separator and has a non-empty first field."""
    return line.contains(SEPARATOR) & (
        unquote(F.substring_index(line, SEPARATOR, 1)) != ""
    )


def locate_tables(payloads: DataFrame, framing: Framing = LENIENT) -> DataFrame:
    """Replace each ``payload`` with ``header_no``, ``header`` and the table's ``lines``."""
    lines = F.col("lines")
    header_no = F.col("header_no")

    def find_first_line_no(predicate: Callable[..., Column]) -> Column:
        return F.array_position(
            F.array_append(F.transform(lines, predicate), True), True
        ).cast("int")

    def is_table_end(line: Column, offset: Column) -> Column:
        return (F.lit(framing.may_end_early) | (offset >= header_no)) & framing.is_end(
            line
        )

    n_lines = F.greatest(find_first_line_no(is_table_end) - header_no - 1, F.lit(0))
    return (
        payloads.withColumn("lines", F.split("payload", "\n"))
        .drop("payload")
        .withColumn("header_no", find_first_line_no(framing.is_header))
        .withColumns(
            {
                "header": split_fields(F.get(lines, header_no - 1)),
                "lines": F.slice(lines, header_no + 1, n_lines),
            }
        )
    )


def split_report_rows(payloads: DataFrame, framing: Framing = LENIENT) -> DataFrame:
    """Return a row of ``(line_no, header, cells)`` for each data line, totals included."""
    lines = locate_tables(payloads, framing).select(
        "*", F.posexplode_outer("lines").alias("offset", "line")
    )
    shift = F.zeroifnull(LINE_SHIFT) if LINE_SHIFT in payloads.columns else 0
    return (
        lines.filter(is_data_line(F.col("line")))
        .withColumns(
            {
                "line_no": F.col("header_no") + F.col("offset") + 1 + shift,
                "cells": split_fields(F.col("line")),
            }
        )
        .drop("lines", "header_no", "offset", "line", LINE_SHIFT)
    )


def split_report_block(payloads: DataFrame) -> DataFrame:
    """Apply ``split_report_rows`` with strict framing."""
    return split_report_rows(payloads, STRICT)
