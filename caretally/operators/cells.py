"""Parsing step 3: convert report rows to one typed value per location and subgroup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import is_unparsable, locale_number
from caretally.functions.text import strip
from caretally.schemas import AMOUNT, MONEY, QUANTITY

_LEADING_CODE = r"\A[0-9]{1,7}(?=\p{IsWhite_Space})"


def parse_row_labels(rows: DataFrame) -> DataFrame:
    """Parse each row label into ``municipality_code``, ``municipality`` and a hierarchy level.

    Reports mix detail rows with their rollups, and only the code length distinguishes them.
    ``level`` is 'total', 'region', 'state', 'subtotal', 'municipality' or 'uncoded'. ``is_leaf``
    flags the rows that can be summed without double counting.
    """
    label = F.ltrim(F.get("cells", 0), F.lit("."))
    label_parts = F.struct(
        label.alias("label"), F.regexp_extract(label, _LEADING_CODE, 0).alias("code")
    )
    label = F.col("label")
    code = F.col("code")
    code_length = F.length("code")
    level = (
        F.when(code_length >= 6, "municipality")
        .when(code_length >= 3, "subtotal")
        .when(code_length == 2, "state")
        .when(code_length == 1, "region")
        .when(label.rlike(r"(?i)\Atotal"), "total")
        .otherwise("uncoded")
    )
    name = strip(F.substr(label, code_length + 1))
    is_leaf = (level == "municipality") | ((level == "uncoded") & ~name.isin("", "-"))
    return (
        # Use a generator instead of a projection so pushed-down filters do not re-parse the label.
        rows.select("*", F.inline(F.array(label_parts)))
        .withColumns(
            {
                "level": level,
                "municipality_code": code,
                "municipality": name,
                "is_leaf": is_leaf,
            }
        )
        .drop("label", "code")
    )


def keep_leaf_rows(labelled: DataFrame) -> DataFrame:
    """Drop total, subtotal and placeholder rows."""
    return labelled.filter("is_leaf")


def pair_with_headings(rows: DataFrame) -> DataFrame:
    """Explode each input row into one ``(col_no, subgroup, cell)`` row per field.

    ``is_figure`` is false for the label, the total column, and fields without a header.
    Rows without cells are preserved with nulls.
    """
    subgroup = F.coalesce(F.get("header", F.col("offset")), F.lit(""))
    is_total = (F.octet_length(subgroup) == len("total")) & subgroup.rlike("(?i)total")
    return (
        rows.select("*", F.posexplode_outer("cells").alias("offset", "cell"))
        .withColumns(
            {
                "col_no": F.col("offset") + 1,
                "subgroup": subgroup,
                "is_figure": (F.col("offset") > 0) & (subgroup != "") & ~is_total,
            }
        )
        .drop("offset")
    )


def unpivot_cells(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per data cell, with its ``label``, ``subgroup`` and ``cell`` text.

    Cells are matched to headers by position, because the columns vary between files. Short rows
    yield only the cells present, and extra cells are ignored.
    """
    fields = pair_with_headings(rows.withColumn("label", F.get("cells", 0)))
    return fields.filter("is_figure").drop("header", "cells", "is_figure")


def parse_locale_numbers(cells: DataFrame) -> DataFrame:
    """Parse each cell into ``value``. Invalid cells default to 0 and are flagged ``unparsable``."""
    cell = F.col("cell")
    return cells.withColumns(
        {"value": locale_number(cell), "unparsable": is_unparsable(cell)}
    )


def route_measures(values: DataFrame) -> DataFrame:
    """Assign each value to the column for its file's ``measure``, and set the other measure to 0.

    Quantities are truncated to integers, and amounts are rounded to cents.
    """
    measure, value = F.col("measure"), F.col("value")
    return values.withColumns(
        {
            QUANTITY: F.when(measure == QUANTITY, value.cast("long")).otherwise(0),
            AMOUNT: F.when(measure == AMOUNT, value.cast(MONEY)).otherwise(0),
        }
    )
