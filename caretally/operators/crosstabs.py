"""Render facts in the source reports' layout: municipality rows, subgroup columns, and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.numbers import format_locale_number
from caretally.operators.dealing import repartition_by_month, estimate_slices_by_rows
from caretally.operators.framing import SEPARATOR
from caretally.operators.scaling import (
    broadcast_if_small,
    materialize,
    numbered,
    route_hot_keys,
)
from caretally.schemas import AMOUNT, MEASURES, QUANTITY
from caretally.session import small_tasks

# The header of the first column, and the label of the totals column and row.
PLACE_HEADING = "Município"
TOTAL_HEADING = "Total"

_DECIMALS = {QUANTITY: 0, AMOUNT: 2}


def build_crosstab_lines(facts: DataFrame) -> DataFrame:
    """Build one crosstab report per period and measure, as ``(measure, period, line_no, line)``.

    A report has a header, one line per municipality sorted by code and name, and a totals line.
    Cells sum their facts, including duplicates. Tasks hold individual lines, never a whole report.

    The facts are shuffled once, by month and municipality, after pre-aggregating hot keys.
    Only the formatted lines, which are far smaller than their cells, are then sorted.
    """
    municipality_cols = ["municipality_code", "municipality"]
    period_totals = broadcast_if_small(
        _aggregate_cells(facts, ["period"]).withColumn(
            "subgroups", F.sort_array(F.map_keys("cells"))
        )
    )
    keys = ["period", *municipality_cols]
    values = facts.fillna("", "municipality_code").select(*keys, "subgroup", *MEASURES)
    preaggregated = route_hot_keys(
        values, keys, lambda df: df, lambda df: _sum_by_subgroup(df, keys)
    )
    aggregated = _aggregate_cells(
        repartition_by_month(
            preaggregated, estimate_slices_by_rows(facts), *municipality_cols
        ),
        ["slice", *keys],
    )

    label = F.concat_ws(" ", F.nullif("municipality_code", F.lit("")), "municipality")
    body = aggregated.join(
        period_totals.select("period", "subgroups"), "period"
    ).select(*keys, *_format_lines(label))
    with small_tasks(facts.sparkSession):
        body = numbered(
            materialize(body.toDF(*keys, *MEASURES)), municipality_cols, within="period"
        )
    line_counts = body.groupBy("period").agg(F.count("*").alias("n_places"))

    headings = F.concat(F.lit([PLACE_HEADING]), "subgroups", F.lit([TOTAL_HEADING]))
    header = F.array_join(F.transform(headings, _sanitize_and_quote), SEPARATOR)
    sections = (
        (period_totals, F.lit(1), [header] * len(MEASURES)),
        (body, F.col("position") + 1, MEASURES),
        (
            period_totals.join(line_counts, "period"),
            F.col("n_places") + 2,
            _format_lines(F.lit(TOTAL_HEADING)),
        ),
    )
    header_rows, body_rows, footer_rows = (
        df.select("period", line_no, *lines) for df, line_no, lines in sections
    )
    wide = (
        header_rows.union(body_rows)
        .union(footer_rows)
        .toDF("period", "line_no", *MEASURES)
    )
    lines = wide.unpivot(["period", "line_no"], list(MEASURES), "measure", "line")
    return lines.select("measure", "period", "line_no", "line")


def _sum_by_subgroup(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys, "subgroup").agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )


def _aggregate_cells(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum both measures per key, with a per-subgroup breakdown in the ``cells`` map."""
    sums = [F.sum(measure).alias(measure) for measure in MEASURES]
    cells = F.map_from_entries(
        F.collect_list(F.struct("subgroup", F.struct(*MEASURES)))
    )
    return _sum_by_subgroup(facts, keys).groupBy(*keys).agg(cells.alias("cells"), *sums)


def _format_lines(label: Column) -> list[Column]:
    def format_line(measure: str) -> Column:
        def format_cell(subgroup: Column) -> Column:
            return format_locale_number(
                F.try_element_at("cells", subgroup)[measure], _DECIMALS[measure]
            )

        total = format_locale_number(F.col(measure), _DECIMALS[measure])
        return F.concat_ws(
            SEPARATOR,
            _sanitize_and_quote(label),
            F.transform("subgroups", format_cell),
            total,
        )

    return [format_line(measure) for measure in MEASURES]


def _sanitize_and_quote(text: Column) -> Column:
    """Quote text, replacing separators and line breaks since the report format has no escaping."""
    return F.concat(
        F.lit('"'), F.translate(text, f"{SEPARATOR}\r\n", ",  "), F.lit('"')
    )
