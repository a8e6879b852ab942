"""Data quality checks for report files: load failures and inconsistencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import or_zero
from caretally.functions.numbers import is_unparsable
from caretally.operators import cells, framing, ingest
from caretally.operators.dealing import repartition_by_file
from caretally.operators.payloads import extract_payloads, extract_payload
from caretally.operators.scaling import materialize
from caretally.schemas import UNKNOWN

LOADED = "loaded"

_CHECKED_LEVELS = ("total", "region", "state")
_CHECKED_SUM_TYPE = "decimal(34,6)"


def file_name_error() -> Column:
    """Return the reason a tagged file's name prevents it from loading, or null if it is valid."""
    return F.when(~F.col("loadable"), "wrong_extension").when(
        F.col("measure") == UNKNOWN, "unknown_measure"
    )


def compute_report_outcomes(reports: DataFrame) -> DataFrame:
    """Return each file's load outcome and its counts of malformed lines and cells.

    This mirrors the load steps in a single pass, but keeps a row for files that they would drop.
    """
    content = F.when(file_name_error().isNull(), F.col("content"))
    line = F.col("line")
    fields = (
        ingest.tag_report_files(reports)
        .withColumns({"problem": file_name_error(), "content": content})
        .select(
            "source_file",
            "problem",
            "period",
            F.inline_outer(extract_payload(F.col("content"))),
        )
        .transform(framing.locate_tables)
        .withColumn("line", F.explode_outer("lines"))
        .withColumn(
            "cells", F.when(framing.is_data_line(line), framing.split_fields(line))
        )
        .transform(cells.parse_row_labels)
        .withColumn("is_ragged", F.array_size("cells") != F.array_size("header"))
        .transform(cells.pair_with_headings)
    )
    is_data_cell = F.col("is_leaf") & F.col("is_figure")
    file_stats = fields.groupBy("source_file", "problem", "period", "form").agg(
        F.count("cell").alias("n_fields"),
        F.count_if(is_data_cell).alias("n_cells"),
        F.count_if(is_data_cell & is_unparsable(F.col("cell"))).alias("n_unparsable"),
        F.count_if(F.col("is_ragged") & (F.col("col_no") == 1)).alias("n_ragged"),
    )
    outcome = (
        F.when(F.col("form").isNull(), "no_payload")
        .when(F.col("n_fields") == 0, "no_rows")
        .when(F.col("n_cells") == 0, "no_cells")
        .otherwise(LOADED)
    )
    return file_stats.select(
        "source_file",
        F.coalesce("problem", outcome).alias("outcome"),
        (F.col("period") == UNKNOWN).alias("undated"),
        "n_cells",
        "n_unparsable",
        F.when(F.col("n_cells") > 0, F.col("n_ragged")).otherwise(0).alias("n_ragged"),
    )


def reconcile_report_totals(reports: DataFrame) -> DataFrame:
    """Return the reported totals and subtotals that differ from the sum of their detail lines.

    Only the reports are shuffled, with a bounded amount of text per task. Each column's
    municipality lines are pre-aggregated by state, so a window holds only a file's reported totals
    and those sums.
    """
    is_total = F.col("level").isin(*_CHECKED_LEVELS)
    sums = (
        ingest.parse_labelled_lines(repartition_by_file(reports))
        .filter(F.col("is_leaf") | is_total)
        .withColumns(
            {
                "prefix": F.substring("municipality_code", 1, 2),
                "line_no": F.when(is_total, F.col("line_no")),
            }
        )
        .transform(cells.unpivot_cells)
        .transform(cells.parse_locale_numbers)
        .groupBy("source_file", "line_no", "col_no", "level", "subgroup", "prefix")
        .agg(F.sum("value").alias("stated"))
    )

    def sum_leaf_values(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy("source_file", "col_no", *partition_cols)
        return or_zero(F.sum(F.when(~is_total, F.col("stated"))).over(window))

    region_digit = F.substring("prefix", 1, 1)
    computed = (
        F.when(F.col("level") == "total", sum_leaf_values())
        .when(F.col("level") == "region", sum_leaf_values(region_digit))
        .otherwise(sum_leaf_values("prefix"))
    )
    return (
        sums.withColumn("computed", computed.cast(_CHECKED_SUM_TYPE))
        .filter(is_total & (F.col("stated") != F.col("computed")))
        .withColumn(
            "difference", (F.col("stated") - F.col("computed")).cast(_CHECKED_SUM_TYPE)
        )
        .drop("prefix")
    )


def find_duplicate_downloads(reports: DataFrame) -> DataFrame:
    """Return the reports saved more than once, with their number of distinct payload versions.

    One version means the files are duplicates, which a merge removes. Multiple versions mean the
    publisher has revised the month, and a merge would keep the stale values.
    """
    report_keys = ["feed_id", "measure", "period"]
    return (
        extract_payloads(_filter_dated_reports(reports))
        .groupBy(*report_keys, F.sha2("payload", 256))
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("saved_at", "source_file")).alias("last"),
        )
        .groupBy(*report_keys)
        .agg(
            F.sum("copies").alias("n_files"),
            F.count("*").alias("n_versions"),
            F.max("last")["source_file"].alias("latest_file"),
        )
        .filter(F.col("n_files") > 1)
    )


def detect_header_drift(reports: DataFrame) -> DataFrame:
    """Return the subgroups 'added' to or 'removed' from a feed's reports since its previous month.

    Headers are combined across a month's downloads, and months without data cells are skipped.
    """
    feed_keys = ["feed_id", "measure"]
    leaf_cells = ingest.extract_leaf_cells(_filter_dated_reports(reports))
    headers = materialize(
        leaf_cells.select(*feed_keys, "period", "subgroup").distinct()
    )

    def add_lag_lead(
        df: DataFrame, by: list[str], lag_col: str, lead_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy("period")
        return df.withColumns(
            {
                lag_col: F.lag("period").over(window),
                lead_col: F.lead("period").over(window),
            }
        )

    def build_change(change_type: str, period_col: str, previous_col: str) -> Column:
        return F.struct(
            F.col(period_col).alias("period"),
            F.col(previous_col).alias("previous_period"),
            "subgroup",
            F.lit(change_type).alias("change"),
        )

    months = add_lag_lead(
        headers.drop("subgroup").distinct(), feed_keys, "before", "after"
    )
    occurrences = add_lag_lead(
        headers, [*feed_keys, "subgroup"], "last_seen", "next_seen"
    )
    is_added = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(
        F.col("last_seen")
    )
    is_removed_next = F.col("after").isNotNull() & ~F.col("after").eqNullSafe(
        F.col("next_seen")
    )
    changes = F.array(
        F.when(is_added, build_change("added", "period", previous_col="before")),
        F.when(
            is_removed_next, build_change("removed", "after", previous_col="period")
        ),
    )
    return occurrences.join(months, [*feed_keys, "period"]).select(
        *feed_keys, F.inline(F.array_compact(changes))
    )


def _filter_dated_reports(reports: DataFrame) -> DataFrame:
    return ingest.filter_loadable_reports(reports).filter(F.col("period") != UNKNOWN)
