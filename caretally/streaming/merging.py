"""Incrementally maintain merged facts and revised totals from out-of-order half rows.

The target table is the only state: it is as large as the fact table, so a state store would
duplicate all of it. Both jobs select one row per key instead of summing rows, which makes them
idempotent under redelivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from caretally.functions.measures import or_zero
from caretally.operators.merge import (
    BACKFILL_COLUMNS,
    merge_with_backfill_candidates,
    with_backfill_candidates,
)
from caretally.operators.revisions import (
    MEASURE_KEY,
    current_figures,
    extract_reported_values,
)
from caretally.operators.scaling import materialize
from caretally.schemas import BUSINESS_COLUMNS, FACT_KEY, HALF_ROWS_SCHEMA, MEASURES
from caretally.sources.table import Table
from caretally.streaming.runner import start
from caretally.streaming.upserts import UpsertTable

MERGED_COLUMNS = ("half_id", *BUSINESS_COLUMNS)

_FIGURE_COLUMNS = (*MEASURE_KEY, "half_id", "loaded_at", "state", *MEASURES)
_TOTALS_SCHEMA = "state string, period string, n_figures long, total_quantity long, total_amount decimal(28,2)"


def _project_half_row_schema(*names: str) -> StructType:
    return StructType([HALF_ROWS_SCHEMA[name] for name in names]).toNullable()


def open_merged_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the ``stream_consolidate`` sink: ``MERGED_COLUMNS`` plus per-measure backfill columns."""
    backfill_fields = [
        StructField(name, _project_half_row_schema("half_id", m))
        for m, name in BACKFILL_COLUMNS.items()
    ]
    schema = StructType([*_project_half_row_schema(*MERGED_COLUMNS), *backfill_fields])
    table = Table(spark, location, schema, by_period=True)
    return UpsertTable(
        table, FACT_KEY, lambda df: merge_with_backfill_candidates(df, ["half_id"])
    )


def stream_consolidate(
    half_rows: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one merged row per key, preferring the lowest ``half_id`` in any arrival order."""
    target = open_merged_table(half_rows.sparkSession, location)
    candidates_df = with_backfill_candidates(
        half_rows.select(*MERGED_COLUMNS), ["half_id"]
    )
    return start(candidates_df, target.table, target.upsert, interval)


def open_revised_totals_table(spark: SparkSession, location: str) -> Table:
    """Open the table of totals per state and month maintained by ``stream_revised_totals``."""
    return Table(spark, f"{location}/totals", _TOTALS_SCHEMA)


def stream_revised_totals(
    half_rows: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per state and month using the latest value of each figure.

    Each batch subtracts its figures' previous values and adds the new ones, so no month is
    re-aggregated. The totals are written first: if the job stops between the two writes, the stored
    figures still hold the previous values and the batch label marks the totals as committed.
    """
    spark = half_rows.sparkSession
    totals = open_revised_totals_table(spark, location)
    target = Table(
        spark,
        f"{location}/figures",
        _project_half_row_schema(*_FIGURE_COLUMNS),
        by_period=True,
    )
    figures = UpsertTable(target, MEASURE_KEY, current_figures)

    def apply_revisions(batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(current_figures(batch_df))
        if not totals.has_write(label):
            old_df = materialize(figures.lookup(incoming_df))
            new_df = current_figures(old_df.union(incoming_df))
            combined_df = (
                totals.read()
                .union(_to_signed_deltas(new_df, 1))
                .union(_to_signed_deltas(old_df, -1))
            )
            sums = [F.sum(name).alias(name) for name in combined_df.columns[2:]]
            revised_df = combined_df.groupBy("state", "period").agg(*sums)
            totals.replace(revised_df.filter("n_figures > 0"), label)
        figures.upsert(incoming_df, label)

    return start(
        extract_reported_values(half_rows).select(*_FIGURE_COLUMNS),
        target,
        apply_revisions,
        interval,
    )


def _to_signed_deltas(figures_df: DataFrame, sign: int) -> DataFrame:
    """Return each figure's contribution to the totals, multiplied by ``sign``."""
    deltas = [
        or_zero(F.when(F.col("measure") == name, F.col(name))) * sign
        for name in MEASURES
    ]
    return figures_df.select("state", "period", F.lit(sign), *deltas)
