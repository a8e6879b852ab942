"""Exact monthly KPIs, updated incrementally as facts are appended."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretally.functions.measures import (
    merge_partial_totals,
    total_amount,
    total_quantity,
)
from caretally.schemas import AMOUNT, MEASURES, QUANTITY
from caretally.sources.table import Table
from caretally.streaming.runner import increment_counters, deduplicate_stream, start

_DISTINCT_COUNT_COLUMNS = {
    "municipality": "n_municipalities",
    "state": "n_states",
    "subgroup": "n_subgroups",
}
_SCHEMA = (
    "period string, n_rows long, total_quantity long, total_amount decimal(28,2), "
    "n_municipalities long, n_states long, n_subgroups long"
)


def open_live_kpis_table(spark: SparkSession, location: str) -> Table:
    """Open the live KPI table, which has one row per month."""
    return Table(spark, location, _SCHEMA)


def stream_live_kpis(
    facts: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals and distinct counts of municipalities, states and subgroups.

    The state store has one row per month and dimension member, distributed across all partitions,
    so a month's distinct values are never collected in one place. Each micro-batch adds its own
    totals, and increments a distinct count for each previously unseen member.
    """
    table = open_live_kpis_table(facts.sparkSession, location)

    def when_dimension(dimension: str, value: Column) -> Column:
        return F.when(F.col("dimension") == dimension, value)

    # The batch timestamp is a fourth dimension whose member is always new, so it carries the totals.
    timestamped_df = facts.withColumn(
        "batch", F.unix_micros(F.current_timestamp()).cast("string")
    )
    unpivoted_df = timestamped_df.unpivot(
        ["period", *MEASURES],
        [*_DISTINCT_COUNT_COLUMNS, "batch"],
        "dimension",
        "member",
    )
    deduplicated_df = deduplicate_stream(
        unpivoted_df,
        ["period", "dimension", "member"],
        F.count(when_dimension("batch", F.lit(1))).alias("n_rows"),
        total_quantity(when_dimension("batch", F.col(QUANTITY))),
        total_amount(when_dimension("batch", F.col(AMOUNT))),
    )

    def update_kpis(batch_df: DataFrame, label: str) -> None:
        counts = [
            F.count(when_dimension(dim, F.col("member"))).alias(name)
            for dim, name in _DISTINCT_COUNT_COLUMNS.items()
        ]
        increments = batch_df.groupBy("period").agg(*merge_partial_totals(), *counts)
        increment_counters(table, increments, "period", label)

    return start(deduplicated_df, table, update_kpis, interval, output_mode="update")
