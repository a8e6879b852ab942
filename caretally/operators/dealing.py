"""Partition data into tasks of bounded size, so that larger inputs only increase the task count.

Spark sizes tasks by compressed bytes. A few bytes of a report or stored table expand to a row of
several hundred bytes, so default-sized tasks would sort and group gigabytes.
"""

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.session import small_tasks

# Target size of a sort or aggregation task, in rows or in bytes of report text.
TASK_ROWS = 500_000
TASK_TEXT_BYTES = 4 * 1024 * 1024

# Downloaded pages are compared without being parsed, so their tasks can be larger.
TASK_PAGE_BYTES = 64 * 1024 * 1024


def estimate_row_tasks(df: DataFrame) -> int:
    """Count the rows and return the number of tasks needed to sort or group them."""
    return max(1, math.ceil(df.count() / TASK_ROWS))


def size_tasks_by_rows(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps scan and shuffle tasks small, based on row count."""
    return small_tasks(df.sparkSession, estimate_row_tasks(df))


def size_tasks_by_pages(responses: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps scan and shuffle tasks small, based on page bytes."""
    total_bytes = responses.agg(F.sum(F.octet_length("body"))).first()[0] or 1
    return small_tasks(responses.sparkSession, math.ceil(total_bytes / TASK_PAGE_BYTES))


def report_size_bytes(reports: DataFrame) -> Column:
    """Return each report's size, using the listing's ``n_bytes`` if present to avoid file reads."""
    return (
        F.col("n_bytes") if "n_bytes" in reports.columns else F.octet_length("content")
    )


def estimate_parsing_tasks(reports: DataFrame) -> int:
    """Return the number of tasks needed to parse the reports, based on their total size."""
    total_bytes = reports.agg(F.sum(report_size_bytes(reports))).first()[0] or 1
    return math.ceil(
        total_bytes / _target_task_size(reports, total_bytes, TASK_TEXT_BYTES)
    )


def repartition_by_file(reports: DataFrame) -> DataFrame:
    """Repartition reports by ``source_file``, with a partition count based on their total size."""
    return reports.repartition(estimate_parsing_tasks(reports), "source_file")


def repartition_by_feed_month(tagged_reports: DataFrame) -> DataFrame:
    """Range-partition reports so that those of the same feed and month are adjacent.

    They cover the same municipalities, so a merge can combine most rows before the shuffle.
    """
    return tagged_reports.repartitionByRange(
        estimate_parsing_tasks(tagged_reports), "period", "feed_id", "source_file"
    )


def estimate_slices_by_bytes(tagged_reports: DataFrame) -> dict[str, int]:
    """Return the number of slices (partitions) for each month, based on report size."""
    return _estimate_slices(
        tagged_reports, report_size_bytes(tagged_reports), TASK_TEXT_BYTES
    )


def estimate_slices_by_rows(df: DataFrame) -> dict[str, int]:
    """Return the number of slices (partitions) for each month, based on row count."""
    return _estimate_slices(df, F.lit(1), TASK_ROWS)


def repartition_by_month(
    df: DataFrame, slices: Mapping[str, int], *by: Column | str
) -> DataFrame:
    """Split each month into ``slices[period]`` partitions and add the partition ID as ``slice``.

    Rows within a month are hash-partitioned on ``by``. Unlisted months share one partition.
    """
    periods = F.lit(list(slices)).cast("array<string>")
    slice_counts = [1, *slices.values()]
    *offsets, n_partitions = accumulate(slice_counts, initial=0)
    period_index = F.col("slice")
    partition_id = F.get(F.lit(offsets), period_index) + F.pmod(
        F.xxhash64(*by), F.get(F.lit(slice_counts), period_index)
    )
    return (
        df.withColumn("slice", F.zeroifnull(F.array_position(periods, F.col("period"))))
        .withColumn("slice", partition_id.cast("int"))
        .repartitionById(n_partitions, "slice")
    )


def _estimate_slices(df: DataFrame, size: Column, max_task_size: int) -> dict[str, int]:
    period_sizes = dict(
        df.groupBy("period").agg(F.greatest(F.sum(size), F.lit(1))).collect()
    )
    slice_size = _target_task_size(df, sum(period_sizes.values()), max_task_size)
    return {
        period: math.ceil(period_sizes[period] / slice_size)
        for period in sorted(period_sizes, key=str)
    }


def _target_task_size(df: DataFrame, total_size: int, max_task_size: int) -> int:
    """Return ``max_task_size``, reduced to as little as 1/16 of it to keep every core busy."""
    size_per_core = total_size / df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(min(max_task_size, max(size_per_core, max_task_size / 16)))
