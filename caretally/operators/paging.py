"""Offset pagination without sorting, shuffling or materializing the full table.

A top-k sends k rows from every partition to one task, so it only suits small offsets. Leading rows
are therefore filtered out first: sampled pivots split the sort order into ranges, the ranges are
counted, and the search continues in the one containing the offset. Each iteration narrows the
range by a factor of about 100.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caretally.operators.scaling import top

# The search stops once the lower bound is within this many rows of the offset.
SLACK_ROWS = 1_000

_SAMPLE_ROWS = 4_096
# Positions of the pivots in the sample, relative to the estimated start of the page.
_PIVOT_OFFSETS = (-128, -64, -40, -24, -12, -4, 0, 4, 12, 24, 40, 64, 128)


def get_sorted_slice(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows after the first ``offset``, each with its 1-based ``position``.

    The order is ascending with nulls first.
    """
    lower_bound, skipped = _seek(df.select(*order_by), offset)
    candidates = top(df.filter(lower_bound), offset - skipped + limit, order_by)
    position = F.col("position").cast("long") + skipped
    return candidates.withColumn("position", position).filter(
        F.col("position") > offset
    )


def _seek(keys: DataFrame, offset: int) -> tuple[Column, int]:
    """Return a predicate that skips close to ``offset`` leading rows, and the number skipped."""
    lower_bound, upper_bound, skipped, end = F.lit(True), F.lit(True), 0, None
    while offset - skipped > SLACK_ROWS:
        end = keys.count() if end is None else end
        if offset >= end:
            return F.lit(False), offset
        candidates = keys.filter(lower_bound & upper_bound)
        sample = candidates.sample(
            min(1.0, _SAMPLE_ROWS / (end - skipped)), seed=skipped
        )
        sample = sample.orderBy(keys.columns).limit(2 * _SAMPLE_ROWS).collect()
        target = len(sample) * (offset - skipped) // (end - skipped)
        pivots = [
            sample[target + step]
            for step in _PIVOT_OFFSETS
            if 0 <= target + step < len(sample)
        ]
        predicates = [_precedes(keys, pivot) for pivot in pivots]
        ranks = [
            skipped + count
            for count in candidates.agg(*map(F.count_if, predicates)).first()
        ]
        previous_range = skipped, end
        for rank, is_before in zip(ranks, predicates):
            if rank <= offset:
                skipped, lower_bound = rank, ~is_before
            elif rank < end:
                end, upper_bound = rank, is_before
        if (skipped, end) == previous_range:
            # Only rows with equal sort keys remain, so the range cannot be narrowed further.
            break
    return lower_bound, skipped


def _precedes(keys: DataFrame, pivot: Row) -> Column:
    values = [
        F.lit(pivot[key.name]).cast(key.dataType).alias(key.name) for key in keys.schema
    ]
    return F.struct(*keys.columns) < F.struct(*values)
