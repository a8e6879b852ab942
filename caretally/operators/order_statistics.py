"""Exact ranks and quantiles for groups that are too large for a single task.

Spark's ``percentile`` collects a group's distinct values in one buffer. Here values, which must be
non-negative integers, are first bucketed by square root and counted. Cumulative sums over the
buckets give each bucket's rank range, and only the required buckets are then counted per value.
For values up to V, a window holds at most about 16 * sqrt(V) rows, regardless of the input size.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import to_units
from caretally.operators.scaling import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    materialize,
    sum_before,
)
from caretally.schemas import MEASURES

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
OUTER_QUARTILES = {"q1": 25, "q3": 75}

_ROOTS_PER_BUCKET = 8


def unpivot_positive_values(
    facts: DataFrame, measures: Sequence[str] = MEASURES, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot positive measure values into ``(measure, units)`` rows, keeping ``id_cols``.

    Units are procedures or cents, so that all arithmetic on ranks and fences is exact.
    """
    active = _filter_any_positive(facts, measures)
    wide = active.select(
        *id_cols, *[to_units(measure).alias(measure) for measure in measures]
    )
    return wide.unpivot(list(id_cols), list(measures), "measure", "units").filter(
        F.col("units") > 0
    )


def value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per group, as ``frequency``.

    The other functions in this module accept these counts in place of raw values.
    """
    return values.groupBy(*keys, "units").agg(_frequency(values))


class ValueCounts:
    """Materialized ``value_counts`` of positive measure values, computed in one scan of the facts.

    The measure is encoded in the value's sign, as a single number is the cheapest aggregation key.
    """

    def __init__(
        self, facts: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
    ):
        active = _filter_any_positive(facts, measures)
        signed = F.col("signed")
        signed_cols = [
            sign * F.greatest(to_units(m), F.lit(0))
            for sign, m in zip((1, -1), measures)
        ]
        stacked = active.select(
            *by, F.stack(F.lit(len(signed_cols)), *signed_cols).alias("signed")
        )
        counts = (
            stacked.filter(signed != 0).groupBy(*by, signed).agg(_frequency(stacked))
        )
        measure = (
            F.when(signed > 0, measures[0]).otherwise(measures[-1]).alias("measure")
        )
        units = F.abs(signed).alias("units")
        self.keys = ["measure", *by]
        self.counts = materialize(counts.select(measure, *by, units, "frequency"))
        # There are only two measures, so grouping by measure alone is always safe to broadcast.
        # Otherwise, one row per group fits if the keys fit in their share of the broadcast limit.
        groups = self.counts.select(self.keys).distinct()
        self._are_few = not by or fits_broadcast(groups, MAX_BROADCAST_BYTES // 8)

    def beside(self, group_stats: DataFrame) -> DataFrame:
        """Join the counts to ``group_stats``, which must have one row per group."""
        group_stats = F.broadcast(group_stats) if self._are_few else group_stats
        return join_null_safe(self.counts, group_stats, self.keys)

    def ranked_near(self, percents: Iterable[int]) -> DataFrame:
        """Rank values like ``rank_values``, but only where ``quantile`` needs it for ``percents``.

        Only buckets containing a requested percentile are sorted and flagged ``is_near``. All
        other values are placed after the last rank, so they contribute to no quantile.
        """
        is_needed = reduce(
            or_,
            [_percentile_contribution(percent, F.col("n")) > 0 for percent in percents],
        )
        ranks = F.map_from_entries(
            F.collect_list(F.when(is_needed, F.struct("bucket", "below")))
        )
        total = F.sum(F.col("units").cast("decimal(19,0)") * F.col("frequency")).alias(
            "total"
        )
        bounds = F.min("units").alias("lowest"), F.max("units").alias("highest")
        group_stats = (
            _rank_buckets(self.counts, self.keys, total, *bounds)
            .groupBy(*self.keys, "n")
            .agg(F.sum("total"), F.min("lowest"), F.max("highest"), ranks)
            .toDF(*self.keys, "n", "total", "lowest", "highest", "ranks")
        )
        bucketed = self.beside(group_stats).select("*", _bucket())
        below = F.try_element_at("ranks", "bucket")
        is_near = F.col("below").isNotNull()
        bucketed = bucketed.withColumn("below", below).drop("ranks")
        window = Window.partitionBy(*self.keys, "bucket").orderBy("units")
        near_cols = {
            "below": F.col("below") + sum_before("frequency", window),
            "is_near": F.lit(True),
        }
        other_cols = {"below": F.col("n"), "is_near": F.lit(False)}
        near_rows = bucketed.filter(is_near)
        other_rows = bucketed.filter(~is_near)
        return near_rows.withColumns(near_cols).union(
            other_rows.withColumns(other_cols)
        )


def rank_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with the number of smaller values (``below``) and group statistics.

    The statistics are the group's size ``n``, ``lowest`` and ``highest`` value, and ``total``. The
    counts are materialized, so the input is scanned only once.
    """
    bucket = F.struct(*keys, _bucket()).alias("bucket")
    counts = materialize(value_counts(values, keys)).select(
        bucket, "units", "frequency"
    )
    window = Window.partitionBy([F.col("bucket")[key] for key in keys]).orderBy("least")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = counts.groupBy("bucket").agg(
        F.sum("frequency").alias("size"),
        F.min("units").alias("least"),
        F.max("units").alias("most"),
        F.sum(F.col("units").cast("decimal(19,0)") * F.col("frequency")).alias("sum"),
    )
    buckets = buckets.select(
        "bucket",
        sum_before("size", window).alias("earlier"),
        F.sum("size").over(full_window).alias("n"),
        F.min("least").over(full_window).alias("lowest"),
        F.max("most").over(full_window).alias("highest"),
        F.sum("sum").over(full_window).alias("total"),
    )
    rank_in_bucket = sum_before(
        "frequency", Window.partitionBy("bucket").orderBy("units")
    )
    return (
        counts.withColumn("below", rank_in_bucket)
        .join(buckets, "bucket")
        .withColumns({key: F.col("bucket")[key] for key in keys})
        .withColumn("below", F.col("earlier") + F.col("below"))
        .drop("bucket", "earlier")
    )


def quantile(percent: int, count_col: str = "n") -> Column:
    """Aggregate ranked values into a percentile of the group's lowest ``count_col`` values."""
    weight = _percentile_contribution(percent, F.col(count_col))
    weighted = F.col("units").cast("decimal(19,0)") * weight.cast("decimal(3,0)")
    return (F.sum(F.when(weight > 0, weighted)) / 100).cast("decimal(21,2)")


def compute_exact_quantiles(
    values: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``n`` and the named percentiles of its ``units``, as exact decimals.

    A percentile p is interpolated linearly at the zero-based rank p * (n - 1). The input is scanned
    twice, so materialize it first if it is expensive to compute.
    """
    weights = [
        _percentile_contribution(percent, F.col("n")) for percent in percents.values()
    ]
    buckets = _rank_buckets(values, keys).filter(
        reduce(or_, [weight > 0 for weight in weights])
    )
    # Safe to broadcast per measure: there are only two, and a percentile spans at most two buckets.
    buckets = (
        F.broadcast(buckets)
        if set(keys) <= {"measure"}
        else broadcast_if_small(buckets)
    )
    quantiles = [quantile(percent).alias(name) for name, percent in percents.items()]
    return (
        _rank_within_buckets(buckets, values, keys).groupBy(*keys, "n").agg(*quantiles)
    )


def _percentile_contribution(percent: int, n: Column) -> Column:
    """Return a ranked row's weight (0 to 100) in a percentile of the lowest ``n`` values.

    Linear interpolation at rank r is the mean value over the ranks from r to r + 1, so the weight
    is the overlap between that interval and the row's own rank range.
    """
    start = (n - 1) * percent
    row_start = F.col("below") * 100
    row_end = (F.col("below") + F.col("frequency")) * 100
    return F.greatest(
        F.least(row_end, start + 100) - F.greatest(row_start, start), F.lit(0)
    )


def _filter_any_positive(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"Measures must be chosen from {MEASURES}, not {measures!r}.")
    return facts.filter(reduce(or_, [F.col(measure) > 0 for measure in measures]))


def _frequency(values: DataFrame) -> Column:
    count_expr = F.sum("frequency") if "frequency" in values.columns else F.count("*")
    return count_expr.alias("frequency")


def _bucket() -> Column:
    return F.floor(F.sqrt("units") / _ROOTS_PER_BUCKET).alias("bucket")


def _rank_buckets(
    values: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = values.groupBy(*keys, _bucket()).agg(_frequency(values), *extra_aggs)
    return buckets.withColumns(
        {
            "below": sum_before("frequency", window),
            "n": F.sum("frequency").over(full_window),
        }
    )


def _rank_within_buckets(
    buckets: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bucket_keys = [*keys, "bucket"]
    bucketed = join_null_safe(
        values.select("*", _bucket()), buckets.drop("frequency"), bucket_keys
    )
    window = Window.partitionBy(*bucket_keys).orderBy("units")
    return (
        value_counts(bucketed, [*bucket_keys, "below", "n"])
        .withColumn("below", F.col("below") + sum_before("frequency", window))
        .drop("bucket")
    )
