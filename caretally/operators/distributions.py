"""Histogram and box plot statistics, computed from all positive values or from a sample."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import from_units, or_zero
from caretally.functions.numbers import integer_divide
from caretally.operators.filters import filter_active
from caretally.operators.order_statistics import (
    QUARTILES,
    ValueCounts,
    compute_exact_quantiles,
    unpivot_positive_values,
    quantile,
)
from caretally.operators.sampling import SEED, sample_rows
from caretally.operators.scaling import materialize
from caretally.schemas import MEASURES

BINS = 50

# Maximum whisker length, as a multiple of the interquartile range.
WHISKER_IQR_MULTIPLIER = Decimal("1.5")

_MAX_UNITS = 2**63 - 1


def histogram(
    facts: DataFrame, measures: Sequence[str] = MEASURES, bins: int = BINS
) -> DataFrame:
    """Count each measure in equal-width bins, including empty ones, with exact mean and median."""
    ranked = ValueCounts(facts, measures).ranked_near([50])
    mean = F.sum(F.col("units").cast("double") * F.col("frequency") / F.col("n"))
    return _count_in_bins(ranked, bins, mean=mean, median=quantile(50))


def sampled_histogram(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    bins: int = BINS,
    size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Count a sample of each measure using the same full-range bins as ``histogram``."""
    bounds = (
        unpivot_positive_values(facts, measures)
        .groupBy("measure")
        .agg(F.min("units").alias("lowest"), F.max("units").alias("highest"))
    )
    sample = _sample_values(facts, measures, size, seed).withColumn(
        "frequency", F.lit(1)
    )
    # The bounds have only one row per measure, so they are safe to broadcast.
    return _count_in_bins(sample.join(F.broadcast(bounds), "measure"), bins).select(
        "measure",
        "bin",
        "lower_edge",
        "upper_edge",
        _sample_size(),
        F.col("n").alias("n_sampled"),
    )


def box_stats(
    facts: DataFrame, measures: Sequence[str] = MEASURES, by: str = "region"
) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count for each non-empty value of ``by``."""
    keys = ["measure", by]
    value_counts = ValueCounts(filter_active(facts, known=[by]), measures, [by])
    ranked = value_counts.ranked_near(QUARTILES.values()).filter("is_near")
    quartiles = [quantile(percent).alias(name) for name, percent in QUARTILES.items()]
    max_whisker_length = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    boxes = (
        ranked.groupBy(*keys, "n")
        .agg(*quartiles)
        .select(
            *keys,
            "n",
            *[from_units(name).alias(name) for name in QUARTILES],
            # Units are integers, so the fences can be too, which avoids decimal comparisons.
            F.greatest(F.ceil(F.col("q1") - max_whisker_length), F.lit(0))
            .cast("long")
            .alias("low_fence"),
            F.least(F.floor(F.col("q3") + max_whisker_length), F.lit(_MAX_UNITS))
            .cast("long")
            .alias("high_fence"),
        )
    )
    units = F.col("units")
    inlier_units = F.when(units.between(F.col("low_fence"), F.col("high_fence")), units)
    return (
        value_counts.beside(boxes)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in ("n", *QUARTILES)],
            from_units(F.min(inlier_units)).alias("whisker_low"),
            from_units(F.max(inlier_units)).alias("whisker_high"),
            or_zero(F.sum(F.when(inlier_units.isNull(), F.col("frequency")))).alias(
                "n_outliers"
            ),
        )
    )


def sampled_box_stats(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    by: str = "region",
    size: int = 50_000,
    seed: int = SEED,
) -> DataFrame:
    """Return the quartiles for each non-empty value of ``by``, from one sample per measure."""
    filtered = filter_active(facts, known=[by])
    sample = materialize(_sample_values(filtered, measures, size, seed, [by]))
    return compute_exact_quantiles(sample, ["measure", by], QUARTILES).select(
        "measure",
        by,
        _sample_size(),
        "n",
        *[from_units(name).alias(name) for name in QUARTILES],
    )


def _sample_values(
    facts: DataFrame,
    measures: Sequence[str],
    size: int,
    seed: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    samples = [
        sample_rows(
            unpivot_positive_values(facts, [measure], ["fact_id", *extra_cols]),
            size,
            seed,
        )
        for measure in measures
    ]
    return reduce(DataFrame.union, samples).drop("fact_id")


def _sample_size() -> Column:
    return F.sum("n").over(Window.partitionBy("measure")).alias("sample_size")


def _count_in_bins(
    value_counts: DataFrame, bins: int, **extra_aggs: Column
) -> DataFrame:
    """Sum value frequencies per bin, using each measure's ``lowest`` and ``highest`` as bounds.

    Each of ``extra_aggs`` must be expressed in units and be additive across bins.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    offset = F.col("units") - F.col("lowest")
    span = F.col("highest") - F.col("lowest")
    # Use integer arithmetic, since doubles can put a value on a bin edge in the wrong bin.
    bin_index = F.coalesce(
        integer_divide(F.try_multiply(offset, F.lit(bins)), span),
        integer_divide(offset.cast("decimal(19,0)") * bins, span),
    )
    bin_number = F.when(span == 0, 1).otherwise(F.least(bin_index + 1, F.lit(bins)))
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(
        "filled"
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return from_units(F.col("lowest") + edge_index * span.cast("double") / bins)

    return (
        value_counts.groupBy(
            "measure", "lowest", "highest", bin_number.cast("int").alias("bin")
        )
        .agg(
            F.sum("frequency").alias("n"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
        .groupBy("measure", "lowest", "highest")
        .agg(
            counts_by_bin, *[from_units(F.sum(name)).alias(name) for name in extra_aggs]
        )
        .withColumn(
            "bin", F.explode(F.sequence(F.lit(1), F.when(span == 0, 1).otherwise(bins)))
        )
        .select(
            "measure",
            "bin",
            get_bin_edge(F.col("bin") - 1).alias("lower_edge"),
            get_bin_edge(F.col("bin")).alias("upper_edge"),
            or_zero(F.try_element_at("filled", "bin")).alias("n"),
            *extra_aggs,
        )
    )
