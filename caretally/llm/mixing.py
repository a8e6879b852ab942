"""Mix sources to target weights, fitting each source's budget as a subset-sum problem.

Documents are counted by source and exact length. For each source, a bounded knapsack over those
counts determines how many documents of each length to sample, and a seeded hash determines which
ones. The knapsack operates on one row per length rather than per document, at any source size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.batches import map_text, named
from caretally.llm.words import split_words
from caretally.operators.scaling import (
    join_null_safe,
    materialize,
    numbered,
    sum_before,
)

# Documents with the same source and length are split into this many separately ranked buckets.
_SAMPLING_BUCKETS = 1_024
_PLAN_COLUMNS = ("source_size", "target", "copies")


def word_count(text_col: str) -> Column:
    """Count the words in a text column. Null texts count as 0."""
    return map_text(
        text_col, lambda texts: pa.array(np.diff(split_words(texts).offsets)), "long"
    )


def cyclic_weights(
    docs: DataFrame, source_col: str = "source", period: int = 3
) -> DataFrame:
    """Assign weights 1, 2, ..., ``period``, 1, ... to sources in code point order, nulls last."""
    sources = docs.select(named(source_col).cast("string").alias("source")).distinct()
    sources = sources.withColumns(
        {"all": F.lit(0), "is_last": F.col("source").isNull()}
    )
    ranked = numbered(sources, ["is_last", "source"], within="all")
    return ranked.select(
        "source", ((F.col("position") - 1) % period + 1).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    source_col: str = "source",
    key: str = "doc_id",
    budget: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return every row with its ``source_size``, source ``target``, and number of ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The ``budget``, by default the sum of all
    sizes, is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed. Copy counts within a source differ by at most one,
    and the total size is as close to the target as possible. The mix is deterministic per seed.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    duplicate weights are summed. A null or negative size counts as 0. Duplicate rows are separate
    documents with the same sampling hash. Empty input gives empty output, and columns with the same
    name as an output column are overwritten. ``docs`` is read twice and shuffled once.
    """
    passthrough_cols = [
        named(name) for name in docs.columns if name.lower() not in _PLAN_COLUMNS
    ]
    sample_hash = F.xxhash64(F.lit(seed), named(key))
    bucket_key = F.struct(
        named(source_col).cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.pmod(sample_hash, F.lit(_SAMPLING_BUCKETS)).alias("bucket"),
    )
    rows = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        bucket_key.alias("cell"),
        sample_hash.alias("lot"),
    )
    bucket_counts = materialize(
        rows.select("cell.*").groupBy("source", "size", "bucket").count()
    )
    length_counts = bucket_counts.groupBy("source", "size").agg(
        F.sum("count").alias("count")
    )
    quotas = (
        join_null_safe(
            length_counts,
            _targets(bucket_counts, weights, budget, max_copies),
            ["source"],
        )
        .groupBy("source")
        .applyInArrow(
            lambda group: _compute_quotas(group, seed),
            "source string, size long, source_size long, target double, passes long, extra long",
        )
    )
    preceding_count = sum_before(
        "count", Window.partitionBy("source", "size").orderBy("bucket")
    )
    bucket_quotas = join_null_safe(bucket_counts, quotas, ["source", "size"]).select(
        F.struct("source", "size", "bucket").alias("cell"),
        "source_size",
        "target",
        "passes",
        (F.col("extra") - preceding_count).alias("extra"),
    )
    is_sampled = F.row_number().over(
        Window.partitionBy("cell").orderBy("lot")
    ) <= F.col("extra")
    copies = (F.col("passes") + is_sampled.cast("long")).cast("int").alias("copies")
    return rows.join(bucket_quotas, "cell").select(
        "kept.*", "source_size", "target", copies
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times and drop the plan columns."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return plan.withColumn("copies", exploded_copies).drop(*_PLAN_COLUMNS)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of ``sizes[i]`` to select for ``budget``.

    The total is as close to the budget as possible. Lengths are first allocated proportionally to
    preserve the source's length distribution, and the knapsack fits the remainder. While a closer
    sum may exist, the number of documents per length released to the knapsack is doubled. Twice the
    maximum length always suffices, as an optimal solution lies within that many documents of any
    near-optimal one (Eisenbrand and Weismantel, 2018).
    """
    if not sizes @ counts:
        return np.zeros_like(counts)
    size_gcd = np.gcd.reduce(sizes[counts > 0])
    sizes = sizes // size_gcd
    budget = budget / size_gcd
    total = int(sizes @ counts)
    max_size = int(sizes.max())
    if budget > total / 2:
        return counts * (sizes > 0) - fit_budget(
            sizes, counts, max(total - budget, 0), seed
        )

    baseline = _allocate_proportionally(
        sizes, counts, max(budget - 2 * max_size, 0) / total
    )
    n_released = 0
    while True:
        fixed = np.maximum(baseline - n_released, 0)
        selected = fixed + _solve_knapsack(
            sizes, counts - fixed, budget - sizes @ fixed, seed
        )
        if (
            abs(sizes @ selected - budget) <= 0.5
            or not fixed.any()
            or n_released >= 2 * max_size
        ):
            return selected
        n_released = 2 * n_released or 1


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, fraction: float
) -> np.ndarray:
    """Select a fraction of each length, longest first, carrying the rounding error forward."""
    selected, remainder = np.zeros_like(counts), 0.0
    for size_idx in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        remainder += fraction * count * size
        selected[size_idx] = max(0, min(round(remainder / size), count))
        remainder -= selected[size_idx] * size
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    # Any sum above this limit would get closer to the budget by dropping one or all documents.
    limit = int(budget + min(budget, sizes.max())) + 1
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count for a given length.
    bundles = []
    for size_idx in np.flatnonzero(sizes):
        remaining = min(counts[size_idx], limit // sizes[size_idx])
        bundle_size = 1
        while remaining > 0:
            bundles.append((size_idx, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    np.random.default_rng(seed % 2**64).shuffle(bundles)

    reachable = np.zeros(limit + 1, bool)
    last_bundle = np.zeros(limit + 1, np.min_scalar_type(len(bundles)))
    reachable[0] = True
    for bundle_idx, (size_idx, count) in enumerate(bundles):
        if reachable[round(budget)]:
            break
        step = count * sizes[size_idx]
        new_totals = np.flatnonzero(reachable[:-step] > reachable[step:]) + step
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_idx, count = bundles[last_bundle[total]]
        selected[size_idx] += count
        total -= count * sizes[size_idx]
    return selected


def _compute_quotas(length_counts: pa.Table, seed: int) -> pa.Table:
    """Compute a source's number of full ``passes`` and its ``extra`` document count per length."""
    length_counts = length_counts.sort_by("size")
    passes, remainder = divmod(
        length_counts["target"][0].as_py(), length_counts["source_size"][0].as_py() or 1
    )
    extra = fit_budget(
        length_counts["size"].to_numpy(),
        length_counts["count"].to_numpy(),
        remainder,
        seed,
    )
    quotas = length_counts.drop_columns("count").append_column("extra", pa.array(extra))
    return quotas.append_column("passes", pa.repeat(int(passes), len(extra)))


def _targets(
    bucket_counts: DataFrame, weights: DataFrame, budget: float | None, max_copies: int
) -> DataFrame:
    """Compute source targets by water-filling, redistributing the excess from capped sources."""
    sizes = bucket_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources = materialize(join_null_safe(sizes, source_weights, ["source"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        total, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        remaining = ((total or 0) if budget is None else budget) - (capped_total or 0)
        if not uncapped_weight or remaining / uncapped_weight <= level:
            break
        level = remaining / uncapped_weight
    return sources.select(
        "source", "source_size", F.least(cap, level * weight).alias("target")
    )
