"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in bounded blocks, and candidates are scored map-side. Each pass merges the
tasks' score histograms and narrows each query's range to the bin containing its k-th score. Once
the range is a single value, a final pass keeps the scores at or above it. Neither the vectors nor
the full set of scores are shuffled: a task emits at most k rows per query per pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.arrays import from_lists, concat_ranges
from caretally.llm.batches import named
from caretally.operators.scaling import materialize, sum_before, top

_BIN_BITS = 9
# Maximum number of elements in a query block, a candidate tile, or their score matrix.
_MAX_CELLS = 1 << 22


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_queries: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``.

    Vectors hold integers, and shorter vectors are zero-padded. Ties go to the smaller id. A query
    never matches its own id, and returns all candidates if there are fewer than ``k``. Rows with a
    null id, vector or component are dropped. Queries are deduplicated, but candidates are not.
    Other columns are ignored, and empty input gives empty output. Raises ``ValueError`` if the
    vector norms are so large that a score might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize(_select_valid_vectors(queries, key, vector_col).distinct())
    candidates = _select_valid_vectors(candidates, key, vector_col)
    n_queries, n_dims, query_norm = _compute_vector_stats(queries)
    # By the Cauchy-Schwarz inequality, no score or partial sum reaches 2 ** score_bits.
    score_bits = math.ceil(
        1.001 * query_norm * _compute_vector_stats(candidates)[2]
    ).bit_length()
    if score_bits > 61:
        raise ValueError(
            "The vectors are too long for their scores to be exact integers."
        )

    n_blocks = 1 + n_queries // max(1, min(block_queries, _MAX_CELLS // max(n_dims, 1)))
    block_results = []
    for block_id in range(n_blocks):
        table = queries.filter(
            F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)) == block_id
        ).toArrow()
        vectors = _to_matrix(
            table["vector"].combine_chunks(), n_dims, _select_exact_dtype(score_bits)
        )
        block = _QueryBlock(table["id"].to_numpy(), vectors)
        matches_df = _filter_by_kth_score(
            candidates, block, _find_kth_scores(candidates, block, k, score_bits), k
        )
        block_results.append(
            materialize(
                top(matches_df, k, [F.desc("score"), "vec_id"], within=["query"])
            )
        )
    ranked_df = reduce(DataFrame.union, block_results)
    return ranked_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _QueryBlock:
    """The ids and vectors of a block of queries."""

    ids: np.ndarray
    vectors: np.ndarray

    def scores(
        self, batches: Iterable[pa.RecordBatch], min_scores: np.ndarray
    ) -> Iterator[tuple]:
        """Yield query indices, candidate ids and scores for pairs at or above ``min_scores``."""
        tile_rows = max(1, _MAX_CELLS // max(1, *self.vectors.shape))
        for batch in batches:
            for start in range(0, len(batch), tile_rows):
                tile = batch.slice(start, tile_rows)
                tile_vectors = _to_matrix(
                    tile["vector"], self.vectors.shape[1], self.vectors.dtype
                )
                scores = self.vectors @ tile_vectors.T
                hits = np.flatnonzero(
                    scores >= min_scores.astype(scores.dtype)[:, None]
                )
                query_idx, rows = np.divmod(hits, len(tile))
                ids = tile["id"].to_numpy()[rows]
                not_self = ids != self.ids[query_idx]
                yield query_idx[not_self], ids[not_self], scores.ravel()[
                    hits[not_self]
                ].astype(np.int64)


def _find_kth_scores(
    candidates: DataFrame, block: _QueryBlock, k: int, score_bits: int
) -> np.ndarray:
    """Return each query's k-th highest score, or its lowest if it has fewer than k."""
    lower_bounds = np.full(len(block.ids), -(1 << score_bits))
    remaining_k = np.full(len(block.ids), k)
    range_bits = score_bits + 1
    count_above = sum_before("n", Window.partitionBy("query").orderBy(F.desc("bin")))
    while range_bits:
        shift = max(range_bits - _BIN_BITS, 0)
        kth_bins_df = (
            _build_score_histograms(
                candidates,
                block,
                lower_bounds,
                remaining_k,
                1 << (range_bits - shift),
                shift,
            )
            .withColumn("higher", count_above)
            .filter(F.col("higher") < F.col("wanted"))
            .groupBy("query")
            .agg(F.min("bin"), F.max("higher"))
        )
        query_idx, bins, n_higher = (
            column.to_numpy() for column in kth_bins_df.toArrow().columns
        )
        lower_bounds[query_idx] += bins << shift
        remaining_k[query_idx] -= n_higher
        range_bits = shift
    return lower_bounds


def _build_score_histograms(
    candidates: DataFrame,
    block: _QueryBlock,
    lower_bounds: np.ndarray,
    remaining_k: np.ndarray,
    size: int,
    shift: int,
) -> DataFrame:
    """Count each query's scores in ``size`` bins of width ``2 ** shift``, from its lower bound.

    A task prunes a bin once it has seen enough higher scores to rule it out for the k-th score.
    """

    def build_partial_histograms(batches):
        counts = np.zeros((len(lower_bounds), size), np.int64)
        min_scores = lower_bounds.copy()

        def get_active_bin_mask() -> np.ndarray:
            return (
                counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
                < remaining_k[:, None]
            )

        for n_tiles, (query_idx, _, scores) in enumerate(
            block.scores(batches, min_scores), 1
        ):
            bins = (scores - lower_bounds[query_idx]) >> shift
            np.add.at(counts.ravel(), (query_idx * size + bins)[bins < size], 1)
            if n_tiles.bit_count() == 1:
                min_scores[:] = lower_bounds + (
                    get_active_bin_mask().argmax(axis=1) << shift
                )
        query_idx, bins = np.nonzero(counts * get_active_bin_mask())
        columns = query_idx, remaining_k[query_idx], bins, counts[query_idx, bins]
        yield pa.record_batch(list(columns), names=["query", "wanted", "bin", "n"])

    partials_df = candidates.mapInArrow(
        build_partial_histograms, "query long, wanted long, bin long, n long"
    )
    return partials_df.groupBy("query", "wanted", "bin").agg(F.sum("n").alias("n"))


def _filter_by_kth_score(
    candidates: DataFrame, block: _QueryBlock, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Keep up to k scores per task at or above each query's k-th, breaking ties by smallest id."""

    def select_partition_top_k(batches):
        best = np.empty((3, 0), np.int64)
        for matches in block.scores(batches, kth_scores):
            query_idx, ids, scores = best = np.hstack([best, matches])
            best = best[:, np.lexsort((ids, -scores, query_idx))]
            best = best[:, concat_ranges(0, np.bincount(query_idx)) < k]
        yield pa.record_batch(
            [*best, block.ids[best[0]]], ["query", "vec_id", "score", "query_id"]
        )

    return candidates.mapInArrow(
        select_partition_top_k, "query long, vec_id long, score long, query_id long"
    )


def _select_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        named(key).cast("long").alias("id"),
        named(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_dims, max_squared_norm = df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    return count, max_dims or 0, math.sqrt(max_squared_norm or 0)


def _select_exact_dtype(n_bits: int) -> type:
    """Return the fastest dtype that exactly represents all integers of ``n_bits`` bits."""
    return np.float32 if n_bits <= 24 else np.float64 if n_bits <= 53 else np.int64


def _to_matrix(vectors: pa.Array, n_dims: int, dtype) -> np.ndarray:
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dims]
