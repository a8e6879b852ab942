"""Tests for exact top-k search against a brute-force sort of all scores."""

import math

import duckdb
import numpy as np
import pytest

from caretally.llm import queries, top_k
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>")


def brute_force_top_k(query_rows, rows, k: int) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sort_rows(expected)


@pytest.mark.parametrize(
    "size", [1, 300, 10**5, 3 * 10**8], ids=lambda size: f"up to {size}"
)
def test_random_vectors_match_brute_force_across_query_blocks(spark, size):
    rows = list(
        enumerate(
            np.random.default_rng(size).integers(-size, size + 1, (400, 6)).tolist()
        )
    )
    query_rows = rows[::20]
    result = top_k.top_k_search(
        vectors(spark, query_rows), vectors(spark, rows), 7, block_queries=15
    )
    assert rows_of(result) == brute_force_top_k(query_rows, rows, 7)


def test_duplicate_vectors_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_MAX_CELLS", 200)
    rng = np.random.default_rng(0)
    ids = rng.permutation(3_000).tolist()
    rows = [
        (n, [9, 9, 9] if n % 3 == 0 else rng.integers(-9, 11, 3).tolist()) for n in ids
    ]
    result = top_k.top_k_search(
        vectors(spark, rows[:12]), vectors(spark, rows).coalesce(2)
    )
    assert rows_of(result) == brute_force_top_k(rows[:12], rows, 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [0, 0, 5]), (-5, [2, 1])]
    df = vectors(
        spark, [*valid_rows, valid_rows[0], (None, [9, 9]), (6, None), (7, [9, None])]
    )
    result = top_k.top_k_search(
        with_conflicting_columns(df), with_conflicting_columns(df), k=10
    )
    assert rows_of(result) == brute_force_top_k(
        valid_rows, [*valid_rows, valid_rows[0]], 10
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for query_df, corpus_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_k.top_k_search(query_df, corpus_df).collect() == []


def test_rejects_vectors_whose_scores_would_overflow(spark):
    overflow_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="too long"):
        top_k.top_k_search(overflow_df, overflow_df)


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    rows = [([0.5, -0.001, 0.0039, math.nan, math.inf, -math.inf, None],), (None,)]
    result = spark.createDataFrame(rows, "v array<float>").select(top_k.quantize("v"))
    assert rows_of(result) == [(None,), ([128, -1, 0, None, None, None, None],)]


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert rows_of(queries.nearest_vectors(spark, data_dir)) == sort_rows(expected)
