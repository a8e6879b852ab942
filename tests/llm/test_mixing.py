"""Test source mixing against hand-computed targets and the knapsack solver against brute force."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.llm import mixing, queries
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, words_of

LENGTHS = st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=5)


def build_mix_plan(spark, sizes: dict, weights: dict, **kwargs):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, size long",
    )
    weights = spark.createDataFrame(list(weights.items()), "source string, weight long")
    return mixing.plan_mix(docs_df, weights, F.col("size"), **kwargs)


def collect_totals_by_source(plan_df) -> dict:
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    return {source: (target, total) for source, target, total in totals_df.collect()}


@given(LENGTHS, st.floats(0, 1))
def test_fit_budget_matches_brute_force_optimum(length_counts, fraction):
    sizes = np.array(list(length_counts))
    counts = np.array(list(length_counts.values()))
    budget = fraction * (sizes @ counts)
    selected = mixing.fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert ((0 <= selected) & (selected <= counts)).all() and abs(
        sizes @ selected - budget
    ) == min_error


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 300), min_size=1, max_size=3),
    st.data(),
)
def test_proportional_allocation_preserves_optimal_fit(length_counts, data):
    sizes, counts, reachable = (
        np.array(list(length_counts)),
        np.array(list(length_counts.values())),
        1,
    )
    for size in np.repeat(sizes, counts).tolist():
        reachable |= reachable << size
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    min_error = min(
        abs(n - budget) for n, bit in enumerate(f"{reachable:b}") if bit == "1"
    )
    assert abs(sizes @ mixing.fit_budget(sizes, counts, budget) - budget) == min_error


@pytest.mark.parametrize("shortest", [60_000, 60_001])
def test_budget_is_met_exactly_with_few_long_documents(shortest):
    sizes = np.array([80_000, 100_000, shortest])
    counts = np.array([3, 2, 2])
    assert sizes @ mixing.fit_budget(sizes, counts, 280_000) == 280_000


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 5_001)
    counts = 10**9 // np.arange(1, 5_001)
    budget = int(sizes @ counts) // 3
    selected = mixing.fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget and selected / counts == pytest.approx(
        1 / 3, abs=0.001
    )


@pytest.mark.parametrize("budget", [60_000, 10_050_000])
def test_budget_is_met_exactly_with_length_outlier(budget):
    sizes = np.array([10, 10**7])
    counts = np.array([10_000, 1])
    assert sizes @ mixing.fit_budget(sizes, counts, budget) == budget


def test_excess_from_capped_sources_is_redistributed(spark):
    # Initial targets are 50, 33.3 and 16.7. Capping "a" at 6 gives "b" 62.7, above its cap of 60.
    plan_df = build_mix_plan(
        spark, {"a": [2], "b": [5, 15], None: [1] * 78}, {"a": 3, "b": 2, None: 1}
    )
    assert collect_totals_by_source(plan_df) == {
        "a": (6, 6),
        "b": (60, 60),
        None: (34, 34),
    }
    assert mixing.replicate_rows(plan_df).count() == 3 + 6 + 34


def test_unweighted_and_empty_sources_with_unreachable_budget(spark):
    sizes = {
        "a": [3, 4],
        "blank": [0, None, -2],
        "zero": [5],
        "unlisted": [5],
        "null": [5],
    }
    plan_df = build_mix_plan(
        spark, sizes, {"a": 1, "blank": 1, "zero": 0, "null": None, "x": 9}, budget=100
    )
    assert set(rows_of(plan_df, "source", "target", "copies")) == {
        ("a", 21, 3),
        *((source, 0, 0) for source in sizes if source != "a"),
    }


def test_sampling_among_equal_lengths_depends_only_on_seed(spark, setting):
    def sample_doc_ids(seed: int) -> list[tuple]:
        plan_df = build_mix_plan(
            spark, {"a": [7] * 6_000}, {"a": 1}, budget=14_000, seed=seed
        )
        return rows_of(plan_df.filter("copies = 1"), "doc_id")

    baseline = sample_doc_ids(1)
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert len(baseline) == 2_000 and sample_doc_ids(1) == baseline
    assert 550 < len(set(baseline) & set(sample_doc_ids(2))) < 800


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    weights_df = mixing.cyclic_weights(odd_docs)
    assert rows_of(weights_df) == [(None, 1), ("", 1), ("books", 2), ("web", 3)]
    sized_df = odd_docs.withColumn("size", mixing.word_count("text"))
    plan_df = mixing.plan_mix(sized_df, weights_df, F.col("size"))
    sizes = [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS]
    assert rows_of(plan_df, "doc_id", "size") == sort_rows(sizes)
    assert collect_totals_by_source(plan_df) == {
        None: (3, 3),
        "": (15, 15),
        "web": (723, 723),
        "books": (300_327 - 741, 300_000),
    }
    empty_plan_df = mixing.plan_mix(
        no_docs, mixing.cyclic_weights(no_docs), mixing.word_count("text")
    )
    assert mixing.replicate_rows(empty_plan_df).collect() == []


def test_every_corpus_source_meets_its_target(spark, data_dir, corpus):
    mix_df = queries.source_mix(spark, data_dir).join(corpus, "doc_id")
    rows = mix_df.collect()
    assert len(rows) == corpus.count()
    assert all(
        row.size == len(words_of(row.text)) and row.taken <= 3 * row.size
        for row in rows
    )
    targets, totals = zip(*collect_totals_by_source(mix_df).values())
    assert totals == pytest.approx(targets, abs=0.5)
    sizes = sum((Counter({row.source: row.size}) for row in rows), Counter())
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))}
    capped = {}
    for _ in sizes:
        per_weight = (sizes.total() - sum(capped.values())) / sum(
            map(weights.get, sizes.keys() - capped)
        )
        capped = {
            source: 3 * size
            for source, size in sizes.items()
            if per_weight * weights[source] > 3 * size
        }
    expected = {
        source: per_weight * weight for source, weight in weights.items()
    } | capped
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert sum(targets) == pytest.approx(sizes.total())
