"""Test the Jaccard similarity join and its connected components against all-pairs comparison."""

import math
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from caretally.llm import components, jaccard, queries
from caretally.llm.token_groups import TokenGroupMatrix
from caretally.operators import scaling
from tests.comparing import rows_of
from tests.llm.corpora import LONG_TEXT, documents, edited, generate_text, shingles_of


def brute_force_similar_pairs(
    texts, similarity=jaccard.Similarity()
) -> dict[tuple[int, int], int]:
    shingle_sets = [shingles_of(text, similarity.width) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    return {
        (left_id, right_id): overlap
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right)) and overlap >= threshold * len(left | right)
    }


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_components(texts, similarity=jaccard.Similarity()) -> list[tuple]:
    labels = label_connected_components(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    sizes = [len(shingles_of(text, similarity.width)) for text in texts]
    return list(zip(range(len(texts)), sizes, labels))


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate near-threshold clusters, edit chains, shared passages and very short texts."""
    rng = Random(seed)
    passage = generate_text(60, -1)
    texts = set()
    for cluster in range(12):
        text = base = generate_text(rng.randint(8, 150), 100 * seed + cluster)
        for _ in range(12):
            texts |= {
                edited(base, rng.randint(0, 5), rng),
                text := edited(text, 2, rng),
            }
    texts |= {
        f"{passage} {generate_text(rng.randint(0, 25), 1_000 + n)}" for n in range(60)
    }
    texts |= {" ".join(rng.choices("aAb", k=rng.randint(1, 9))) for _ in range(80)}
    return rng.sample(sorted(texts), len(texts))


def generate_templated_texts(count: int) -> list[str]:
    """Build each text from 8 of 30 passages, so texts overlap but rarely reach the threshold."""
    rng = Random(0)
    passages = [generate_text(40, seed) for seed in range(30)]
    return [" ".join(rng.sample(passages, 8)) for _ in range(count)]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 2_000)


@pytest.fixture
def n_visits(monkeypatch):
    original_probe, counts = jaccard._probe, []

    def counting_probe(blocks_df, probes_df, *args):
        counts.append(probes_df.count())
        return original_probe(blocks_df, probes_df, *args)

    monkeypatch.setattr(jaccard, "_probe", counting_probe)
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 50_000)
    return counts


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("settings", [(0.75, 5), (0.3, 2), (1, 3)], ids=str)
def test_components_match_brute_force(spark, settings):
    texts = generate_overlapping_texts(settings[1])
    similarity = jaccard.Similarity(*settings)
    result_df = jaccard.jaccard_components(documents(spark, texts), similarity)
    assert rows_of(result_df) == brute_force_components(texts, similarity)


@pytest.mark.usefixtures("small_blocks")
def test_finds_all_edges_without_initial_candidates_or_broadcasts(
    spark, monkeypatch, setting
):
    empty_df = spark.createDataFrame([], "node long, weight int, block long")
    monkeypatch.setattr(jaccard, "_introductions", lambda _: empty_df)
    monkeypatch.setattr(scaling, "_FIXED_FIELD_BYTES", scaling.MAX_BROADCAST_BYTES + 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = generate_overlapping_texts(7)
    assert rows_of(
        jaccard.jaccard_components(documents(spark, texts))
    ) == brute_force_components(texts)


@pytest.mark.usefixtures("small_blocks")
def test_edges_match_brute_force_without_expanding_exact_duplicates(spark):
    texts = generate_overlapping_texts(8)
    edges_df, members_df = jaccard.jaccard_links(
        documents(spark, [*texts, texts[3], None, None])
    )
    expected = [
        (*pair, overlap) for pair, overlap in brute_force_similar_pairs(texts).items()
    ]
    assert (
        len(expected) > 500
        and rows_of(edges_df, "left_id", "right_id", "overlap") == expected
    )
    text_ids = [*range(len(texts)), 3, len(texts) + 1, len(texts) + 2]
    assert rows_of(members_df) == list(enumerate(text_ids))


def test_threshold_is_inclusive_and_long_text_is_not_truncated(spark):
    half = len(LONG_TEXT) // 2
    texts = [
        "a b c d e f g h",
        "A B C D E F G",
        "p q r s t u v",
        "p q r s t u",
        "É",
        "é",
    ]
    texts += [
        LONG_TEXT,
        f"{LONG_TEXT} and more",
        LONG_TEXT[:half] + generate_text(100_000, 1),
    ]
    actual = rows_of(jaccard.jaccard_components(documents(spark, texts)))
    assert [component for _, _, component in actual] == [0, 0, 2, 3, 4, 5, 6, 6, 8]


def test_large_near_threshold_cluster_avoids_all_pairs_comparison(spark, n_visits):
    rng, base = Random(0), generate_text(150, 0)
    texts = [edited(base, rng.randint(0, 12), rng) for _ in range(1_000)]
    assert rows_of(
        jaccard.jaccard_components(documents(spark, texts))
    ) == brute_force_components(texts)
    assert sum(n_visits) < math.comb(len(texts), 2) / 100


def test_templated_texts_are_probed_per_block_not_per_pair(spark, n_visits):
    texts = generate_templated_texts(600)
    texts += [" ".join(text.split()[40:]) for text in texts[:50]]
    assert rows_of(
        jaccard.jaccard_components(documents(spark, texts))
    ) == brute_force_components(texts)
    assert sum(n_visits) < math.comb(len(texts), 2) / 50


def test_similar_sets_below_threshold_share_groups():
    texts = generate_templated_texts(500)
    token_sets = [[hash(shingle) for shingle in shingles_of(text)] for text in texts]
    members = pa.record_batch(
        {"size": [len(tokens) for tokens in token_sets], "tokens": token_sets}
    )
    matrix = TokenGroupMatrix(members, Fraction(3, 4))
    n_edges = sum(len(overlaps) for _, _, overlaps in matrix.links(members))
    assert not brute_force_similar_pairs(texts) and n_edges == len(texts) > 3 * len(
        matrix.groups
    )


def test_edge_case_rows(odd_docs):
    actual = rows_of(jaccard.jaccard_components(odd_docs))
    assert [
        (doc_id, component) for doc_id, _, component in actual if doc_id != component
    ] == [(7, 6)]
    sizes = [len(shingles_of(text)) for _, text in rows_of(odd_docs, "doc_id", "text")]
    assert [size for _, size, _ in actual] == sizes
    expected_df = odd_docs.filter("doc_id IS DISTINCT FROM 7").distinct()
    assert rows_of(jaccard.drop_near_duplicates(odd_docs)) == rows_of(expected_df)


def test_empty_input(no_docs):
    assert jaccard.jaccard_components(no_docs).collect() == []
    assert jaccard.drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("per_task", [200, 10**6])
def test_components_of_path_star_and_random_graphs(
    spark, monkeypatch, setting, per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    edges = [(n, n + 1) for n in range(2_000)] + [
        (2_500, n) for n in range(2_100, 2_600)
    ]
    edges += [
        (rng.randrange(2_600, 3_000), rng.randrange(2_600, 3_000)) for _ in range(250)
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    actual = rows_of(components.connected_components(edges_df))
    labels = label_connected_components(3_000, edges)
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(labels[node] == labels[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        {labels[node] for node, _ in actual}
    )


def test_corpus_components_match_brute_force(spark, data_dir, corpus):
    ids, texts = zip(*rows_of(corpus, "doc_id", "text"))
    expected = [
        (ids[n], size, ids[component])
        for n, size, component in brute_force_components(texts)
    ]
    assert rows_of(queries.near_duplicate_components(spark, data_dir)) == expected
