"""Tests for the prefix trie against brute-force enumeration. All chat turns are synthetic."""

import hashlib
from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from caretally.llm import prefix_trie
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves, saved_tokens = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_node(prefix: tuple, conv_ids: list[int]) -> tuple:
        ending_ids = ",".join(
            str(n) for n in conv_ids if len(conversations[n]) == len(prefix)
        )
        position = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (
            len(conv_ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
        )
        return (*position, *counts, hashlib.sha256(ending_ids.encode()).hexdigest())

    return sort_rows(build_node(*entry) for entry in ids_by_prefix.items())


def collect_trie_nodes(trie: prefix_trie.PrefixTrie) -> list[tuple]:
    return rows_of(prefix_trie.with_ending_digests(trie).drop("node", "parent"))


def generate_branching_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a prefix of an earlier one with random turns."""
    rng = Random(seed)
    choices = list(product(("user", "use"), ("", "r", "é\N{GRINNING FACE}")))
    conversations = {0: rng.choices(choices, k=40)}
    for conv_id in rng.sample(range(-300, 300), 80):
        base = rng.choice(list(conversations.values()))
        suffix = rng.choices(choices, k=rng.choice([0, 0, 1, 7]))
        conversations[conv_id] = base[: rng.randint(1, len(base) + 5)] + suffix
    return conversations


@pytest.mark.parametrize("band_height", [3, 16, 1_000])
def test_subtree_totals_match_brute_force_for_any_band_height(
    spark, monkeypatch, band_height
):
    monkeypatch.setattr(prefix_trie, "RANGE_BITS", 3)
    conversations = generate_branching_conversations(band_height)
    rows = [
        (c, 3 * n - 9, *turn)
        for c, conv in conversations.items()
        for n, turn in enumerate(conv)
    ]
    turns = spark.createDataFrame(Random(0).sample(rows, len(rows)), TURNS_SCHEMA)
    trie = prefix_trie.build_prefix_trie(turns, band_height=band_height)
    assert collect_trie_nodes(trie) == brute_force_nodes(conversations)


def test_long_conversations_need_few_rollup_rounds(spark, monkeypatch):
    roll_up, depths = prefix_trie._rolled_up, []

    def roll_up_spy(*args):
        depths.append(args[-1])
        return roll_up(*args)

    monkeypatch.setattr(prefix_trie, "_rolled_up", roll_up_spy)
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'u' AS role",
        "if(id = 30001, '', 'ab') AS text",
    )
    nodes = prefix_trie.build_prefix_trie(turns, band_height=32).nodes
    shared_nodes = rows_of(
        nodes.filter("n_convs = 2"), "depth", "n_leaves", "saved_tokens"
    )
    assert shared_nodes == [(n, 2, 2 * (15_001 - max(n, 1))) for n in range(15_001)]
    assert nodes.count() == 25_001 and depths == [20_000, 625, 19]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", LONG_TEXT),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 2**62, "user", LONG_TEXT),
        (3, 0, "", None),
        (3, 1, "user", f"{LONG_TEXT}!"),
        (4, 0, "a", "b"),
        (4, 0, "a", "b"),
        (5, 7, "a", "b"),
        (6, 0, "x", "tie"),
        (6, 0, "y", "tie"),
        (7, 1, "y", "tie"),
        (7, 1, "x", "tie"),
        (None, 0, "user", "lost"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).withColumn("depth", F.lit(""))
    ids_df = spark.createDataFrame([(10,), (9,), (9,), (1,), (None,)], "conv_id long")
    shared = [("", ""), ("user", LONG_TEXT)]
    tied = [("x", "tie"), ("y", "tie")]
    expected = {1: shared, 2: shared, 3: [("", ""), ("user", f"{LONG_TEXT}!")]}
    expected |= {4: [("a", "b")] * 2, 5: [("a", "b")], 6: tied, 7: tied, 9: [], 10: []}
    assert collect_trie_nodes(
        prefix_trie.build_prefix_trie(turns, ids_df)
    ) == brute_force_nodes(expected)


def test_empty_input_has_no_root_and_band_height_one_is_rejected(spark):
    turns = spark.createDataFrame([], TURNS_SCHEMA)
    assert collect_trie_nodes(prefix_trie.build_prefix_trie(turns)) == []
    with pytest.raises(ValueError, match="at least two"):
        prefix_trie.build_prefix_trie(turns, band_height=1)
