"""Builds a prefix trie of conversation turns and computes the savings from prefix sharing.

A node's ID is a 128-bit hash of its prefix: the XOR of one hash per turn and depth. All nodes can
therefore be derived from one cumulative XOR and one aggregation, without shuffling any text.

Subtree totals are rolled up in depth bands. A node contributes only to the ancestors within its
band. The band roots form a much shallower trie, which is rolled up recursively, and each root's
final total is then propagated to the band above it. The fan-out per row is bounded by the band
height, and the number of rounds is the logarithm of the depth to that base.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, chain, groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import integer_divide
from caretally.llm.staging import shuffle_file_cleanup
from caretally.operators.scaling import materialize

# A window partition or collected list spans at most 2 ** RANGE_BITS consecutive turn numbers or IDs.
RANGE_BITS = 12
# Number of salt values for the child-to-parent join, to limit skew from nodes with many children.
_NUM_SALTS = 4_096
_DIGEST_BATCH_SIZE = 10_000

_HASH_COLUMNS = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """One row per trie node, and each conversation's terminal node as ``(conv_id, node)``."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, band_height: int = 16
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows.

    Each distinct prefix of turns is a node, and the conversations that share it are its members.
    The root is the empty prefix and contains every conversation, including those that have no
    turns and appear only in ``conversations``. Each node has these columns:

    - ``node`` and ``parent``: the hashes of the node and its parent (null for the root)
    - ``conv_id`` and ``parent_conv_id``: the minimum member ID of the node and of its parent
    - ``depth``: the prefix length, counted in turns from the start of ``conv_id``
    - ``n_convs`` and ``n_children``: the member and child counts
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself
    - ``saved_tokens``: the code points saved in its subtree by storing each node's text once

    A null ``turn`` sorts first, and ties on turn number are broken by hash. A null role or text is
    treated as empty, and texts are compared in full regardless of length. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored. With no
    conversations, the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two nodes high.")
    with shuffle_file_cleanup(turns.sparkSession):
        steps = materialize(_steps(turns, conversations))
        member_aggs = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
        nodes = steps.groupBy("node", "parent", "depth", "n_chars").agg(*member_aggs)
        nodes = materialize(
            nodes.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(_NUM_SALTS)))
        )
        child_stats = nodes.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children"), F.collect_set("salt").alias("salts")
        )
        nodes = materialize(
            nodes.join(child_stats, "node", "left").fillna(0, "n_children")
        )
        node_metrics = {
            "n_leaves": (F.col("n_children") == 0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
        }
        max_depth = nodes.agg(F.max("depth")).first()[0] or 0
        totals = _rolled_up(
            nodes.withColumns(node_metrics), steps, band_height, max_depth
        )

    parents = nodes.select("node", F.explode("salts"), "conv_id")
    enriched_nodes = (
        nodes.join(
            parents.toDF("parent", "salt", "parent_conv_id"), ["parent", "salt"], "left"
        )
        .join(totals.select("node", *_TOTAL_COLUMNS), "node")
        .select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_TOTAL_COLUMNS,
        )
    )
    terminal_nodes = steps.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("node")
    )
    return PrefixTrie(enriched_nodes, terminal_nodes)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations ending at each node.

    The digest covers their IDs, sorted ascending and comma-separated. ID ranges are sorted and
    serialized in parallel. SHA-256 is sequential, so each node's IDs then stream through one task.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    id_range = F.shiftright("conv_id", RANGE_BITS).alias("range")
    chunks = trie.endings.groupBy("node", id_range).agg(ids.alias("ids"))
    sorted_chunks = (
        chunks.repartition("node").sortWithinPartitions("node", "range").drop("range")
    )
    digests = sorted_chunks.mapInArrow(
        _compute_digests, "node binary, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, "node", "left").fillna(empty_digest, "ends_sha256")


def with_depths(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``depth``, a 1-based row number per conversation, by ``turn`` then ``tiebreakers``."""
    return _with_running_totals(
        turns, ["turn", *tiebreakers], {"depth": F.lit(1)}, F.sum, add
    )


def _with_running_totals(
    turns: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals per conversation, partitioning by turn range to limit skew."""
    keys = ["conv_id", "range"]
    start = Window.unboundedPreceding
    turn_range = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), RANGE_BITS), F.lit(-(2**63))
    )
    turns = turns.withColumn("range", turn_range)
    prior_window = Window.partitionBy("conv_id").orderBy("range").rowsBetween(start, -1)
    prior_totals = (
        turns.groupBy(*keys)
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            *(
                agg_fn(F.col(name)).over(prior_window).alias(f"{name}_before")
                for name in values
            ),
        )
        .dropna()
    )
    range_window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(start, 0)
    running_totals = {
        name: merge_fn(F.col(name), F.zeroifnull(f"{name}_before")) for name in values
    }
    return (
        turns.withColumns(
            {name: agg_fn(value).over(range_window) for name, value in values.items()}
        )
        .join(prior_totals, keys, "left")
        .withColumns(running_totals)
        .drop(*prior_totals.columns[1:])
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's path through the trie: one ``node`` per ``depth``, from 0."""
    conv_id = F.col("conv_id").cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    hashes = [
        F.xxhash64(F.lit(half), role, text).alias(f"own_{half}")
        for half in _HASH_COLUMNS
    ]
    hashed_turns = turns.select(
        conv_id, "turn", F.length(text).alias("n_chars"), *hashes
    )
    hashed_turns = materialize(hashed_turns.dropna(subset="conv_id"))

    terms = {half: F.xxhash64(f"own_{half}", "depth") for half in _HASH_COLUMNS}
    ranked_turns = with_depths(hashed_turns, [f"own_{half}" for half in _HASH_COLUMNS])
    steps = _with_running_totals(
        ranked_turns, ["depth"], terms, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    steps = steps.select(
        "conv_id",
        "depth",
        "n_chars",
        _hash_to_node_id([F.col(half) for half in _HASH_COLUMNS]).alias("node"),
        _hash_to_node_id(
            [F.col(half).bitwiseXOR(term) for half, term in terms.items()]
        ).alias("parent"),
    )
    all_conv_ids = hashed_turns.select(conv_id)
    if conversations is not None:
        all_conv_ids = all_conv_ids.union(conversations.select(conv_id).dropna())
    zero = F.lit(0)
    roots = all_conv_ids.distinct().select(
        "conv_id", zero, zero, _hash_to_node_id([zero, zero]), F.lit(None)
    )
    return steps.union(roots)


def _hash_to_node_id(halves: Sequence[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _rolled_up(
    nodes: DataFrame, steps: DataFrame, height: int, deepest: int
) -> DataFrame:
    """Sum the metrics over each node's subtree, looking up ancestors in ``steps`` by ``conv_id``."""
    depth = F.col("depth")
    band_offset = F.col("depth") % height
    band = integer_divide(depth, height)
    sorted_path = F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("chain")
    band_paths = steps.groupBy("conv_id", band.alias("band")).agg(sorted_path)

    def explode_to_ancestors(df: DataFrame) -> DataFrame:
        ancestors = F.slice("chain", 1, (band_offset + 1).cast("int"))
        joined_df = df.withColumn("band", band).join(band_paths, ["conv_id", "band"])
        return joined_df.select(F.inline(ancestors), "conv_id", *_TOTAL_COLUMNS)

    def sum_by_node(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        totals = df.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"), *sums
        )
        return materialize(totals)

    def select_band_roots(df: DataFrame) -> DataFrame:
        return df.filter(band_offset == 0).withColumn("depth", band)

    band_totals = sum_by_node(explode_to_ancestors(nodes))
    if deepest < height:
        return band_totals
    root_totals = _rolled_up(
        select_band_roots(band_totals),
        select_band_roots(steps),
        height,
        deepest // height,
    )
    parent_contributions = root_totals.filter(depth > 0).withColumn(
        "depth", depth * height - 1
    )
    return sum_by_node(band_totals.union(explode_to_ancestors(parent_contributions)))


def _compute_digests(batches):
    def hash_chunks(chunks) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    results = (
        (node, hash_chunks(chunks)) for node, chunks in groupby(rows, key=itemgetter(0))
    )
    for result_batch in batched(results, _DIGEST_BATCH_SIZE):
        yield pa.record_batch(
            [list(column) for column in zip(*result_batch)], ["node", "ends_sha256"]
        )
