"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021).

1. Identical texts are deduplicated into one *node*. Nodes with too many unique shingles cannot
   reach the threshold and are pruned, which removes most of a typical corpus.
2. The remaining nodes are partitioned into size-bounded *blocks* by their first MinHash. Each task
   groups a block's similar sets and stores each group's union in a ``TokenGroupMatrix``.
3. Each block is probed by its own members and by a few representative nodes from other blocks. The
   resulting links form *clusters*, which span a family of near-duplicates across all its blocks.
4. Each node is then routed to every other block where its rarest shingles occur outside its cluster.

All links are found through the matrix, and no stage shuffles a row per candidate pair: a node is
sent once to a whole block, and a task returns only the resulting connectivity. Texts are identified
by 64-bit hashes, and shingles by hashes of at least 58 bits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import integer_divide
from caretally.llm.arrays import distinct, from_lists, mix64, select, to_lists
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.components import (
    LINKS_PER_TASK,
    LOOKUP_BYTES,
    connected_components,
    repartition_by_size,
    materialize_lookup,
    merge_roots,
    relabel,
)
from caretally.llm.staging import shuffle_file_cleanup
from caretally.llm.token_groups import TokenGroupMatrix, compute_min_hashes
from caretally.llm.words import SHINGLE_WORDS, hash_shingles
from caretally.operators.scaling import broadcast_if_small, materialize

# Target total weight per block. A set's weight is its token count plus a fixed overhead.
BLOCK_WEIGHT = 1 << 20
_SET_WEIGHT = 256
# LSH bands (MinHash pairs) per set. A block is probed by one representative node per band hash.
_NUM_BANDS = 8

_TOKENS_SCHEMA = "tokens array<long>"
_EDGES_SCHEMA = "node long, other long"
_LINKS_SCHEMA = f"{_EDGES_SCHEMA}, size long, other_size long, overlap long"


@dataclass(frozen=True)
class Similarity:
    """Link criterion: two texts' ``width``-word shingle sets must reach a Jaccard ``threshold``.

    A text with fewer words is a single shingle. Null texts and texts without words never link.
    """

    threshold: float = 0.75
    width: int = SHINGLE_WORDS

    def __post_init__(self):
        if not 0.0001 <= self.threshold <= 1:
            raise ValueError("The threshold must be from 0.0001 to 1.")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(
        self, overlap: Column | str, size: Column | str, other: Column | str
    ) -> Column:
        """Check in integer arithmetic whether this overlap and these sizes meet the threshold."""
        args = overlap, size, other
        overlap, size, other = (
            F.col(arg) if isinstance(arg, str) else arg for arg in args
        )
        numer, denom = self.ratio.as_integer_ratio()
        return (
            overlap.cast("long") * (numer + denom)
            >= (size + other).cast("long") * numer
        )

    def is_in_reach(self, overlap: Column | str, size: Column | str) -> Column:
        """Check whether a set of this size could meet the threshold with this overlap."""
        return self.is_reached(overlap, size, overlap)

    def room(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that links to one of this size with this overlap."""
        numer, denom = self.ratio.as_integer_ratio()
        return integer_divide(overlap.cast("long") * (numer + denom), numer) - size


class _Blocks(NamedTuple):
    """Shingle sets with ``weight`` and ``block`` columns, and the approximate block count."""

    members: DataFrame
    n_blocks: int


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's key, its ``n_shingles``, and the minimum key in its connected component.

    That key is the ``component_id``. Members of a cluster are already connected and are compared
    only within a block, so the cost is not quadratic in the number of near-duplicates.

    A row without shingles is a singleton component. Rows with a null key are included, but never
    supply the component ID. Duplicate rows each get a result, empty input gives empty output, and
    other columns are ignored.
    """
    rows = _assign_representatives(_prepare_texts(docs, text, key), similarity)
    return rows.select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.col("first.key").alias("component_id"),
    )


def jaccard_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    key: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from row keys to text IDs.

    Each link appears once as ``(left_id, right_id, overlap, similarity)``, with the smaller ID on
    the left. A text's ID is the minimum key among its exact duplicates. The second DataFrame has
    each row's key and ``text_id``. Edge cases are handled as in ``jaccard_components``. Note that
    n near-duplicates produce about n * n / 2 links; deduplication needs only the components.
    """
    with shuffle_file_cleanup(docs.sparkSession):
        rows, sets = _build_shingle_sets(_prepare_texts(docs, text, key), similarity)
        blocks = _blocks(sets)
        ranked = blocks.members.withColumns(
            dict.fromkeys(("cluster", "rank"), F.col("block"))
        )
        visits = _route_to_candidate_blocks(blocks._replace(members=ranked), similarity)
    links = _probe(
        blocks, visits, similarity, _emit_all_links, _LINKS_SCHEMA, by_members=True
    )
    ids = materialize(rows.groupBy("node").agg(F.min("key").alias("text_id")))
    pairs = links.join(ids, "node").join(ids.toDF("other", "other_id"), "other")
    pairs = pairs.select(
        F.least("text_id", "other_id").alias("left_id"),
        F.array_sort(F.array("text_id", "other_id"))[1].alias("right_id"),
        "overlap",
        F.expr("overlap / (size + other_size - overlap)").alias("similarity"),
    )
    text_id = F.when(F.col("size") > 0, F.col("text_id")).otherwise(F.col("key"))
    return pairs, rows.join(ids, "node").select(
        F.col("key").alias(key), text_id.alias("text_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep the row with the minimum key in each component, preserving all columns.

    Rows without shingles are retained. Rows with the same key and text are deduplicated.
    """
    texts = _prepare_texts(docs, text, key)
    identity = F.struct("key", "node").alias("identity")
    canonical = _assign_representatives(texts, similarity).filter(
        F.struct("key", "node") == F.col("first")
    )
    window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    row_num = F.row_number().over(window)
    deduped = (
        texts.select(identity, "row").withColumn("place", row_num).filter("place = 1")
    )
    return deduped.join(
        canonical.select(identity).distinct(), "identity", "semi"
    ).select("row.*")


def _prepare_texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(
        named(key).alias("key"),
        F.xxhash64(named(text).cast("string")).alias("node"),
        as_utf8_text(text).alias("text"),
        F.struct("*").alias("row"),
    )


def _assign_representatives(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(key, node, size)`` per row, with its component's representative in ``first``."""
    with shuffle_file_cleanup(texts.sparkSession):
        rows, sets = _build_shingle_sets(texts, similarity)
        blocks = _blocks(sets)
        clusters = _merge_clusters(
            blocks, _introductions(blocks), similarity, by_members=True
        )
        blocks = _rank_by_cluster_size(blocks, clusters)
        merged = _merge_clusters(
            blocks,
            _route_to_candidate_blocks(blocks, similarity),
            similarity,
            by_members=False,
        )
    rows = relabel(rows.withColumn("component", F.col("node")), clusters, "component")
    rows = materialize(relabel(rows, merged, "component"))

    identity = F.struct("key", "node")
    representative = F.min_by(identity, F.struct(F.col("key").isNull(), identity))
    canonical = materialize_lookup(
        rows.filter("size > 0")
        .groupBy("component")
        .agg(representative.alias("first"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1"),
        rows.count() // LINKS_PER_TASK,
    )
    return rows.join(canonical, "component", "left").withColumn(
        "first", F.coalesce("first", identity)
    )


def _build_shingle_sets(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, node, size)`` for every row, and the shingle sets of the candidate nodes.

    Each set retains only the ``tokens`` shared with another node, ordered rarest first.
    """
    width = similarity.width

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        tokens, offsets, _ = distinct(*hash_shingles(batch, width))
        return [to_lists(tokens.view(np.int64), offsets)]

    rows, candidates = _prefilter_candidates(texts, similarity)
    candidate_texts = (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .join(candidates, "node", "semi")
    )
    full_sets = materialize(
        map_column(
            candidate_texts, F.col("text"), compute_shingles, _TOKENS_SCHEMA, ["node"]
        )
    )

    postings = full_sets.select(
        "node", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    # Store log2 of the token's frequency in the top bits so that numeric order is rarest first.
    frequency_bits = F.shiftleft(F.least(F.floor(F.log2("count")), F.lit(31)), 58)
    ranked = frequency_bits.bitwiseOR(F.shiftrightunsigned("token", 6)).alias("ranked")
    shared_tokens = (
        postings.groupBy("token").count().filter("count > 1").select("*", ranked)
    )
    sets = (
        postings.join(broadcast_if_small(shared_tokens, LOOKUP_BYTES), "token")
        .groupBy("node", "size")
        .agg(
            F.collect_list("ranked").alias("tokens"),
            F.expr("sum(count) / size AS typicality"),
        )
        .filter(similarity.is_in_reach(F.size("tokens"), "size"))
    )
    schema = f"{_TOKENS_SCHEMA}, family long, bands array<long>"
    return rows, materialize(
        map_column(sets, F.col("tokens"), _compute_lsh_bands, schema, sets.columns)
    )


def _prefilter_candidates(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, node, size)`` for every row, and the nodes with few enough unique shingles.

    At most ``1 - threshold`` of a linked node's shingles can be unique to it. Counting them in 1.5
    times that fraction of the hash space prunes unrelated texts without false negatives.
    """
    sample_fraction = 1.5 * (1 - min(similarity.threshold, 0.95))
    width = similarity.width
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.Array) -> list:
        tokens, offsets, _ = distinct(*hash_shingles(batch, width))
        sampled = select(tokens.view(np.int64), offsets, tokens <= np.uint64(max_hash))
        return [np.diff(offsets), to_lists(*sampled)]

    schema = f"size long, {_TOKENS_SCHEMA}"
    rows = materialize(
        map_column(texts, F.col("text"), sample_shingles, schema, ["key", "node"])
    )
    unique_tokens = (
        rows.select("node", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter(F.col("node") == F.col("last"))
    )
    candidates = (
        rows.select("node", "size", F.lit(0).alias("lonely"))
        .union(unique_tokens.select("node", F.lit(0), F.lit(1)))
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            (F.max("size") - F.sum("lonely")).alias("others"),
        )
        .filter((F.col("size") > 0) & similarity.is_in_reach("others", "size"))
    )
    return rows.drop("tokens"), broadcast_if_small(
        candidates.select("node"), LOOKUP_BYTES
    )


def _compute_lsh_bands(sets: pa.Array) -> list:
    """Sort each set, derive its family from the first MinHash, and hash MinHash pairs to bands."""
    tokens, offsets, _ = distinct(*from_lists(sets))
    left_hashes, right_hashes = np.hsplit(
        compute_min_hashes(tokens, offsets, 2 * _NUM_BANDS), 2
    )
    bands = (mix64(left_hashes) + right_hashes).ravel().view(np.int64)
    family = mix64(left_hashes[:, 0]).view(np.int64)
    return [
        to_lists(tokens, offsets),
        family,
        to_lists(bands, _NUM_BANDS * np.arange(len(offsets))),
    ]


def _blocks(sets: DataFrame) -> _Blocks:
    """Hash small families into shared blocks, and salt large ones across dedicated blocks."""
    sets = sets.withColumns(
        {"weight": F.size("tokens") + _SET_WEIGHT, "cluster": F.col("node")}
    )
    families = sets.groupBy("family").agg(
        (F.sum("weight") / BLOCK_WEIGHT).alias("fills")
    )
    fill_ratio = F.col("fills")
    is_large = F.col("fills") > 0.5
    totals = families.agg(
        F.sum(fill_ratio), F.sum(F.when(~is_large, fill_ratio))
    ).first()
    n_blocks, n_shared = (1 + int(total or 0) for total in totals)
    salted_block = F.when(
        is_large, F.xxhash64("family", F.pmod("node", F.ceil(fill_ratio)))
    )
    members = sets.join(
        materialize_lookup(families.filter(is_large), n_blocks), "family", "left"
    )
    block = F.coalesce(salted_block, F.pmod("family", F.lit(n_shared)))
    return _Blocks(members.withColumn("block", block), n_blocks)


def _introductions(blocks: _Blocks) -> DataFrame:
    """Route each band's representative node to the other blocks that contain that band.

    The representative is the node with the most frequent shingles, such as the original of many
    edited copies. This is only an optimization and does not affect the result.
    """
    best = F.max(F.struct("typicality", "node", "weight", "block")).alias("best")
    best_per_block = (
        blocks.members.withColumn("band", F.explode("bands"))
        .groupBy("band", "block")
        .agg(best)
    )
    with_leader = best_per_block.withColumn(
        "leader", F.max("best").over(Window.partitionBy("band"))
    )
    visits = with_leader.filter("leader.block != block").select(
        "leader.node", "leader.weight", "block"
    )
    return materialize_lookup(visits.distinct(), blocks.n_blocks)


def _rank_by_cluster_size(blocks: _Blocks, clusters: DataFrame) -> _Blocks:
    """Assign each set its ``cluster`` and a ``rank`` that routes small clusters to large ones."""
    members = relabel(blocks.members, clusters, "cluster")
    weights = members.groupBy("cluster").agg(F.sum("weight").alias("total"))
    large_clusters = materialize_lookup(
        weights.filter(F.col("total") > BLOCK_WEIGHT / 8), blocks.n_blocks
    )
    members = members.join(large_clusters, "cluster", "left")
    # Rank sets in small clusters by block so that each block pair is probed in one direction only.
    rank = F.struct("total", F.when(F.col("total").isNull(), F.col("block")), "cluster")
    return blocks._replace(members=members.withColumn("rank", rank))


def _route_to_candidate_blocks(blocks: _Blocks, similarity: Similarity) -> DataFrame:
    """Route each node to every other block that may contain a higher-ranked match.

    Uses prefix filtering: the position of the rarest token two sets share bounds their overlap.
    That bound gives each set a maximum match size (``room``), which the other must not exceed.
    """
    members, n_blocks = blocks
    max_overlap = F.col("n") - F.col("pos")
    postings = (
        members.withColumn("n", F.size("tokens"))
        .select("*", F.posexplode("tokens").alias("pos", "token"))
        .filter(similarity.is_in_reach(max_overlap, "size"))
        .withColumn("room", similarity.room(max_overlap, F.col("size")))
        .select("token", "node", "weight", "size", "room", "block", "cluster", "rank")
    )
    is_spanning = (F.min("cluster") < F.max("cluster")) & (
        F.min("block") < F.max("block")
    )
    spanning_tokens = (
        postings.groupBy("token")
        .agg(is_spanning.alias("is_spread"))
        .filter("is_spread")
    )
    postings = materialize(
        postings.join(materialize_lookup(spanning_tokens, n_blocks), "token", "semi")
    )

    def aggregate_bounds(*group_cols: str) -> DataFrame:
        aggs = F.max("rank"), F.min("size"), F.max("room")
        bounds = (
            postings.groupBy(*group_cols)
            .agg(*aggs)
            .toDF(*group_cols, "top", "least", "most")
        )
        return materialize_lookup(bounds, n_blocks)

    # Filter by token before joining blocks, to avoid joining a large cluster to all its own blocks.
    in_bounds = "rank < top AND least <= room AND size <= most"
    candidates = (
        postings.join(aggregate_bounds("token"), "token")
        .filter(in_bounds)
        .select(*postings.columns)
    )
    joined = candidates.withColumnRenamed("block", "home").join(
        aggregate_bounds("token", "block"), "token"
    )
    visits = (
        joined.filter(in_bounds)
        .filter("home != block")
        .select("node", "weight", "block")
    )
    return broadcast_if_small(visits.distinct(), LOOKUP_BYTES)


def _merge_clusters(
    blocks: _Blocks, visits: DataFrame, similarity: Similarity, by_members: bool
) -> DataFrame:
    """Probe the blocks with ``visits`` and return the connected components of linked clusters."""
    edges = _probe(
        blocks, visits, similarity, _emit_cluster_edges, _EDGES_SCHEMA, by_members
    )
    return connected_components(edges)


def _probe(
    blocks: _Blocks,
    visits: DataFrame,
    similarity: Similarity,
    report: Callable[[TokenGroupMatrix, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    by_members: bool,
) -> DataFrame:
    """Probe each block's matrix with the nodes routed to it, and its members if ``by_members``.

    Blocks with many queries are salted and replicated, so no task holds over two blocks of data.
    """
    members, n_blocks = blocks
    n_salts = F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_shifts")
    salt_counts = materialize_lookup(visits.groupBy("block").agg(n_salts), n_blocks)
    n_tasks = n_blocks + (salt_counts.agg(F.sum("n_shifts")).first()[0] or 0)

    salt = F.col("shift")
    set_cols = ["node", "cluster", F.col("size").cast("long"), "tokens"]
    probe_side = (
        members.select(*set_cols).join(visits, "node").join(salt_counts, "block")
    )
    probe_side = probe_side.select(
        *set_cols, "block", F.pmod("node", "n_shifts"), F.lit(False), F.lit(True)
    )
    build_side = (
        members.join(salt_counts, "block", "left" if by_members else "inner")
        .fillna(1, "n_shifts")
        .select(
            *set_cols,
            "block",
            F.explode(F.expr("sequence(0, n_shifts - 1)")).alias("shift"),
        )
        .withColumns(
            {"is_member": F.lit(True), "is_query": (salt == 0) & F.lit(by_members)}
        )
    )
    threshold = similarity.ratio

    def probe_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        matrix = TokenGroupMatrix(rows.filter(rows["is_member"]), threshold)
        yield from report(matrix, rows.filter(rows["is_query"]))

    results = (
        build_side.union(probe_side)
        .groupBy("block", "shift")
        .applyInArrow(probe_block, schema)
    )
    return repartition_by_size(results, n_tasks)


def _emit_cluster_edges(
    matrix: TokenGroupMatrix, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Merge linked clusters and emit one edge from each non-root cluster to its root."""
    endpoints = np.concatenate([queries["cluster"], matrix.members["cluster"]])
    clusters, cluster_idx = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(clusters))
    for query_idx, member_idx, _ in matrix.links(queries):
        roots = merge_roots(
            roots, cluster_idx[np.stack([query_idx, len(queries) + member_idx])]
        )
    edges = pa.record_batch({"node": clusters, "other": clusters[roots]})
    yield edges.filter(pc.not_equal(*edges.columns))


def _emit_all_links(
    matrix: TokenGroupMatrix, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit every link. Member pairs match in both directions, so only the larger node emits."""
    nodes, sizes, is_member = (
        np.asarray(queries[name]) for name in ("node", "size", "is_member")
    )
    member_nodes, member_sizes = (
        np.asarray(matrix.members[name]) for name in ("node", "size")
    )
    for query_idx, member_idx, overlaps in matrix.links(queries):
        endpoints = {"node": nodes[query_idx], "other": member_nodes[member_idx]}
        metrics = {
            "size": sizes[query_idx],
            "other_size": member_sizes[member_idx],
            "overlap": overlaps,
        }
        should_emit = ~is_member[query_idx] | (endpoints["node"] > endpoints["other"])
        yield pa.record_batch(endpoints | metrics).filter(should_emit)
