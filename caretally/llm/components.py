"""Connected components for graphs of any size, using iterative per-partition contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import mix64
from caretally.operators.scaling import broadcast_if_small, materialize

# Maximum number of edges that a task contracts at once.
LINKS_PER_TASK = 1_000_000

# Several lookup tables are held at once, so each gets a small share of the broadcast memory.
LOOKUP_BYTES = 16 * 1024 * 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(node, other)`` edges with a representative node as ``component``.

    Edges are partitioned by node, and Spark splits partitions skewed by high-degree nodes. Each task
    labels its local components with their lowest-hash node. A node in several local components
    connects their labels, forming a smaller graph for the next iteration. The result is
    materialized with ``materialize_lookup``.
    """
    levels = []
    n_partitions = 0
    edges = materialize(edges.select("node", "other"))
    while n_edges := edges.count():
        n_partitions = max(n_partitions, n_edges // LINKS_PER_TASK)
        grouped_by_node = _find_local_components(
            edges, n_edges, seed=len(levels)
        ).groupBy("node")
        local_labels = F.collect_set("piece").alias("names")
        levels.append(
            materialize_lookup(
                grouped_by_node.agg(F.min("piece").alias("component"), local_labels),
                n_partitions,
            )
        )
        edges = levels[-1].select("component", F.explode("names")).toDF("node", "other")
        edges = edges.filter(F.col("node") != F.col("other"))
    components = (
        levels.pop().drop("names")
        if levels
        else edges.limit(0).toDF("node", "component")
    )
    for level in reversed(levels):
        components = materialize_lookup(
            relabel(level.drop("names"), components, "component"), n_partitions
        )
    return components


def repartition_by_size(df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce to the size-based ``n_partitions`` or the default parallelism, whichever is larger.

    Narrow numeric rows need far fewer partitions than the text data the shuffle is sized for.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, n_partitions)
    )


def materialize_lookup(df: DataFrame, n_partitions: int) -> DataFrame:
    """Apply ``repartition_by_size`` and materialize a lookup table with few rows per join key.

    Small tables are broadcast. For larger ones, materializing lets Spark split skewed join keys.
    """
    return broadcast_if_small(repartition_by_size(df, n_partitions), LOOKUP_BYTES)


def relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmatched nodes unchanged."""
    lookup_df = components.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root (its smallest connected node) after adding a 2 x N array of edges."""
    edges = roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    return roots


def _find_local_components(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return ``(node, piece)`` rows with a node's local component in each task where it has edges."""
    max_buffered_rows = 2 * LINKS_PER_TASK

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_rows:
                yield _contract_edges(pa.Table.from_batches(buffer), seed)
                buffer = []
        if buffer:
            yield _contract_edges(pa.Table.from_batches(buffer), seed)

    symmetric_edges = edges.union(edges.select("other", "node")).hint(
        "rebalance", "node"
    )
    partitioned_edges = symmetric_edges.coalesce(1 + n_edges // LINKS_PER_TASK)
    return partitioned_edges.mapInArrow(contract_partition, "node long, piece long")


def _contract_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
    _, first_idx, local_ids = np.unique(hashes, return_index=True, return_inverse=True)
    roots = merge_roots(np.arange(len(first_idx)), local_ids.reshape(2, -1))
    return pa.record_batch(
        {"node": endpoints[first_idx], "piece": endpoints[first_idx][roots]}
    )
