"""Align two tokenizers over a corpus, for cross-tokenizer distillation or vocabulary transfer.

Texts are tokenized once and never shuffled. Each text's distinct pairs of linked token ids are
staged, and the corpus-level counts have at most one row per pair.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.arrays import segment_sums, to_lists, weighted_distinct
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.staging import stage_as_parquet, get_hot_keys
from caretally.llm.tokenizer_pair import AlignmentGroups, TokenizerPair
from caretally.operators.scaling import materialize

# Larger chunks of text have a lower proportion of distinct words.
_CHUNK_BYTES = 32 << 20

_METRIC_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


class LinkStatistics(NamedTuple):
    """Per-document metrics, and ``(a_id, b_id, n_docs, is_best)`` for each linked id pair."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of every row, with both tokenizations of its full text.

    The first alignment group pairs the first ``a_sizes[0]`` of ``a_ids`` with the first
    ``b_sizes[0]`` of ``b_ids``, which span the same bytes, and so on. Null or empty texts, and texts
    whose bytes a tokenizer alters, get four empty lists. Duplicate rows are each aligned, empty
    input gives empty output, and ``keep`` columns that clash with the four new names are replaced.
    """

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        chunks = (
            [to_lists(*column) for column in chunk] for chunk in tokenizers.align(texts)
        )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    schema = ", ".join(f"{name} array<int>" for name in AlignmentGroups._fields)
    return map_column(
        docs, as_utf8_text(text_col), align_batch, schema, keep, _CHUNK_BYTES // 4
    )


def compute_link_statistics(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    broadcast_pairs: int = 1_000_000,
) -> LinkStatistics:
    """Compute the document frequency of each linked id pair, and use it to score every document.

    Two tokens are linked if they share a group in ``align_tokens``. A pair ``is_best`` if it has
    the highest frequency for its A id, including ties. Each document has its ``keep`` columns, and:

    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: its token, group and link counts
    - ``n_best``: the number of its links that belong to a best pair
    - ``count_sum``: the sum of its links' document frequencies
    - ``groups_sha256``: a digest of its groups, serialized like ``1,2|7;3|8,9``

    The ``broadcast_pairs`` most frequent pairs are broadcast and only links of other pairs are
    shuffled, which avoids skew from hot keys. This setting does not affect the results.

    A text with no tokens (see ``align_tokens``) gets zero counts and '' as its digest. Texts are
    never truncated. Duplicate rows count as separate documents, empty input gives empty results,
    and ``keep`` columns that clash with the new names are replaced.
    """
    keep_cols = [named(name) for name in keep if name.lower() not in _METRIC_COLUMNS]
    df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        *(column.alias(f"kept_{n}") for n, column in enumerate(keep_cols)),
        as_utf8_text(text_col).alias("text"),
    )
    df = stage_as_parquet(_extract_links(df, tokenizers), "links")

    max_n_docs = F.max("n_docs").over(Window.partitionBy("a_id"))
    pair_counts = materialize(
        df.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("a_id", F.shiftright("pair", 32).cast("int"))
        .withColumn("is_best", F.col("n_docs") == max_n_docs)
    )
    scored = df.join(
        _score_documents(df, pair_counts.drop("a_id"), broadcast_pairs), "row", "left"
    )
    keep_names = docs.select(*keep_cols).columns
    documents = scored.fillna(0, ["n_best", "count_sum"]).select(
        *(F.col(f"kept_{n}").alias(name) for n, name in enumerate(keep_names)),
        *_METRIC_COLUMNS,
    )
    b_id = (F.col("pair") % 2**32).cast("int").alias("b_id")
    return LinkStatistics(
        documents, pair_counts.select("a_id", b_id, "n_docs", "is_best")
    )


def _extract_links(df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Replace each text with its metrics, its distinct ``pairs`` and their counts (``repeats``)."""

    def derive_columns(groups: AlignmentGroups) -> list:
        return [*groups[:3], *groups.links(), groups.spelled()]

    def summarize_chunk(chunk: list) -> list[pa.Array]:
        *group_cols, pairs, (repeats, _), (serialized, byte_offsets) = chunk
        pairs, offsets, repeats = weighted_distinct(*pairs, repeats)
        digests = [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if start < end
                else ""
            )
            for start, end in pairwise(byte_offsets.tolist())
        ]
        sizes = [pa.array(np.diff(bounds)) for _, bounds in group_cols] + [
            pa.array(segment_sums(repeats, offsets))
        ]
        return [
            *sizes,
            pa.array(digests),
            to_lists(pairs, offsets),
            to_lists(repeats, offsets),
        ]

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.concat_arrays(col)
            for col in zip(
                *map(summarize_chunk, tokenizers.align(texts, derive_columns))
            )
        ]

    schema = (
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, repeats array<long>"
    )
    return map_column(
        df, F.col("text"), process_batch, schema, df.columns[:-1], _CHUNK_BYTES
    )


def _score_documents(
    df: DataFrame, pair_counts: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Return ``n_best`` and ``count_sum`` for every row that has links."""
    links = df.select(
        "row", F.inline(F.arrays_zip("pairs", "repeats")).alias("pair", "repeats")
    )
    hot_pairs, covers_all_pairs = get_hot_keys(pair_counts, "n_docs", broadcast_pairs)
    joined = links.join(F.broadcast(hot_pairs), "pair")
    if not covers_all_pairs:
        rare_links = links.join(F.broadcast(hot_pairs), "pair", "anti")
        joined = joined.union(rare_links.join(pair_counts, "pair"))
    repeats = F.col("repeats")
    return joined.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), repeats)).alias("n_best"),
        F.sum(repeats * F.col("n_docs")).alias("count_sum"),
    )
