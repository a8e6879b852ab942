"""Distributed exchange clustering of a corpus's full vocabulary (Uszkoreit and Brants, 2008).

The corpus is tokenized once into *blocks* that are never reshuffled. In each round, every block
counts its words' neighbours by class and sends the sparse counts to the words' *shards*. Each shard
aggregates the counts and returns the best class per word. A word produces at most one small context
vector per block regardless of its frequency, and only class bigram counts reach the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    to_bytes,
)
from caretally.llm.batches import split_batches
from caretally.llm.exchange import (
    Contexts,
    MoveScorer,
    count_class_bigrams,
    class_log_likelihood,
)
from caretally.llm.staging import changed_setting, shuffle_file_cleanup
from caretally.llm.words import split_words
from caretally.operators.scaling import materialize

EOS_WORD_ID = 0
CLASS = np.uint16
MAX_CLASSES = 256

# Approximate input text size per block. The number of shards matches the number of blocks.
BLOCK_BYTES = 32 << 20
_WORDS_AT_ONCE = 4_096
# Maximum number of tasks that sum the per-block class bigram counts. Each returns one matrix.
_AGGREGATION_TASKS = 64

_BLOCK_DTYPES = {
    "words": np.uint64,
    "tokens": np.int32,
    "classes": CLASS,
    "offered": CLASS,
}
_MESSAGE_DTYPES = {
    "words": np.uint64,
    "classes": CLASS,
    "sizes": CLASS,
    "cells": CLASS,
    "counts": "u4",
}


class WordClasses(NamedTuple):
    """The vocabulary as ``(word, n, word_class)`` rows, and the class bigram count matrix."""

    vocabulary: DataFrame
    between: np.ndarray


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the start offset of each text.

    Every text ends with an EOS token, so rolling the array by one gives each token's preceding
    context, with EOS before the first word of every text.
    """
    words = split_words(texts, lower=True)
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], EOS_WORD_ID)
    return hashes, words.offsets + np.arange(len(words.offsets))


def cluster_words(texts: DataFrame, n_classes: int, tolerance: float) -> WordClasses:
    """Cluster the words in the ``text`` column by reassigning their classes until convergence.

    The most frequent words start in singleton classes, and all others in the last class. Each sweep
    proposes the best class for every word. Clustering converges when a sweep's total proposed
    log-likelihood gain is at most ``tolerance`` nats per token. With a tolerance of 0, no remaining
    single move can improve the likelihood.

    Simultaneous moves can cancel each other's gains, so every sweep after the first two runs in two
    rounds, each on a hash-selected half of the words. Within a round, the share of accepted moves
    is halved until the likelihood improves enough. The result is independent of input partitioning.
    """
    if not 1 <= n_classes <= MAX_CLASSES or tolerance < 0:
        raise ValueError(f"Take 1 to {MAX_CLASSES} classes, and no negative tolerance.")
    with shuffle_file_cleanup(texts.sparkSession):
        corpus = _Corpus(texts, n_classes)
        top_words = (
            corpus.vocabulary()
            .orderBy(F.desc("n"), "word")
            .limit(n_classes - 1)
            .toArrow()
        )
        ranks = pd.Index(top_words["word"].to_numpy().view(np.uint64))
        classes, bigram_counts = corpus.assign(
            lambda block: ranks.get_indexer(block["words"]) % n_classes
        )
        for sweep in count():
            gains = []
            for low, high in pairwise([0, 1] if sweep < 2 else [0, 0.5, 1]):
                proposals = corpus.offers(
                    classes, bigram_counts, sweep_range := _SweepRange(sweep, low, high)
                )
                gain, min_draw = proposals.agg(F.sum("gain"), F.min("lot")).first()
                gains.append(gain or 0)
                prev_log_likelihood = class_log_likelihood(bigram_counts)
                while gain:
                    classes, bigram_counts = corpus.assign(
                        partial(sweep_range.accept, high), proposals
                    )
                    if (
                        class_log_likelihood(bigram_counts) - prev_log_likelihood
                        > gain / 10
                        or high == min_draw
                    ):
                        break
                    high, gain = max((low + high) / 2, min_draw), gain / 2
            if sum(gains) <= tolerance * bigram_counts.sum():
                return WordClasses(
                    materialize(corpus.vocabulary(classes)), bigram_counts
                )


class _SweepRange(NamedTuple):
    """The words whose pseudorandom draw (``lot``) for a sweep falls in ``[low, high]``.

    Draws are hashed from the word and sweep number, so every block selects the same words.
    """

    sweep: int
    low: float
    high: float

    def lots(self, words: np.ndarray) -> np.ndarray:
        return mix64(words + GOLDEN_GAMMA + np.uint64(self.sweep)) / 2.0**64

    def includes(self, words: np.ndarray) -> np.ndarray:
        return (self.low <= (draws := self.lots(words))) & (draws <= self.high)

    def accept(self, max_draw: float, block: dict) -> np.ndarray:
        """Apply the proposed classes to words in this range whose draw is at most ``max_draw``."""
        classes = block["classes"].copy()
        selected_idx = np.flatnonzero(self.includes(block["words"]))
        is_accepted = self.lots(block["words"][selected_idx]) <= max_draw
        classes[selected_idx[is_accepted]] = block["offered"][is_accepted]
        return classes


class _Corpus:
    """Materialized blocks, each with sorted distinct ``words`` and ``tokens`` that index into them.

    The state of a block's words is stored in a separate DataFrame, with ``block`` as the join key.
    """

    def __init__(self, texts: DataFrame, n_classes: int):
        spark = texts.sparkSession
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        self._n_classes = n_classes
        self._n_parts = 1 + (n_bytes or 0) // BLOCK_BYTES
        rows = texts.select(F.monotonically_increasing_id().alias("row"), "text")
        blocks = rows.mapInArrow(
            _tokenize_batches, "block long, words binary, tokens binary"
        )
        # A checkpoint only preserves its partitioning when AQE is disabled. The shuffle checksums
        # force a full retry if a retried task produces different block boundaries.
        checksum_prefix = "spark.sql.shuffle.orderIndependentChecksum"
        with (
            changed_setting(spark, "spark.sql.adaptive.enabled", "false"),
            changed_setting(spark, f"{checksum_prefix}.enabled", "true"),
            changed_setting(
                spark, f"{checksum_prefix}.enableFullRetryOnMismatch", "true"
            ),
        ):
            self._blocks = materialize(blocks.repartition(self._n_parts, "block"))

    def assign(
        self,
        assign_fn: Callable[[dict], np.ndarray],
        proposals: DataFrame | None = None,
    ) -> tuple[DataFrame, np.ndarray]:
        """Materialize each block's ``classes`` from ``assign_fn``, and count the class bigrams."""
        n_classes = self._n_classes

        def assign_classes(batches):
            for block in _iter_blocks(batches):
                classes = assign_fn(block).astype(CLASS)
                bigram_counts = count_class_bigrams(
                    block["tokens"], classes, n_classes
                ).ravel()
                row = {
                    "block": block["block"],
                    "classes": classes.tobytes(),
                    "between": bigram_counts,
                }
                yield pa.RecordBatch.from_pylist([row])

        schema = "block long, classes binary, between array<long>"
        assigned = materialize(self._with(proposals).mapInArrow(assign_classes, schema))
        n_tasks = min(1 + self._n_parts // _AGGREGATION_TASKS, _AGGREGATION_TASKS)
        matrices = assigned.select("between").coalesce(n_tasks)
        matrices = (
            matrices.mapInArrow(_sum_transition_counts, matrices.schema)
            .toArrow()["between"]
            .combine_chunks()
        )
        bigram_counts = (
            matrices.flatten().to_numpy().reshape(-1, n_classes, n_classes).sum(axis=0)
        )
        return assigned.drop("between"), bigram_counts

    def offers(
        self, classes: DataFrame, between: np.ndarray, sweep_range: _SweepRange
    ) -> DataFrame:
        """Materialize each block's ``classes`` and the proposals (``offered``) for ``sweep_range``.

        Across all blocks, the sum of ``gain`` is the total proposed gain, and the minimum ``lot``
        is the lowest draw of any word with an improving move.
        """
        responses = self._by_shard(classes, Contexts.of, sweep_range).applyInArrow(
            lambda messages: _propose_classes(
                messages, MoveScorer(between), sweep_range
            ),
            "block long, shard long, offered binary, gain double, lot double",
        )
        shard_proposals = F.sort_array(F.collect_list(F.struct("shard", "offered")))[
            "offered"
        ]
        proposals = (
            responses.coalesce(self._n_parts)
            .unionByName(classes, allowMissingColumns=True)
            .groupBy("block")
            .agg(
                F.max("classes").alias("classes"),
                F.unhex(F.array_join(F.transform(shard_proposals, F.hex), "")).alias(
                    "offered"
                ),
                F.sum("gain").alias("gain"),
                F.min("lot").alias("lot"),
            )
        )
        return materialize(proposals.coalesce(self._n_parts))

    def vocabulary(self, classes: DataFrame | None = None) -> DataFrame:
        """Return every word with its count and class. The class is 0 if ``classes`` is omitted."""

        def count_words(tokens: np.ndarray, word_classes: np.ndarray, *_) -> Contexts:
            return Contexts(
                word_classes, np.bincount(tokens), np.arange(len(word_classes) + 1)
            )

        shards = self._by_shard(classes, count_words, _SweepRange(0, 0, 1))
        words = shards.applyInArrow(
            _aggregate_word_counts, "word long, n long, word_class int"
        )
        return words.coalesce(self._n_parts)

    def _with(self, known: DataFrame | None) -> DataFrame:
        blocks = self._blocks
        if known is not None:
            blocks = blocks.join(known.hint("shuffle_hash"), "block")
        return blocks.coalesce(self._n_parts)

    def _by_shard(
        self,
        classes: DataFrame | None,
        context_fn: Callable[..., Contexts],
        sweep_range: _SweepRange,
    ):
        """Pack each block's word statistics into one message per shard, and group by shard."""
        n_classes = self._n_classes
        n_shards = self._n_parts

        def emit_messages(batches):
            for block in _iter_blocks(batches):
                words = block["words"]
                word_classes = block.get("classes", np.zeros(len(words), CLASS))
                is_selected = sweep_range.includes(words)
                cells, counts, offsets = context_fn(
                    block["tokens"], word_classes, n_classes, is_selected
                )
                words, word_classes = words[is_selected], word_classes[is_selected]
                shards = (words >> np.uint64(32)).view(np.int64) * n_shards >> 32
                shard_offsets = np.flatnonzero(
                    np.diff(shards, prepend=-1, append=n_shards)
                )
                columns = [
                    (values, shard_offsets)
                    for values in (words, word_classes, np.diff(offsets))
                ]
                columns += [
                    (values, offsets[shard_offsets]) for values in (cells, counts)
                ]
                messages = {
                    name: to_bytes(values.astype(dtype), value_offsets)
                    for (name, dtype), (values, value_offsets) in zip(
                        _MESSAGE_DTYPES.items(), columns
                    )
                }
                block_ids = np.full(len(shard_offsets) - 1, block["block"])
                yield pa.record_batch(
                    {"block": block_ids, "shard": shards[shard_offsets[:-1]]} | messages
                )

        schema = "block long, shard long, " + ", ".join(
            f"{name} binary" for name in _MESSAGE_DTYPES
        )
        return self._with(classes).mapInArrow(emit_messages, schema).groupBy("shard")


def _tokenize_batches(batches):
    for block in split_batches(batches, BLOCK_BYTES):
        hashes = np.concatenate(
            [tokenize_texts(chunk["text"])[0] for chunk in split_batches([block])]
        )
        tokens, words = pd.factorize(hashes.view(np.uint64), sort=True)
        packed = {"words": words.tobytes(), "tokens": tokens.astype(np.int32).tobytes()}
        yield pa.RecordBatch.from_pylist([{"block": block["row"][0].as_py()} | packed])


def _iter_blocks(batches) -> Iterator[dict]:
    for batch in batches:
        columns = [name for name in _BLOCK_DTYPES if name in batch.column_names]
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            arrays = {
                name: from_bytes(batch[name].slice(row_idx, 1), _BLOCK_DTYPES[name])[0]
                for name in columns
            }
            yield arrays | {"block": block_id}


def _sum_transition_counts(batches):
    matrices = (
        matrix.values.to_numpy() for batch in batches for matrix in batch["between"]
    )
    if np.ndim(total := sum(matrices)):
        yield pa.record_batch({"between": [total]})


def _aggregate_word_counts(messages: pa.Table) -> pa.Table:
    words, classes, _, _, counts = (
        _unpack_field(messages, name)[0] for name in _MESSAGE_DTYPES
    )
    words, first_idx, word_ids = np.unique(
        words.view(np.int64), return_index=True, return_inverse=True
    )
    totals = np.bincount(word_ids, counts).astype(np.int64)
    return pa.table(
        {"word": words, "n": totals, "word_class": classes[first_idx].astype(np.int32)}
    )


def _propose_classes(
    messages: pa.Table, scorer: MoveScorer, sweep_range: _SweepRange
) -> pa.Table:
    """Aggregate the context counts of a shard's words and propose the best class for each."""
    (words, message_offsets), *other_fields = (
        _unpack_field(messages, name) for name in _MESSAGE_DTYPES
    )
    classes, sizes, cells, counts = (values for values, _ in other_fields)
    # Each message is already sorted, so a stable sort only has to merge them.
    order = np.argsort(words, kind="stable")
    offsets = lengths_to_offsets(sizes)
    is_new_word = np.append(True, np.diff(words[order]) != 0)
    starts = np.flatnonzero(is_new_word)
    word_ids = np.empty_like(order)
    word_ids[order] = np.cumsum(is_new_word) - 1
    first_idx = order[starts]
    n_blocks = np.diff(starts, append=len(order))
    words = words[first_idx]
    current_classes = classes[first_idx]

    # Most words occur in one block, between one pair of classes. Deduplicate these before scoring.
    canonical_ids = np.arange(len(words))
    simple_ids = np.flatnonzero((n_blocks == 1) & (sizes[first_idx] == 2))
    cell_starts = offsets[first_idx[simple_ids]]
    features = (
        counts[cell_starts],
        cells[cell_starts],
        cells[cell_starts + 1],
        current_classes[simple_ids],
    )
    signatures = np.ravel_multi_index(
        features, (1 << 32, scorer.width, scorer.width, MAX_CLASSES)
    )
    _, first_signature_idx, signature_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    canonical_ids[simple_ids] = simple_ids[first_signature_idx][signature_ids]
    distinct_ids = np.flatnonzero(canonical_ids == np.arange(len(words)))
    # Batch words with a similar number of nonzero cells, since they share most of the computation.
    distinct_ids = distinct_ids[np.argsort(np.bincount(word_ids, sizes)[distinct_ids])]

    best_classes = current_classes.copy()
    gains = np.zeros(len(words))
    for batch_ids in np.split(
        distinct_ids, range(_WORDS_AT_ONCE, len(distinct_ids), _WORDS_AT_ONCE)
    ):
        entry_idx = order[concat_ranges(starts[batch_ids], n_blocks[batch_ids])]
        cell_idx = concat_ranges(offsets[entry_idx], sizes[entry_idx])
        row_offsets = np.repeat(
            np.arange(len(batch_ids)) * scorer.width, n_blocks[batch_ids]
        )
        flat_idx = np.repeat(row_offsets, sizes[entry_idx]) + cells[cell_idx]
        contexts = np.zeros((len(batch_ids), scorer.width), np.int64)
        np.add.at(contexts.ravel(), flat_idx, counts[cell_idx].astype(np.int64))
        best_classes[batch_ids], gains[batch_ids] = scorer.best(
            contexts, current_classes[batch_ids]
        )
    best_classes = best_classes[canonical_ids]
    gains = gains[canonical_ids]

    deduplicated_gains = np.zeros(len(word_ids))
    deduplicated_gains[first_idx] = gains
    responses = {
        "offered": to_bytes(best_classes[word_ids], message_offsets).cast(
            messages["classes"].type
        ),
        "gain": segment_sums(deduplicated_gains, message_offsets),
        "lot": np.full(
            len(messages), sweep_range.lots(words[gains > 0]).min(initial=1)
        ),
    }
    return pa.table({name: messages[name] for name in ("block", "shard")} | responses)


def _unpack_field(messages: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    return from_bytes(messages[name].combine_chunks(), _MESSAGE_DTYPES[name])
