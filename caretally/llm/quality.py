"""A text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each shard of the training data runs follow-the-regularised-leader updates (McMahan et al., 2013) in
its own task. The shard states are averaged after each epoch to initialise the next one.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    distinct,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_lists,
)
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.words import hash_ngrams, split_words
from caretally.operators.scaling import materialize


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes the word n-grams of a text, up to ``order`` words long, into ``2 ** bits`` buckets.

    Case and punctuation are preserved because they are strong quality signals. An n-gram's value is
    the square root of its relative frequency in the text. There are also three document-level
    features: a bias, a log-scale length bucket, and the duplicate ratio of the longest n-grams.
    """

    bits: int = 18
    order: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse features in CSR format: indices, values and row offsets."""
        words = split_words(texts)
        hashes, blocks = words.hashes(), []
        for n in range(1, self.order + 1):
            ngrams, offsets = hash_ngrams(hashes, words.offsets, n)
            total_ngrams = np.maximum(np.diff(offsets), 1)
            ngrams, offsets, counts = distinct(ngrams, offsets)
            lengths = np.diff(offsets)
            frequencies = counts / np.repeat(total_ngrams, lengths)
            blocks.append(
                (ngrams >> np.uint64(64 - self.bits), np.sqrt(frequencies), lengths)
            )
        length_bucket = np.log2(1 + np.diff(words.offsets)).astype(np.int64)
        ones = np.ones_like(length_bucket)
        blocks += [
            (0, 1, ones),
            (1, 1 - lengths / total_ngrams, ones),
            (2 + length_bucket, 1, ones),
        ]

        offsets = lengths_to_offsets(sum(lengths for _, _, lengths in blocks))
        indices = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        write_offsets = offsets[:-1].copy()
        for block_indices, block_values, lengths in blocks:
            positions = concat_ranges(write_offsets, lengths)
            indices[positions], values[positions] = block_indices, block_values
            write_offsets += lengths
        return indices, values, offsets


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer, with its learning rate, smoothing term and L1 and L2 penalties.

    The state has two rows: each feature's adjusted gradient sum (z) and squared gradient sum (n).
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from a state. Features within the L1 threshold get exactly 0."""
        z, n = state
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``state`` in place with one training example."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (
            np.sqrt(active_state[1] + gradient**2) - np.sqrt(active_state[1])
        ) / self.alpha
        np.add.at(state[0], indices, gradient - sigma * weights)
        np.add.at(state[1], indices, gradient**2)


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model with one weight per hash bucket, regardless of corpus size."""

    features: FeatureHasher
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        indices, values, offsets = self.features.of(texts)
        return _sigmoid(segment_sums(self.weights[indices] * values, offsets))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
    max_labels: int = 50_000,
    n_epochs: int = 3,
    shard_labels: int = 6_250,
    hasher: FeatureHasher = FeatureHasher(),
    ftrl: Ftrl = Ftrl(),
) -> Classifier:
    """Train a classifier on the full texts of up to ``max_labels`` labelled keys, sampled by hash.

    Labels other than 0 and 1 are ignored, and multiple labels for a key are averaged. Null keys are
    dropped, null texts are treated as empty, and documents are deduplicated. With no examples, every
    score is 0.5. Each shard has about ``shard_labels`` keys, regardless of input partitioning.
    """
    sampled_labels = materialize(
        labels.select(
            named(key).alias("key"), named(label).cast("double").alias("label")
        )
        .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_labels)
    )
    n_shards = max(1, math.ceil(sampled_labels.count() / shard_labels))
    labelled_docs = (
        docs.select(named(key).alias("key"), named(text).cast("string").alias("text"))
        .join(F.broadcast(sampled_labels), "key")
        .withColumn("lot", F.xxhash64("key", "text"))
        .dropDuplicates(["lot"])
        .withColumn("shard", F.pmod("lot", F.lit(n_shards)))
    )

    def featurize_batch(batch: pa.Array) -> list[pa.Array]:
        indices, values, offsets = hasher.of(batch)
        return [to_lists(indices, offsets), to_lists(values, offsets)]

    sharded_docs = labelled_docs.repartitionById(n_shards, F.col("shard").cast("int"))
    examples = materialize(
        map_column(
            sharded_docs.sortWithinPartitions("shard", "lot"),
            as_utf8_text("text"),
            featurize_batch,
            "slots array<int>, values array<float>",
            keep=["shard", "label"],
        )
    )
    state = np.zeros((2, 2**hasher.bits))
    for _ in range(n_epochs):
        state = _train_epoch(examples, state, ftrl)
    return Classifier(hasher, ftrl.weights(state))


def classify(
    docs: DataFrame,
    model: Classifier,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, with ``score`` and ``predicted`` for its full text.

    The score is the probability of label 1, which is predicted at 0.5 or above. Null texts are
    scored as empty. Duplicate rows are scored independently, empty input gives empty output, and
    ``keep`` columns named ``score`` or ``predicted`` are overwritten.
    """

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_column(
        docs, as_utf8_text(text), predict_batch, "score double, predicted int", keep
    )


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, ftrl: Ftrl
) -> np.ndarray:
    def train_partition(batches):
        for shard, shard_examples in groupby(
            _iter_examples(batches), key=lambda example: example[0]
        ):
            state = initial_state.copy()
            for _, indices, values, label in shard_examples:
                ftrl.update(state, indices, values, label)
            yield pa.record_batch({"shard": [shard], "state": [state.tobytes()]})

    shard_results = sorted(
        examples.mapInArrow(train_partition, "shard long, state binary").collect()
    )
    states = [
        np.frombuffer(row["state"]).reshape(initial_state.shape)
        for row in shard_results
    ]
    return np.mean(states, axis=0) if states else initial_state


def _iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        (indices, offsets), (values, _) = from_lists(batch["slots"]), from_lists(
            batch["values"]
        )
        rows = zip(
            batch["shard"].to_pylist(), pairwise(offsets), batch["label"].to_pylist()
        )
        for shard, (start, end), label in rows:
            yield shard, indices[start:end].astype(np.intp), values[start:end], label


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
