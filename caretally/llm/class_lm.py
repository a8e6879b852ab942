"""A class-based bigram language model (Brown et al., 1992) for scoring texts by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end-of-text token per text.
The vocabulary is unbounded: it stays in Spark, and every word is counted exactly and assigned
individually during exchange clustering.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    from_bytes,
    from_lists,
    offsets_to_segment_ids,
    select,
    segment_sums,
    to_bytes,
    to_lists,
)
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.staging import get_hot_keys
from caretally.llm.word_classes import CLASS, MAX_CLASSES, cluster_words, tokenize_texts
from caretally.operators.scaling import materialize

# Sum logs in fixed point (multiples of 1 / _LOG_SCALE) so scores do not depend on summation order.
_LOG_SCALE = 2**32
_SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "perplexity",
)


@dataclass(frozen=True)
class ClassModel:
    """A vocabulary of ``(word, n, word_class)`` rows and a class transition matrix.

    ``log_steps[a, b]`` is log10(P(class b | class a) / smoothed size of class ``b``).
    Adding log10(n + 1) for a word in ``b`` gives its log-probability after a word in ``a``. The last
    row and column represent out-of-vocabulary (OOV) words.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    log_steps: np.ndarray


def train_class_model(
    docs: DataFrame, text: str = "text", n_classes: int = 64, tolerance: float = 0.01
) -> ClassModel:
    """Train a model by counting all words in the full texts and clustering them into ``n_classes``.

    Clustering stops when a full pass estimates a relative perplexity reduction of at most
    ``tolerance``. Words are add-one smoothed within their class, with one pseudocount per class
    reserved for OOV words. Transitions are Witten-Bell smoothed and back off to the class priors
    after an OOV word. Null text is treated as empty, and duplicate rows are each counted.
    """
    texts_df = docs.select(as_utf8_text(text).alias("text"))
    vocabulary, bigram_counts = cluster_words(texts_df, n_classes, tolerance)
    words_per_class = np.zeros(n_classes, np.int64)
    for word_class, n_words in vocabulary.groupBy("word_class").count().collect():
        words_per_class[word_class] = n_words
    transitions = _smooth_transitions(np.vstack([bigram_counts, np.zeros(n_classes)]))
    # Even with an empty corpus, reserve a pseudocount for the end-of-text token as well as for OOV.
    transitions /= (
        bigram_counts.sum(axis=0) + words_per_class + (1 if bigram_counts.any() else 2)
    )
    log_transitions = np.log10(np.column_stack([transitions, transitions.sum(axis=1)]))
    return ClassModel(
        vocabulary,
        int(bigram_counts.sum()),
        int(words_per_class.sum()),
        log_transitions,
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Return the ``keep`` columns plus likelihood scores for each row's full text.

    ``score`` is the model's log10 probability and ``perplexity`` is the per-token perplexity.
    ``base_score`` is the log10 probability under an add-one unigram baseline. ``n_known`` counts how
    many of the ``n_tokens`` occur in the training corpus, whose size is ``train_tokens``.

    Up to ``broadcast_words`` frequent words are broadcast. The rest are joined to the vocabulary,
    which keeps the vocabulary's hot keys out of the join. This split does not affect the results.

    Null or empty text is scored as a single end-of-text token. Duplicate rows are preserved, empty
    input gives empty output, and score columns replace ``keep`` columns of the same name.
    """
    log_count = F.rint(F.log10(F.col("n") + 1) * _LOG_SCALE).cast("long").alias("log")
    common_vocab = get_hot_keys(model.vocabulary, "n", broadcast_words)[0]
    common_vocab = common_vocab.select("word", log_count, "word_class").toArrow()
    log_transitions = model.log_steps
    oov_class = len(model.log_steps) - 1
    # Append default values for lookup misses, which get index -1.
    common_words = pd.Index(common_vocab["word"].to_numpy())
    common_log_counts = np.append(common_vocab["log"], 0)
    common_classes = np.append(common_vocab["word_class"], oov_class).astype(CLASS)

    def lookup_common_words(texts: pa.Array) -> list:
        words, offsets = tokenize_texts(texts)
        indices = common_words.get_indexer(words)
        log_sums = segment_sums(common_log_counts[indices], offsets)
        classes = to_bytes(common_classes[indices], offsets)
        return [
            np.diff(offsets),
            log_sums,
            classes,
            to_lists(*select(words, offsets, indices < 0)),
        ]

    @F.arrow_udf("double")
    def sum_log_transitions(
        packed_classes: pa.Array, rare_classes: pa.Array
    ) -> pa.Array:
        (classes, offsets), (rare_codes, rare_offsets) = from_bytes(
            packed_classes, CLASS
        ), from_lists(rare_classes)
        classes, missing_idx = classes.copy(), np.flatnonzero(classes == oov_class)
        missing_starts = np.searchsorted(missing_idx, offsets)[
            offsets_to_segment_ids(rare_offsets)
        ]
        classes[missing_idx[missing_starts + rare_codes // MAX_CLASSES]] = (
            rare_codes % MAX_CLASSES
        )
        return pa.array(
            segment_sums(log_transitions[np.roll(classes, 1), classes], offsets)
        )

    passthrough_cols = [
        named(name) for name in keep if name.lower() not in _SCORE_COLUMNS
    ]
    input_df = docs.select(
        F.struct(*passthrough_cols).alias("kept"), as_utf8_text(text).alias("text")
    )
    schema = "n_tokens long, common_logs long, classes binary, rare array<long>"
    partial_scores_df = map_column(
        input_df, F.col("text"), lookup_common_words, schema, ["kept"]
    )
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    position_and_class = F.col("gap").cast("long") * MAX_CLASSES + F.col("word_class")
    rare_matches_df = (
        partial_scores_df.select("row", F.posexplode("rare").alias("gap", "word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.collect_list(position_and_class).alias("rare_classes"),
            F.sum(log_count).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_count_sum = (F.col("common_logs") + F.zeroifnull("rare_logs")) / _LOG_SCALE
    unigram_log_norm = float(np.log10(model.n_tokens + model.n_words + 1))
    return (
        partial_scores_df.withColumn("n_common", n_tokens - F.size("rare"))
        .join(rare_matches_df, "row", "left")
        .withColumn(
            "score", log_count_sum + sum_log_transitions("classes", "rare_classes")
        )
        .select(
            "kept.*",
            n_tokens,
            (F.col("n_common") + F.zeroifnull(F.array_size("rare_classes"))).alias(
                "n_known"
            ),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - n_tokens * unigram_log_norm).alias("base_score"),
            "score",
            F.pow(10.0, -F.col("score") / n_tokens).alias("perplexity"),
        )
    )


def _smooth_transitions(transitions: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the priors by each class's distinct successor count."""
    priors = (transitions.sum(axis=0) + 1) / (transitions.sum() + transitions.shape[1])
    n_successors = np.maximum(np.count_nonzero(transitions, axis=1, keepdims=True), 1)
    return (transitions + n_successors * priors) / (
        transitions.sum(axis=1, keepdims=True) + n_successors
    )
