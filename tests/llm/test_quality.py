"""Tests for the quality classifier: hand-computed FTRL updates and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.llm import quality, queries
from caretally.llm.words import hash_ngrams, split_words
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_ftrl_updates_match_hand_computed_values():
    ftrl = quality.Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 1]), np.array([1, 0.1]), label=1)
    # The gradients are -0.5 and -0.05; the second is within the L1 threshold.
    assert ftrl.weights(state) == pytest.approx([0.4 / 2, 0, 0])
    ftrl.update(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + np.exp(-0.2))
    sum_sq = 0.25 + gradient**2
    assert state[:, 0] == pytest.approx(
        [-0.5 + gradient - (sum_sq**0.5 - 0.5) * 0.2, sum_sq]
    )


def reference_features(text: str) -> list[tuple[int, float]]:
    def hash_to_bucket(ngram: tuple, width: int) -> int:
        words = split_words(pa.array([" ".join(ngram)]))
        return hash_ngrams(words.hashes(), words.offsets, width)[0].item() >> 46

    words, features = text.split(), []
    for width in (1, 2):
        starts = range(max(len(words) - width + 1, bool(words)))
        ngrams = Counter(tuple(words[n : n + width]) for n in starts)
        features += [
            (hash_to_bucket(ngram, width), math.sqrt(n / len(starts)))
            for ngram, n in ngrams.items()
        ]
    repeat_ratio = 1 - len(ngrams) / max(len(starts), 1)
    return [
        *features,
        (0, 1),
        (1, repeat_ratio),
        (2 + int(math.log2(1 + len(words))), 1),
    ]


def test_scores_match_reference_implementation(spark):
    texts = [generate_text(n % 9, n, "aa" if n % 3 else "bb") for n in range(60)]
    docs = documents(spark, texts)
    labels_df = labels(spark, [(n, n % 3 and 1) for n in range(45)])
    z = Counter()
    sum_sq = Counter()
    ftrl = quality.Ftrl()

    def compute_weight(bucket: int) -> float:
        thresholded = math.copysign(max(abs(z[bucket]) - ftrl.l1, 0), -z[bucket])
        return thresholded / (
            (ftrl.beta + math.sqrt(sum_sq[bucket])) / ftrl.alpha + ftrl.l2
        )

    def predict(features: list) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(compute_weight(bucket) * value for bucket, value in features)
            )
        )

    rows = [reference_features(text) for text in texts]
    for doc in (
        3 * docs.filter("doc_id < 45").orderBy(F.xxhash64("doc_id", "text")).collect()
    ):
        error = predict(rows[doc.doc_id]) - bool(doc.doc_id % 3)
        for bucket, value in rows[doc.doc_id]:
            step = math.sqrt(sum_sq[bucket] + (error * value) ** 2) - math.sqrt(
                sum_sq[bucket]
            )
            z[bucket] += error * value - step / ftrl.alpha * compute_weight(bucket)
            sum_sq[bucket] += (error * value) ** 2
    actual = rows_of(quality.classify(docs, quality.train_classifier(docs, labels_df)))
    assert [score for _, score, _ in actual] == pytest.approx(
        list(map(predict, rows)), abs=1e-5
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    texts = [
        f"{generate_text(5, n)} {'not bad good' if n % 2 else 'not good bad'}"
        for n in range(600)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [(n, n % 2) for n in range(500)])
    model = quality.train_classifier(docs, labels_df, shard_labels=100)
    assert (model.probabilities(pa.array(texts[500:])).round() == [0, 1] * 50).all()
    duplicated = docs.union(docs).repartition(5)
    retrained = quality.train_classifier(
        duplicated, labels_df.repartition(3), shard_labels=100
    )
    assert (retrained.weights == model.weights).all()


def test_training_respects_max_labels(spark):
    docs = documents(spark, [f"word{n}" for n in range(200)])
    labels_df = labels(spark, [(n, 1) for n in range(200)])
    model = quality.train_classifier(docs, labels_df, max_labels=5)
    assert 0 < np.count_nonzero(model.weights) <= 2 * 5 + 3


def test_handles_edge_case_rows(spark, odd_docs):
    labels_df = labels(
        spark, [(1, 0), (2, 0), (5, 1), (6, 1), (6, 1), (8, None), (None, 1), (4, 7)]
    )
    model = quality.train_classifier(odd_docs, labels_df)
    actual = rows_of(
        quality.classify(odd_docs, model, keep=odd_docs.columns), "doc_id", "score"
    )
    scores = dict(actual)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[6] == scores[7]


def test_untrained_model_always_scores_one_half(spark, odd_docs, no_docs):
    model = quality.train_classifier(no_docs, labels(spark, []))
    assert set(rows_of(quality.classify(odd_docs, model), "score", "predicted")) == {
        (0.5, 1)
    }
    assert quality.classify(no_docs, model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, corpus, tmp_path):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scores = queries.quality_scores(spark, data_dir)
    held_out = rows_of(
        scores.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean([pred == label for truth, pred in held_out if truth == label])
            >= min_recall
        )

    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    train_labels_df = labels_df.join(scores.filter("held_out"), "doc_id", "anti")
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert rows_of(queries.quality_scores(spark, str(tmp_path))) == rows_of(scores)
