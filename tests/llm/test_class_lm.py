"""Test the class-based language model against brute-force counts and on held-out texts."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import class_lm, exchange, queries, word_classes
from caretally.llm.arrays import offsets_to_segment_ids
from caretally.llm.exchange import Contexts, MoveScorer, count_class_bigrams
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of

PARTS_OF_SPEECH = (
    "a the one".split(),
    "cat dog hen fox".split(),
    "runs sits eats".split(),
)


def generate_sentences(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [" ".join(map(rng.choice, PARTS_OF_SPEECH * 2)) for _ in range(count)]


def assert_unigram_metrics(scored_df, training_texts) -> None:
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    for row in scored_df.collect():
        freqs = [counts[token] for token in [*words_of(row.text), None]]
        denominator = row.train_tokens + len(counts) + 1
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert row.base_score == pytest.approx(
            math.fsum(math.log10((n + 1) / denominator) for n in freqs)
        )
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )
    assert row.train_tokens == counts.total()


def tokens_in(texts) -> list[bytes | None]:
    return [token for text in texts for token in [*words_of(text), None]]


def get_token_classes(model: class_lm.ClassModel, texts) -> dict[bytes | None, int]:
    class_by_hash = dict(rows_of(model.vocabulary, "word", "word_class"))
    hashes = word_classes.tokenize_texts(pa.array(texts))[0].tolist()
    return {
        token: class_by_hash[token_hash]
        for token, token_hash in zip(tokens_in(texts), hashes)
    }


def log_likelihood(tokens: list, class_of: dict) -> float:
    classes = [class_of[token] for token in tokens]
    unigrams = Counter(classes)
    bigrams = Counter(pairwise(classes + classes[:1]))
    return sum(
        n * math.log(n / unigrams[left] / unigrams[right])
        for (left, right), n in bigrams.items()
    )


@pytest.mark.parametrize("n_tokens", [5, 200, 20_000])
def test_best_move_and_gain_match_brute_force(monkeypatch, n_tokens):
    monkeypatch.setattr(exchange, "_TOKENS_AT_ONCE", 64)
    rng = np.random.default_rng(n_tokens)
    words, tokens = np.unique(rng.geometric(0.5, n_tokens), return_inverse=True)
    classes = rng.integers(0, 4, len(words), word_classes.CLASS)
    scorer = MoveScorer(count_class_bigrams(tokens, classes, 4))
    sparse = Contexts.of(tokens, classes, 4, np.ones(len(words), bool))
    contexts = np.zeros((len(words), scorer.width), np.int64)
    contexts[offsets_to_segment_ids(sparse.offsets), sparse.cells] = sparse.counts
    class_of, tokens = dict(enumerate(classes.tolist())), tokens.tolist()
    for word, (best, gain) in enumerate(zip(*scorer.best(contexts, classes))):
        move_scores = [
            log_likelihood(tokens, class_of | {word: target}) for target in range(4)
        ]
        assert [move_scores[best], move_scores[class_of[word]] + gain] == pytest.approx(
            [max(move_scores)] * 2
        )


def test_batched_class_proposals_match_per_word_scoring(monkeypatch):
    monkeypatch.setattr(word_classes, "_WORDS_AT_ONCE", 50)
    rng, messages = np.random.default_rng(0), []
    classes = rng.integers(0, 3, 900, word_classes.CLASS)
    blocks = [
        np.minimum(rng.zipf(1.1, 2_000), rng.integers(0, 900, 2_000)) for _ in range(2)
    ]
    scorer = MoveScorer(sum(count_class_bigrams(block, classes, 3) for block in blocks))
    contexts = np.zeros((900, scorer.width), np.int64)
    for block_id, block in enumerate(blocks):
        words, tokens = np.unique(block, return_inverse=True)
        cells, counts, offsets = Contexts.of(
            tokens, classes[words], 3, np.ones(len(words), bool)
        )
        contexts[words[offsets_to_segment_ids(offsets)], cells] += counts
        columns = words, classes[words], np.diff(offsets), cells, counts
        fields = zip(word_classes._MESSAGE_DTYPES.items(), columns)
        packed = {
            name: column.astype(dtype).tobytes() for (name, dtype), column in fields
        }
        messages.append({"block": block_id, "shard": 0} | packed)
    sweep_range = word_classes._SweepRange(0, 0, 1)
    vocabulary = np.unique(blocks)
    proposals = word_classes._propose_classes(
        pa.Table.from_pylist(messages), scorer, sweep_range
    ).to_pydict()
    best, gains = scorer.best(contexts[vocabulary], classes[vocabulary])
    assert sum(proposals["gain"]) == pytest.approx(gains.sum())
    for block, proposed in zip(blocks, proposals["offered"]):
        assert (
            proposed
            == best[np.isin(vocabulary, block)].astype(word_classes.CLASS).tobytes()
        )


def test_multi_block_clustering_reaches_local_optimum(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "BLOCK_BYTES", 1_000)
    texts = [
        *generate_sentences(100, 2),
        "a duckling runs the cat sits",
        "a dog tickling the hen eats",
    ]
    model = class_lm.train_class_model(
        documents(spark, texts), n_classes=4, tolerance=0
    )
    tokens = tokens_in(texts)
    class_of = get_token_classes(model, texts)
    move_scores = [
        log_likelihood(tokens, class_of | {word: n})
        for word in class_of
        for n in range(4)
    ]
    assert max(move_scores) <= log_likelihood(tokens, class_of) + 0.001
    # Words that occur only once are clustered by context, even when they share a suffix.
    assert (
        class_of[b"cat"]
        == class_of[b"duckling"]
        != class_of[b"tickling"]
        == class_of[b"runs"]
    )


def test_scores_match_reference_implementation(spark):
    train_texts = [generate_text(40, n) for n in range(30)]
    test_texts = ["", "zz yy ka zz", generate_text(60, 99)]
    model = class_lm.train_class_model(
        documents(spark, train_texts), n_classes=5, tolerance=0.1
    )
    tokens = tokens_in(train_texts)
    class_of = get_token_classes(model, train_texts)
    counts = Counter(tokens)
    classes = [class_of[token] for token in tokens]
    unigrams = Counter(classes)
    bigrams = Counter(pairwise(classes + classes[:1]))

    def probability_per_count(previous: int | None, current: int) -> float:
        n_successors = (
            sum(bigrams[previous, successor] > 0 for successor in range(5)) or 1
        )
        prior = (unigrams[current] + 1) / (len(tokens) + 5)
        transition = (bigrams[previous, current] + n_successors * prior) / (
            unigrams[previous] + n_successors
        )
        return transition / (
            unigrams[current] + list(class_of.values()).count(current) + 1
        )

    def reference_score(text: str) -> float:
        total = 0
        for previous, token in pairwise([None, *tokens_in([text])]):
            candidates = [class_of[token]] if token in class_of else range(5)
            per_count = sum(
                probability_per_count(class_of.get(previous), current)
                for current in candidates
            )
            total += math.log10((counts[token] + 1) * per_count)
        return total

    scored_df = class_lm.score_texts(
        documents(spark, train_texts + test_texts), model, broadcast_words=20
    )
    actual = [score for _, score in rows_of(scored_df, "doc_id", "score")]
    assert actual == pytest.approx(
        [reference_score(text) for text in train_texts + test_texts]
    )


def test_classes_capture_word_order(spark):
    model = class_lm.train_class_model(
        documents(spark, generate_sentences(300, 0)), n_classes=4
    )
    texts = [
        "the fox eats A HEN sits",
        "eats the sits hen fox a",
        "the fox eats a yak sits",
    ]
    scored_df = class_lm.score_texts(documents(spark, texts), model)
    fluent, shuffled, unseen = sorted(scored_df.collect())
    # The classes have 3, 4 and 3 equally likely words, and half of the verbs end the text.
    assert fluent.score == pytest.approx(-2 * math.log10(3 * 4 * 3 * 2), abs=0.2)
    assert fluent.base_score == shuffled.base_score
    assert shuffled.score < unseen.score < fluent.score - 2


def test_next_token_probabilities_sum_to_one(spark):
    texts = generate_sentences(40, 1)
    model = class_lm.train_class_model(documents(spark, texts), n_classes=1)
    words = [word for part in PARTS_OF_SPEECH for word in part]
    scored_df = class_lm.score_texts(documents(spark, ["", "unseen", *words]), model)
    end_prob, *word_then_end_probs = [
        10**score for _, score in rows_of(scored_df, "doc_id", "score")
    ]
    assert end_prob + sum(word_then_end_probs) / end_prob == pytest.approx(1)


@pytest.fixture(scope="module")
def odd_model(odd_docs):
    return class_lm.train_class_model(odd_docs.filter("source = 'web'"))


@pytest.mark.parametrize("broadcast_words", [0, 50, 10**6])
def test_edge_case_rows_at_any_broadcast_size(odd_docs, odd_model, broadcast_words):
    scored_df = class_lm.score_texts(
        odd_docs, odd_model, "text", odd_docs.columns, broadcast_words
    )
    assert scored_df.count() == len(EDGE_CASE_ROWS) and len(
        set(scored_df.columns)
    ) == len(scored_df.columns)
    assert_unigram_metrics(
        scored_df, [row[1] for row in EDGE_CASE_ROWS if row[3] == "web"]
    )


def test_empty_input(spark, no_docs):
    model = class_lm.train_class_model(no_docs)
    assert class_lm.score_texts(no_docs, model).collect() == []
    (row,) = class_lm.score_texts(
        documents(spark, ["two words"]), model, keep=[]
    ).collect()
    assert row[:4] == (3, 0, 0, 0) and -math.inf < row.score < 0


def test_class_model_beats_unigrams_on_held_out_documents(spark, data_dir, corpus):
    scored_df = queries.language_model_scores(spark, data_dir).join(corpus, "doc_id")
    rows = scored_df.collect()
    assert len(rows) == corpus.count()
    assert_unigram_metrics(scored_df, [row.text for row in rows if not row.held_out])
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
