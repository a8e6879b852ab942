"""Test language identification: phrase counts against substring search, and held-out accuracy."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm import language, queries
from tests.comparing import rows_of
from tests.llm.corpora import documents, generate_text

LANGUAGES = ("aa", "bb", "cc")


def count_by_search(text: bytes, sample: bytes) -> int:
    count, phrase = 0, None
    for byte in text:
        if phrase is None or (phrase := phrase + bytes([byte])) not in sample:
            count, phrase = count + 1, bytes([byte])
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(50, n, lang), lang, "")
        for n in range(20)
        for lang in LANGUAGES
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_identifier(labelled)


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=40), min_size=1),
)
def test_phrases_are_the_longest_matches(sample, texts):
    texts = [*texts, (sample + texts[0]) * 20]
    model = language.LanguageModel.of({"xx": sample.encode()})
    counts, lengths = model.count_phrases(pa.array(texts))
    assert counts[:, 0].tolist() == [
        count_by_search(t.encode(), sample.encode()) for t in texts
    ]
    assert lengths.tolist() == [len(text.encode()) for text in texts]


def test_phrases_cross_lane_boundaries_but_not_text_boundaries():
    sample = f"{generate_text(400, 0)} aaa"
    texts = [
        sample,
        "a" * 2 * language.LANE_BYTES,
        "a" * 5_000,
        "",
        generate_text(2_000, 1),
        sample[:700],
    ]
    counts, _ = language.LanguageModel.of({"xx": sample.encode()}).count_phrases(
        pa.array(texts)
    )
    assert counts[:, 0].tolist() == [
        count_by_search(t.encode(), sample.encode()) for t in texts
    ]
    assert counts[0, 0] == 1


def test_normalization_lowercases_and_keeps_only_words():
    data, offsets = language.normalize_texts(
        pa.array(["  Ça, 12 VA!", None, "...", "x"])
    )
    assert data.tobytes().decode() == "ça va x" and offsets.tolist() == [0, 7, 7, 7, 8]


def test_prediction_uses_full_text_and_unknown_scripts_score_low(model):
    texts = [generate_text(30, 99, lang).upper() for lang in LANGUAGES]
    texts += [
        f"{generate_text(20_000, 1, 'aa')} {generate_text(100_000, 2, 'bb')}",
        "文字 " * 50,
    ]
    predictions, scores = model.predict(pa.array(texts))
    assert predictions.to_pylist()[:4] == [*LANGUAGES, "bb"]
    assert min(scores[:4]) > 0.6 and scores[4] < 0.1


def test_tiny_sample_is_not_favored_and_ties_break_alphabetically():
    sample = generate_text(2_000, 0).encode()
    model = language.LanguageModel.of({"z": sample, "y": sample, "tiny": b"k"})
    predictions, scores = model.predict(pa.array([generate_text(30, 1)]))
    assert predictions.to_pylist() == ["y"] and scores[0] < 0.5


def test_predictions_match_reference_implementation():
    samples = {
        lang: generate_text(50 * n, n, lang).encode()
        for n, lang in enumerate(LANGUAGES, start=1)
    }
    texts = [
        f"{generate_text(n % 3, n, 'bb')} {generate_text(2, n, lang)}"
        for n in range(9)
        for lang in LANGUAGES
    ]
    predictions, scores = language.LanguageModel.of(samples).predict(pa.array(texts))
    for text, lang, score in zip(texts, predictions.to_pylist(), scores):
        data = text.strip().encode()
        phrase_counts = {
            name: count_by_search(data, sample) for name, sample in samples.items()
        }
        bits = {
            name: n * (math.log2(len(samples[name]) + 1) + 8)
            for name, n in phrase_counts.items()
        }
        normalizer = sum(
            2 ** ((bits[lang] - other_bits) / 8) for other_bits in bits.values()
        )
        assert lang == min(bits, key=bits.get)
        assert score == pytest.approx(
            (1 - phrase_counts[lang] / len(data)) / normalizer
        )


def test_training_uses_text_after_long_numeric_prefix(spark):
    rows = [
        (1, "1234567 " * 10_000 + generate_text(3_000, 1), "aa", ""),
        (2, generate_text(99, 2, "bb"), "bb", ""),
    ]
    model = language.train_language_identifier(documents(spark, rows))
    predictions, scores = model.predict(pa.array([generate_text(50, 3)]))
    assert predictions.to_pylist() == ["aa"] and scores[0] > 0.8


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    labelled, monkeypatch
):
    texts = pa.array([generate_text(40, 99, lang) for lang in LANGUAGES])
    base_model = language.train_language_identifier(labelled, sample_texts=3)
    union_model = language.train_language_identifier(
        labelled.union(labelled).repartition(7), sample_texts=3
    )
    assert (
        base_model.count_phrases(texts)[0] == union_model.count_phrases(texts)[0]
    ).all()
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train_language_identifier(labelled, max_languages=2)
    monkeypatch.setattr(language, "MAX_SAMPLE_BYTES", 100)
    with pytest.raises(ValueError, match="Draw fewer texts"):
        language.train_language_identifier(labelled)


def test_edge_case_rows(odd_docs):
    model = language.train_language_identifier(odd_docs)
    result_df = language.identify_languages(odd_docs, model, keep=odd_docs.columns)
    assert rows_of(result_df.filter("score > 0.5"), "doc_id", "lang_pred") == [
        (None, "cc"),
        (5, "aa"),
        (6, "aa"),
        (7, "aa"),
        (8, "bb"),
        (8, "bb"),
    ]
    undetermined = rows_of(result_df.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(1, 0), (2, 0), (3, 0), (9, 0)]


def test_empty_input(model, odd_docs, no_docs):
    assert language.identify_languages(no_docs, model).collect() == []
    result_df = language.identify_languages(
        odd_docs, language.train_language_identifier(no_docs)
    )
    assert set(rows_of(result_df, "lang_pred", "score")) == {("und", 0)}


def test_accuracy_on_held_out_documents(spark, data_dir, corpus):
    rows = queries.predicted_languages(spark, data_dir).join(corpus, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == corpus.count() and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) > 0.98 * len(is_correct) > 0
