"""Tests for the corpus pipeline and its stages. All documents and PII are synthetic."""

from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from caretally.llm.queries import load_word_tokenizer
from tests.comparing import rows_of
from tests.llm.corpora import documents, edited, generate_text

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    rows = [(n, generate_text(100, n), "aa", "a") for n in range(30)]
    rows += [(n, generate_text(100, n, "bb"), "bb", "b") for n in range(30, 44)]
    rows += [
        (44, f"{generate_text(99, 44, 'bb')} jo@mail.example", None, "b"),
        (50, None, "aa", "b"),
        (51, "12345 ...", "aa", "b"),
        (52, "文字 " * 100, None, "b"),
        (53, rows[30][1], "bb", "b"),
        (54, edited(rows[31][1], 2, Random(0)), "bb", "b"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))

    # Source "a" contributes one third of the 4,500 words and source "b" two thirds.
    assert rows_of(result.filter("source = 'b'").groupBy("doc_id").count()) == [
        (n, 2) for n in range(30, 45)
    ]
    assert result.filter("source = 'a'").count() == 15
    texts = {
        n: text.replace("jo@mail.example", "[EMAIL]") for n, text, _, _ in rows[:45]
    }
    ids, tokens = zip(*rows_of(result, "doc_id", "ids"))
    assert (
        list(tokens)
        == load_word_tokenizer().encode(pa.array([texts[n] for n in ids])).to_pylist()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, odd_docs, tmp_path, name):
    STAGES[name](spark, odd_docs, "").write.parquet(str(tmp_path / name))
    result = spark.read.parquet(str(tmp_path / name))
    all_ids = [None, -10, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    expected = {
        "language_id": [None, 4, 5, 6, 7, 8, 8],
        "near_duplicates": [None, -10, 1, 2, 3, 4, 5, 6, 8, 9],
        "source_mix": [n for n in all_ids for _ in range({5: 1, 7: 0}.get(n, 3))],
    }
    assert [doc_id for (doc_id,) in rows_of(result, "doc_id")] == expected.get(
        name, all_ids
    )
    assert name == "tokens" or result.dtypes == odd_docs.dtypes


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_docs, tmp_path, name):
    STAGES[name](spark, no_docs, "").write.parquet(str(tmp_path / name))
    assert spark.read.parquet(str(tmp_path / name)).isEmpty()


def test_unlabeled_corpus_is_not_filtered_by_language(spark, caplog):
    docs = documents(
        spark, [(1, generate_text(9, 1), None, "a"), (2, "12 ...", None, "a")]
    )
    assert rows_of(STAGES["language_id"](spark, docs, ""), "doc_id") == [(1,)]
    assert "No document teaches a language" in caplog.text
