"""Small corpus fixtures for the corpus operator tests."""

import pytest

from caretally.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return read_corpus_table(spark, data_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
