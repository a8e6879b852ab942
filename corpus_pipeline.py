"""Build a deduplicated, redacted, mixed and tokenized training set from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to Parquet before the next stage starts, limiting recomputation on executor loss.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import bpe, jaccard, language, mixing, pii
from caretally.llm.pii_examples import generate_synthetic_examples
from caretally.llm.queries import read_corpus_table, load_word_tokenizer
from caretally.session import new_scratch_dir

logger = logging.getLogger(__name__)

# Prose in a language seen during training scores about 0.8; other text scores far lower.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts in unknown languages.

    Null and empty texts are dropped, as are texts without letters. Long texts are scored in full,
    and a null label does not exclude a document. If there are no labels, a warning is logged and
    every text containing a letter is kept. Duplicate rows and all other columns are preserved,
    regardless of column name. Empty input produces empty output.
    """
    model = language.train_language_identifier(docs)
    if not model.languages:
        logger.warning(
            "No document teaches a language, so every text with a letter is kept."
        )
        return docs.filter(language.has_letter("text"))
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = language.identify_languages(packed_df, model, keep=["row"])
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts never match other documents, and long texts are compared in full. Null IDs
    sort last within a cluster, and identical rows are reduced to one. All other columns are
    preserved, regardless of name. Empty input produces empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full. All other columns are preserved, regardless of name. Empty input produces empty
    output.
    """
    redacted_df = pii.redact(docs, pii.train_tagger(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the weights 1, 2, 3, 1, ...

    A document appears at most three times and keeps its ID. A null source is treated like any
    other, and null or empty texts count as zero words. Long texts are never truncated, and
    duplicate rows count as separate documents. All other columns are preserved, regardless of name.
    Empty input produces empty output.
    """
    word_count = mixing.word_count("text").alias("size")
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count)
    plan = mixing.plan_mix(packed_df, mixing.cyclic_weights(docs), F.col("size"))
    return mixing.replicate_rows(plan).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and decoded text for each row.

    Null and empty texts have no tokens, long texts are encoded in full, and duplicate rows are each
    encoded. Only the ID, language and source columns are passed through, so names cannot collide.
    Empty input produces empty output.
    """
    keep_cols = ["doc_id", "lang", "source"]
    tokens_df = bpe.round_trip(docs, load_word_tokenizer(), keep=keep_cols)
    return tokens_df.select(
        *keep_cols, F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
