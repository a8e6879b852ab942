"""Queries that run each corpus operator on a directory of Parquet tables with default settings.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
``embeddings(vec_id, embedding)`` and ``pages(page_id, url, html)``. Each model holds out one fold
of the documents from training for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import (
    alignment,
    bpe,
    class_lm,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    quality,
    top_k,
    warc,
)
from caretally.llm.pii_examples import generate_synthetic_examples
from caretally.llm.pii_rules import RULE_KINDS
from caretally.llm.tokenizer_pair import TokenizerPair
from caretally.operators.scaling import materialize
from caretally.session import new_scratch_dir
from caretally.sources.inputs import get_table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(get_table_location(data_dir, name))


def load_word_tokenizer(vocab_dir: str | None = None) -> bpe.Tokenizer:
    """Load the end-of-word BPE tokenizer from ``vocab_dir``, which defaults to ``TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def load_tokenizer_pair(vocab_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level BPE and SentencePiece tokenizers, by default from ``TOKENIZER_DIR``."""
    vocab_dir = vocab_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair(
        f"{vocab_dir}/byte_bpe_50k.json", f"{vocab_dir}/piece_bpe_32k.model"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    tagged_docs = pii.detect_pii(
        read_corpus_table(spark, data_dir, "documents"), tagger
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return tagged_docs.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by inner product, after quantizing to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding").alias("embedding")
    )
    return top_k.top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the total word count by source weights 1, 2, 3, 1, ... and allocate it to documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(doc_sizes, mixing.cyclic_weights(doc_sizes), F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, read them back and resolve revisits."""
    archive_dir = new_scratch_dir(spark, "archives")
    responses = warc.to_response_records(read_corpus_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(responses), archive_dir)
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    ).select(
        F.col("capture_id").alias("page_id"),
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.capture_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return jaccard.jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    model = quality.train_classifier(docs, labels)
    return quality.classify(docs, model, keep=["doc_id", "held_out"])


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.train_language_identifier(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a class-based LM trained on 6 of 7 folds."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    model = class_lm.train_class_model(docs.filter("NOT held_out"))
    return class_lm.score_texts(docs, model, keep=["doc_id", "held_out"])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document's licenses and report the positions of exact common-license matches."""
    scanned_docs = licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    exact_matches = F.col("base")
    return scanned_docs.withColumn(
        "base", licenses.filter_exact_matches(licenses.COMMON_NOTICES)
    ).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["word"]).alias("first_word"),
        F.array_max(exact_matches["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(exact_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


# Covers all columns except the two that depend on fuzzy matches.
EXACT_NOTICES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), onwards AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), places AS (
    SELECT doc_id, place,
           CASE WHEN run ^@ 'gnu general public license ' THEN 'gpl'
                WHEN run ^@ 'apache license ' THEN 'apache'
                WHEN run ^@ 'cc by ' THEN 'cc-by'
                WHEN run ^@ 'mit license ' THEN 'mit' END AS label
    FROM onwards WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of every document and score the links by corpus frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return alignment.compute_link_statistics(docs, load_tokenizer_pair()).documents
