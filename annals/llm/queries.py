"""Queries that run each operator on a full corpus table, given a session and an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from annals.llm import (
    bpe,
    chats,
    decontamination,
    extraction,
    language_id,
    neighbours,
    pii,
    ppm,
    simhash,
    toxicity,
    unigram,
)
from annals.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM (``score``) and word unigrams (``base_score``).

    Both models are trained on four fifths of the documents; the rest are marked ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, of=5)
    baseline = unigram.fit_unigram(docs.filter(~held_out))
    scored = ppm.score_texts(
        docs, ppm.fit_ppm(docs.filter(~held_out)), words=baseline.weights
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.items").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        baseline.log10_probability(col("words")).alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each text's token count, with digests of its token ids and of the decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return chats.render_conversations(read_table(spark, data_dir, "conversations"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash over 3-word shingles and its group at Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's PII match count per rule, a digest of those matches, and all ``spans``."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    rule_matches = F.filter("spans", lambda span: span["kind"] != pii.DISCOVERED_KIND)
    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in pii.RULES],
        sha2(serialize_spans(rule_matches), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text's 13-gram word overlap with benchmark items and flag contaminated texts."""
    overlap = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, training on the labelled documents that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the model used by ``document_toxicity``, holding out a fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, of=5))
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(toxicity.with_labels(docs, labels), corpus=docs)


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize documents, returning the ``document_tokens`` columns plus the token ``ids``.

    ``tokenizer`` is a file path and defaults to the 50k tokenizer in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.round_trip(docs, bpe.load_vocabulary(path)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
