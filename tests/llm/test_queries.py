"""Test queries on full sample tables against DuckDB, reference implementations and held-out labels."""

from __future__ import annotations

import html
import re
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from annals.llm import queries, sql
from annals.llm.__main__ import QUERIES, main
from annals.llm.tables import read_table
from tests.llm import plain
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def table(spark, medium_dir):
    return lambda name: read_table(spark, medium_dir, name)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement, learnt",
    [
        (
            queries.document_likelihoods,
            sql.UNIGRAM_LIKELIHOODS,
            ["score", "bits_per_byte"],
        ),
        (queries.rendered_conversations, sql.RENDERED_CONVERSATIONS, []),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, []),
    ],
    ids=["likelihoods", "conversations", "overlap"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement, learnt):
    assert_matches_sql(query(spark, medium_dir).drop(*learnt), medium_dir, statement)


def test_nearest_embeddings(spark, medium_dir, table):
    vectors = dict(table("embeddings").collect())
    exact_neighbours = plain.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    pairs_df = queries.nearest_embeddings(spark, medium_dir).select(
        "query_id", "vec_id"
    )
    actual_pairs = set(pairs_df.collect())
    assert sum(
        (query_id, vec_id) in actual_pairs
        for query_id, _, vec_id, _ in exact_neighbours
    ) >= 0.95 * len(exact_neighbours)


def test_document_tokens(spark, medium_dir, table, tokenizer_file):
    docs = table("documents").collect()
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [doc.text for doc in docs]
    )
    assert_rows_equal(
        queries.document_tokens(spark, medium_dir),
        [
            (
                doc.doc_id,
                len(tokens),
                digest(",".join(map(str, tokens.ids))),
                digest(doc.text),
            )
            for doc, tokens in zip(docs, encodings)
        ],
    )


def test_document_languages(spark, medium_dir, table):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        table("documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )


def test_page_texts(spark, medium_dir, table):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in table("pages").collect()
    ]
    assert_rows_equal(
        queries.page_texts(spark, medium_dir), [(*page, len(page[2])) for page in pages]
    )


def test_duplicate_groups(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    fingerprints = {doc.doc_id: plain.simhash(doc.text) for doc in docs}
    component_ids = plain.hamming_components(fingerprints, 3)
    assert_rows_equal(
        queries.duplicate_groups(spark, small_dir),
        [
            (doc_id, f"{bits:016x}", component_ids[doc_id])
            for doc_id, bits in fingerprints.items()
        ],
    )


def test_personal_data(spark, medium_dir, table):
    expected = []
    for doc in table("documents").collect():
        spans = plain.find_pii_spans(doc.text)
        counts = [
            sum(span[2] == pii_type for span in spans)
            for pii_type in plain.PII_PATTERNS
        ]
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        )
        expected.append(
            (doc.doc_id, *counts, digest(serialized_spans), serialized_spans)
        )
    assert_rows_equal(queries.personal_data(spark, medium_dir), expected)


def test_document_toxicity(spark, medium_dir, table):
    predictions_df = queries.document_toxicity(spark, medium_dir).join(
        table("labels"), "doc_id"
    )
    rates_by_label_df = (
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted")
    )
    assert all(
        abs(label - positive_rate) <= 0.1
        for label, positive_rate in rates_by_label_df.collect()
    )


@pytest.mark.usefixtures("tokenizer_file")
@pytest.mark.parametrize("name", QUERIES)
def test_cli_writes_empty_result_for_empty_tables(spark, tmp_path, folder, name):
    main([name, write_corpus(tmp_path), folder])
    assert spark.read.parquet(folder).isEmpty()
