"""Test the pipeline on a synthetic corpus with an injected test case for each stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from annals.llm.bpe import decode, load_vocabulary
from annals.llm.tables import TABLE_SCHEMAS, read_table
from annals.operators import joins
from annals.runtime.session import settings
from tests.llm.support import prose, rant, with_conflicting_columns, write_corpus
from tests.support import assert_rows_equal, create_dataframe

RANDOM = Random(1)
ITEM = prose(RANDOM, 20)
LONG = prose(RANDOM, 5000)
CLEAN_DOCS = {n: prose(RANDOM, 40) for n in range(60)} | {200: LONG, 201: None}
TOXIC_DOCS = {n: rant(RANDOM, 40) for n in range(100, 130)}
INJECTED_DOCS = {
    300: "you 1d10t, you s t u p i d moron",
    301: LONG,
    302: f"{LONG} sken",
    303: "",
    304: f"{prose(RANDOM, 30)} {ITEM}",
    305: "sken ann@mail.example udaf",
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": {*TOXIC_DOCS, 300},
    "near_dedup": {301, 302, 303},
    "decontamination": {304},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        benchmark=[("1", ITEM)],
    )


def test_pipeline_keeps_clean_documents_with_broadcast_disabled(
    spark, corpus_dir, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert_rows_equal(
        decode(tokens_df, load_vocabulary(tokenizer_file)).select("doc_id", "decoded"),
        [
            *[(doc_id, text or "") for doc_id, text in CLEAN_DOCS.items()],
            (305, "sken [EMAIL] udaf"),
        ],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_drops_only_expected_rows_and_returns_document_schema(
    spark, corpus_dir, name, stage
):
    docs_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "score spans row fingerprint"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert dict(result_df.dtypes) == TABLE_SCHEMAS["documents"]
    rows = result_df.collect()
    assert {row.doc_id for row in rows} == (
        CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    ).keys() - DROPPED_IDS_BY_STAGE.get(name, ())
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


@pytest.mark.usefixtures("tokenizer_file")
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_null_ids_and_only_deduplication_drops_duplicates(
    spark, corpus_dir, name, stage
):
    rows = [
        (None, None),
        (None, CLEAN_DOCS[0]),
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[2]),
        (2, LONG),
        (2, LONG),
    ]
    schema = ", ".join(map(" ".join, TABLE_SCHEMAS["documents"].items()))
    docs_df = create_dataframe(
        spark, schema, [(*row, None, None, None) for row in rows]
    )
    result_df = stage(
        spark,
        with_conflicting_columns(docs_df, "old_length ids decoded n_tokens"),
        corpus_dir,
    )
    expected = rows[:-1] if name == "near_dedup" else rows
    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id, _ in expected])


@pytest.mark.usefixtures("tokenizer_file")
def test_pipeline_returns_empty_result_for_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
