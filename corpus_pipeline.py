"""From raw documents to token ids for training, in five stages.

Toxicity filtering runs first, so deduplication never keeps a toxic document over a non-toxic near
duplicate. PII is redacted only after texts have been compared, and the redacted text is tokenized.

Each stage takes the session, the previous stage's output documents, and the input directory, which
contains the labels and the benchmark. Every stage treats null text as empty, preserves nulls in
other columns, ignores columns outside the document schema, and returns empty output for empty
input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from annals.llm import decontamination, pii, queries, simhash, toxicity
from annals.llm.tables import TABLE_SCHEMAS, read_table
from annals.runtime.scratch import materialize
from annals.runtime.session import build_session

DOCUMENT_COLUMNS = list(TABLE_SCHEMAS["documents"])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the input directory's labels."""
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to the smallest document id, keeping one row if it repeats."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark_df
    )


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, updating ``n_chars`` where the text length changes."""
    redacted_df = pii.redact(
        docs.select(*DOCUMENT_COLUMNS, length("text").alias("old_length"))
    )
    n_chars = expr("if(length(text) <> old_length, length(text), n_chars)")
    return redacted_df.withColumn("n_chars", n_chars).drop("old_length")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and hashes of the ids and decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("pii", with_personal_data_masked),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input_dir).write.parquet(args.output)
