"""The corpus tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annals.sources.inputs import input_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only its declared columns and casting them to the schema.

    Single-precision vectors are not cast, since widening would only double their size.
    """
    df = spark.read.parquet(input_path(data_dir, name)).select(*TABLE_SCHEMAS[name])
    columns_to_cast = [column for column, dtype in df.dtypes if dtype != "array<float>"]
    return df.withColumns(
        {c: col(c).cast(TABLE_SCHEMAS[name][c]) for c in columns_to_cast}
    )
