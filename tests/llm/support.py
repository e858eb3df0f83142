"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from annals.llm.tables import TABLE_SCHEMAS
from tests.support import create_arrow_table, create_dataframe

DOC_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "ÉCOLE école İ ß no-break space",
    "日本語のテキスト 😀😀 ﻿\x00",
    "12 345 !!! ???",
    "a" * 5000,
]
# Syllables for synthetic languages. The first two overlap heavily, as do the last two.
SYLLABLES = {
    "da": "sk en er st ud af øj gt".split(),
    "sv": "sk en er st ut av öj kt".split(),
    "es": "la do ra que ción ll ñ ue".split(),
    "pt": "la do ra que ção lh nh ou".split(),
}
INSULTS = ["idiot", "stupid", "loser", "moron"]


def prose(random: Random, words: int, lang: str = "da") -> str:
    """Generate text with the given number of words in a synthetic language."""
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randint(2, 4)))
        for _ in range(words)
    )


def rant(random: Random, words: int) -> str:
    """Generate toxic text by shuffling two or three insults into ``prose`` output."""
    tokens = prose(random, words).split() + random.choices(
        INSULTS, k=random.randint(2, 3)
    )
    return " ".join(random.sample(tokens, len(tokens)))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with ids starting at 0."""
    return create_dataframe(spark, DOC_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add the named columns to test for name collisions, plus the edge cases ``_`` and ``a.b``."""
    return df.selectExpr(
        "*", *[f"'clash' AS `{name}`" for name in [*names.split(), "_", "a.b"]]
    )


def write_corpus(directory, **tables) -> str:
    """Write all corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in columns.items()
        )
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)
