"""Helpers for input DataFrames that may have null or duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from annals.operators.joins import prepare_lookup_table


def as_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = get_unused_column_name(df)
    with_struct = df.withColumn(temp_col, struct_expr)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: with_struct[temp_col][name] for name in field_names}
    ).drop(temp_col)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a composite ``doc_id`` key that disambiguates null or duplicate ids.

    The keys sort in id order, with nulls last.
    """
    return docs.select(_build_document_key().alias("doc_id"), "text")


def filter_by_document_keys(
    docs: DataFrame, keyed_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join documents to rows keyed by the ``doc_id`` from ``select_keyed_texts``.

    The documents are not shuffled as long as the keys are small enough to broadcast.
    """
    key_col = get_unused_column_name(docs)
    keys = prepare_lookup_table(
        keyed_df.select(col("doc_id").alias(key_col)), "document-keys"
    )
    return docs.join(keys, _build_document_key() == col(key_col), how)


def _build_document_key() -> Column:
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )
