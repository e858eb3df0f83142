"""Size-limited stratified sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, row_number, xxhash64

from annals.operators.joins import prepare_lookup_table
from annals.runtime.scratch import materialize


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct full texts per class as ``label_col``, ``text`` and ``rank``.

    Selects the texts with the lowest hashes, so ids, row order and duplicates have no effect.
    Only hashes are ranked, after a threshold prefilters them to about twice the sample size.
    """
    hashed_texts = df.select(label_col, "text", xxhash64("text").alias("draw"))
    hashes = materialize(hashed_texts.drop("text"), "draws")
    class_sizes = hashes.groupBy(label_col).agg(
        approx_count_distinct("draw").alias("class_size")
    )
    sampled = (
        hashes.join(prepare_lookup_table(class_sizes, "class-sizes"), label_col)
        .filter((col("draw") / 2.0**64 + 0.5) * col("class_size") <= 2 * limit + 20)
        .select(label_col, "draw")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy(label_col).orderBy("draw"))
        )
        .filter(col("rank") <= limit)
    )
    return (
        hashed_texts.join(prepare_lookup_table(sampled, "sample"), [label_col, "draw"])
        .drop("draw")
        .distinct()
    )
