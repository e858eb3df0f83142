"""Build customer spending tier history from orders using the cumulative and SCD Type 2 patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from annals.functions.bands import Bands
from annals.operators.cumulative import CumulativeSpec, cumulate_spans
from annals.operators.scd import Scd2Spec, merge_adjacent
from annals.sources.inputs import read_input

# Tier thresholds for a customer's average order price in a year.
TIER_BANDS = Bands(
    above={"star": 400_000, "good": 350_000, "average": 300_000}, lowest="bad"
)

SPENDING_SPEC = CumulativeSpec(
    key=("c_custkey",),
    period="year",
    measure="price",
    bands=TIER_BANDS,
    band="tier",
    as_of="as_of_year",
)
TIER_VERSIONING = Scd2Spec(
    key=("c_custkey",),
    tracked=("tier", "is_active"),
    period="as_of_year",
    start="start_year",
    end="end_year",
)


def customer_tier_history(
    spark: SparkSession, data_dir: str, first_year: int = 1995, last_year: int = 2001
) -> DataFrame:
    """Return the yearly SCD Type 2 history of spending tier and activity for known customers."""
    orders_df = read_input(spark, data_dir, "orders").select(
        col("o_custkey").alias("c_custkey"),
        year("o_orderdate").alias("year"),
        # Use decimals so floating-point error cannot push a mean exactly at a threshold above it.
        col("o_totalprice").try_cast("decimal(38, 2)").alias("price"),
    )
    spans_df = cumulate_spans(
        orders_df, SPENDING_SPEC, first_year, last_year, "start_year", "end_year"
    )
    versions_df = merge_adjacent(spans_df, TIER_VERSIONING)
    return read_input(spark, data_dir, "customer").join(versions_df, "c_custkey")
