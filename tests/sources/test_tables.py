"""Tests for stored tables: publishing, load validation, and read visibility."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error

from annals.errors import IntegrityError
from annals.runtime.session import MAX_FILE_WRITERS_CONF, settings, unsorted_writes
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable, Table
from tests.support import (
    assert_rows_equal,
    executed_plan,
    get_file_mtimes,
    create_dataframe,
)

SCHEMA = "id int, year int, label string"
YEARLY_SPEC = TableSpec(
    "yearly", SCHEMA, ("id", "year"), labels={"label": ("a", "b")}, period="year"
)
UPSERT_SPEC = TableSpec("keyed", SCHEMA, upsert_key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, SCHEMA, values)


@pytest.fixture
def yearly(spark, folder):
    return PeriodTable(spark, folder, YEARLY_SPEC)


@pytest.fixture
def keyed(spark, folder):
    return Table(spark, folder, UPSERT_SPEC)


@pytest.fixture
def bucketed(spark, folder):
    return Table(spark, folder, replace(UPSERT_SPEC, bucket_by="id"))


def test_create_writes_empty_table_with_schema(spark, yearly):
    yearly.create()
    yearly.create()
    (load,) = yearly.loads()
    assert (
        spark.read.parquet(f"{yearly.path}/{load.name}").schema == yearly.read().schema
    )
    assert yearly.read().isEmpty() and yearly.last_period() is None


def test_columns_are_resolved_by_name(spark, keyed):
    keyed.replace(
        create_dataframe(
            spark, "label string, extra int, year bigint, id int", [("a", 0, 2, 1)]
        )
    )
    assert_rows_equal(keyed.read(), [(1, 2, "a")])


@pytest.mark.parametrize(
    "bad_row, message",
    [
        ((None, 1, "a"), "null key at id=None, year=1"),
        ((2, 1, "b"), "repeated key at id=2, year=1"),
        ((3, 1, "A"), "unknown label 'A' in label at id=3"),
        ((3, 9, "a"), "year=9 lies outside"),
    ],
)
def test_rejected_load_leaves_table_unchanged(yearly, rows, bad_row, message):
    yearly.replace(rows((1, 1, None)), 1)
    with pytest.raises(IntegrityError, match=message):
        yearly.replace(rows((2, 1, "a"), bad_row), 1)
    assert_rows_equal(yearly.read(), [(1, 1, None)])


def test_failed_or_unpublished_write_is_not_visible(spark, yearly, rows):
    failing_df = spark.range(4).withColumns(
        {"year": lit(1), "label": raise_error("disk full")}
    )
    with pytest.raises(PySparkException, match="disk full"):
        yearly.replace(failing_df, 1)
    staged = yearly.stage(rows((1, 1, "a")), 1)
    assert yearly.periods() == []
    yearly.publish(staged)
    assert_rows_equal(yearly.read(), [(1, 1, "a")])


def test_replace_and_read_touch_only_requested_period(yearly, rows, folder):
    yearly.replace(rows((1, -1, "a"), (1, 0, "a"), (1, 1, "a")), -1, 2)
    mtimes_before = get_file_mtimes(folder)
    yearly.replace(rows((2, 0, "b")), 0)
    yearly.replace(rows(), 1)

    assert yearly.periods() == [-1, 0, 1, 2]
    assert_rows_equal(yearly.read(), [(1, -1, "a"), (2, 0, "b")])
    assert all("year=-1" in path for path in yearly.read(-1).inputFiles())
    assert mtimes_before.items() <= get_file_mtimes(folder).items()


def test_period_cannot_be_skipped(yearly, rows):
    assert yearly.read_previous(5).isEmpty()
    yearly.replace(rows((1, 5, "a")), 5)
    with pytest.raises(IntegrityError, match="cannot load 5 without 4"):
        yearly.read_previous(5)
    assert_rows_equal(yearly.read_previous(6), [(1, 5, "a")])
    with pytest.raises(IntegrityError, match="cannot load 7 without 6"):
        yearly.read_previous(7)


def test_upsert_applies_until_period_is_replaced(yearly, rows):
    yearly.replace(rows((1, 1, "a"), (2, 1, "a"), (5, 1, "a"), (1, 2, "a")), 1, 2)
    keys = rows((1, 1), (3, 2), (5, 1)).drop("label")
    yearly.upsert(rows((1, 1, "b"), (3, 2, "b")), keys, 1, 2)
    yearly.replace(rows((4, 2, "a")), 2)
    assert_rows_equal(yearly.read(), [(1, 1, "b"), (2, 1, "a"), (4, 2, "a")])


def test_raw_sql_for_latest_load_per_key_sees_tombstones(spark, yearly, rows):
    yearly.replace(
        rows((1, 1, "a"), (2, 1, "a"), (3, 1, "a"), (4, 1, "a"), (1, 2, "a")), 1, 2
    )
    yearly.upsert(rows(), rows((2, 1), (3, 1)).drop("label"), 1, 2)
    yearly.upsert(
        rows((1, 1, "b"), (3, 1, "b")), rows((1, 1), (3, 1), (1, 2)).drop("label"), 1, 2
    )

    loads_sql = " UNION ALL ".join(
        f"SELECT id, year, label, {'is_withdrawn' if load.mode == 'upsert' else 'false'} AS gone, "
        f"{load.number} AS number FROM parquet.`{yearly.path}/{load.name}`"
        for load in yearly.loads()
    )
    is_latest = expr("number = max(number) OVER (PARTITION BY id, year)")
    sql_result = (
        spark.sql(loads_sql)
        .withColumn("latest", is_latest)
        .filter("latest AND NOT gone")
    )
    expected = [(1, 1, "b"), (3, 1, "b"), (4, 1, "a")]
    assert_rows_equal(sql_result.select("id", "year", "label"), expected)
    assert_rows_equal(yearly.read(), expected)


def test_legacy_tombstone_layout_is_rejected_until_period_is_replaced(yearly, rows):
    yearly.replace(rows((1, 1, "a")), 1)
    yearly.upsert(rows(), rows().drop("label"), 1)
    rows((1, 1)).drop("label").write.parquet(
        f"{yearly.path}/{yearly.loads()[-1].name}.keys"
    )
    with pytest.raises(IntegrityError, match="outdated layout"):
        yearly.read()
    yearly.replace(rows((2, 1, "a")), 1)
    assert_rows_equal(yearly.read(), [(2, 1, "a")])


def test_upsert_replaces_all_rows_with_matching_keys(keyed, rows):
    keyed.replace(rows((1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (None, 1, "old")))
    snapshot_before = keyed.read()
    keyed.upsert(rows((1, 3, "second"), (None, 3, "second")))
    keyed.append(rows((2, 4, "added")))
    keyed.upsert(rows((1, 5, "third")))

    expected = [(1, 5, "third"), (None, 3, "second"), (2, 1, "old"), (2, 4, "added")]
    assert_rows_equal(keyed.read(), expected)
    assert_rows_equal(
        keyed.read(among=rows((1,), (None,), (9,)).select("id")), expected[:2]
    )
    assert_rows_equal(snapshot_before.select("label").distinct(), [("old",)])


def test_merge_writes_only_batch_keys_regardless_of_batch_size(spark, bucketed):
    def merge_batch(row_count, tag):
        batch = spark.range(row_count).selectExpr("int(id) AS id", "1 AS year")

        def increment_year(existing):
            grouped = existing.drop("label").union(batch).groupBy("id")
            return grouped.agg(F.sum("year").alias("year"), lit("a").alias("label"))

        bucketed.merge(batch.select("id"), increment_year, tag)

    merge_batch(50_000, "first")
    merge_batch(3, "small")
    merge_batch(40_000, "large")
    assert [bucketed.read_load(tag).count() for tag in ("small", "large")] == [
        3,
        40_000,
    ]
    assert_rows_equal(
        bucketed.read().groupBy("year").count(), [(3, 3), (2, 39_997), (1, 10_000)]
    )


def test_small_key_lookup_prunes_buckets(spark, bucketed, rows):
    bucketed.replace(rows(*[(row_id, 1, "old") for row_id in (None, *range(500))]))
    bucketed.upsert(rows(*[(row_id, 2, "new") for row_id in range(100)]))
    for key, expected in [
        (7, (7, 2, "new")),
        (300, (300, 1, "old")),
        (None, (None, 1, "old")),
    ]:
        actual = bucketed.read(among=create_dataframe(spark, "id bigint", [(key,)]))
        assert (
            len(set(re.findall(r"key_bucket=\d+", " ".join(actual.inputFiles())))) == 1
        )
        assert_rows_equal(actual, [expected])


def test_tagged_write_is_idempotent_even_after_compaction(keyed, rows):
    keyed.upsert(rows((1, 1, "first"), (2, 1, "first")), tag="one")
    keyed.upsert(rows((1, 2, "second")), tag="two")
    assert len(keyed.compact()) == 2 and keyed.compact() == []
    keyed.append(rows((3, 3, "third")), tag="three")
    keyed.upsert(rows((1, 1, "first")), tag="one")

    assert_rows_equal(
        keyed.read(), [(1, 2, "second"), (2, 1, "first"), (3, 3, "third")]
    )
    assert not any("_upsert_" in path for path in keyed.read().inputFiles())
    assert_rows_equal(keyed.read_load("three"), [(3, 3, "third")])


def test_labels_and_upserts_require_key(spark, folder, rows):
    with pytest.raises(ValueError, match="primary key"):
        TableSpec("labelled", SCHEMA, labels=YEARLY_SPEC.labels)
    with pytest.raises(ValueError, match="no key"):
        Table(spark, folder, TableSpec("log", SCHEMA)).upsert(rows((1, 1, "a")))


def test_tag_with_path_traversal_is_rejected(keyed, rows):
    with pytest.raises(ValueError, match="tag"):
        keyed.append(rows((1, 1, "a")), tag="../elsewhere")


def test_partitioned_write_does_not_sort(spark, folder):
    table = PeriodTable(spark, folder, TableSpec("unaudited", SCHEMA, period="year"))
    table.replace(
        spark.range(100).selectExpr("id", "id % 5 AS year", "'a' AS label"), 0, 4
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(
        table.read().groupBy("year").count(), [(year, 20) for year in range(5)]
    )


def test_nested_unsorted_writes_restore_conf_on_outermost_exit(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "64"
        assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "64"
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None


@pytest.mark.parametrize("few_shared", [True, False])
def test_large_loads_are_merged_only_on_overlapping_keys(
    spark, folder, rows, monkeypatch, few_shared
):
    monkeypatch.setattr(
        "annals.operators.joins.BROADCAST_ROWS", 10 if few_shared else 0
    )
    table = Table(
        spark, folder, replace(UPSERT_SPEC, upsert_key=("id", "year"), bucket_by="id")
    )
    table.upsert(
        rows((1, 1, "a"), (1, 2, "a"), (2, 1, "a"), (None, 1, "a"), (None, 2, "a"))
    )
    table.upsert(rows((1, 1, "b"), (3, 1, "b")))
    table.upsert(rows((3, 1, "c"), (None, 1, "c")))
    unchanged_rows = [(1, 2, "a"), (2, 1, "a"), (None, 2, "a")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = table.read()
        assert (
            re.search("BroadcastHashJoin .* LeftAnti", executed_plan(actual))
            or not few_shared
        )
        assert_rows_equal(
            actual, [*unchanged_rows, (1, 1, "b"), (3, 1, "c"), (None, 1, "c")]
        )
        keys = create_dataframe(spark, "id int, year int", [(1, 1), (None, 1), (2, 2)])
        assert_rows_equal(table.read(among=keys), [(1, 1, "b"), (None, 1, "c")])
