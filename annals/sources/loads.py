"""Load data into stored tables using the write-audit-publish (WAP) pattern.

A *load* is a plain Parquet write to a new directory. Its primary key and accepted values are then
audited, and only if the audit passes is the load published with an empty marker file::

    actors/
        000001_replace_1970..2020_5f0c2a9e/current_year=1970/part-...
        000002_replace_2021..2021_b71d03c4/current_year=2021/part-...
        _published/000001_replace_1970..2020_5f0c2a9e
        _published/000002_replace_2021..2021_b71d03c4

Readers see only published loads. As a result, rejected or partially written loads are invisible, a
job can read the table it writes to, and no file is ever overwritten or deleted. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from annals.operators.integrity import require_primary_key
from annals.runtime.session import unsorted_writes
from annals.sources.files import list_child_names, create_marker

CREATE = "create"
REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
BUCKET_COLUMN = "key_bucket"
_SCOPE_PATTERN = re.compile(r"[A-Za-z0-9.-]*")
# Each open file buffers one row group, so keep row groups small for tasks that write many files.
_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, keys and partitioning.

    If ``primary_key`` is set, a load is rejected when it has null or duplicate keys, or when a
    column contains a value not listed in ``labels``. An upsert replaces all existing rows with a
    matching ``upsert_key``, which defaults to the primary key. Loads are partitioned by the
    ``period`` column, or hashed on ``bucket_by`` into ``buckets``, so a batch reads only the
    partitions it affects. The partitioning must not change once the table exists.
    ``gather_buckets`` reduces the number of files per bucket at the cost of an extra shuffle per
    load.
    """

    name: str
    schema: str
    primary_key: tuple[str, ...] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    upsert_key: tuple[str, ...] = ()
    period: str | None = None
    bucket_by: str | None = None
    buckets: int = 16
    write_options: Mapping[str, str] = field(default_factory=dict)
    gather_buckets: bool = True

    def __post_init__(self) -> None:
        if self.labels and not self.primary_key:
            raise ValueError(
                f"{self.name}: labels are audited with a primary key, so declare one"
            )


class Load(NamedTuple):
    """A single write to a table. ``scope`` is a period range or a tag supplied by the writer."""

    number: int
    mode: str
    scope: str
    token: str

    @classmethod
    def parse(cls, name: str) -> Load:
        """Parse a load from its directory or marker name."""
        number, mode, scope, token = name.split("_")
        return cls(int(number), mode, scope, token)

    @property
    def name(self) -> str:
        """The name of the load's directory and marker file."""
        return f"{self.number:06d}_{self.mode}_{self.scope}_{self.token}"


class LoadFolder:
    """Manages the loads in the table directory ``<base_dir>/<spec.name>``."""

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{base_dir}/{spec.name}"
        self.schema = StructType.fromDDL(spec.schema)

    def loads(self) -> list[Load]:
        """Return the published loads, oldest first."""
        return sorted(
            map(Load.parse, list_child_names(self.spark, f"{self.path}/_published"))
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.loads():
            load = self._next_load(CREATE, "")
            self._no_rows().write.parquet(self._folder_of(load))
            self.publish(load)

    def publish(self, load: Load) -> None:
        """Make a staged load visible to readers by creating its marker file."""
        create_marker(self.spark, f"{self.path}/_published/{load.name}")

    def _stage(self, df: DataFrame, mode: str, scope: str, *extra_exprs: str) -> Load:
        """Write the declared columns and any ``extra_exprs`` as a new load, then audit it."""
        spec = self.spec
        load = self._next_load(mode, scope)
        cast_exprs = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
        ]
        df = df.selectExpr(*cast_exprs, *extra_exprs)
        partition_col = spec.period
        if spec.bucket_by:
            df = df.withColumn(BUCKET_COLUMN, self._bucket())
            partition_col = BUCKET_COLUMN
            if spec.gather_buckets:
                # Unlike repartition, rebalance splits a skewed bucket across multiple tasks.
                df = df.hint("rebalance", BUCKET_COLUMN)
        self._write(df, load, partition_col)
        if spec.primary_key:
            # The audit reads back only the key and label columns, which avoids recomputing the
            # DataFrame or shuffling its other columns.
            staged_df = self._scan([self._folder_of(load)])
            require_primary_key(staged_df, spec.primary_key, spec.labels, spec.name)
        return load

    def _write(
        self,
        df: DataFrame,
        load: Load,
        partition_col: str | None,
        mode: str | None = None,
    ) -> None:
        row_group_options = (
            {"parquet.block.size": _ROW_GROUP_BYTES} if partition_col else {}
        )
        writer = df.write.options(**{**row_group_options, **self.spec.write_options})
        with unsorted_writes(df.sparkSession):
            writer.parquet(self._folder_of(load), mode=mode, partitionBy=partition_col)

    def _next_load(self, mode: str, scope: str) -> Load:
        if not _SCOPE_PATTERN.fullmatch(scope):
            raise ValueError(
                f"a tag holds only letters, digits, dots and hyphens: {scope!r}"
            )
        last_number = max((load.number for load in self.loads()), default=0)
        return Load(last_number + 1, mode, scope, uuid.uuid4().hex[:8])

    def _bucket(self) -> Column:
        key_field = self.schema[self.spec.bucket_by]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)),
            lit(self.spec.buckets),
        )

    def _folder_of(self, load: Load) -> str:
        return f"{self.path}/{load.name}"

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        if not paths:
            return self._no_rows(schema)
        # Only periods need partition discovery: a period is a column, a bucket is just a directory.
        reader = self.spark.read.options(
            recursiveFileLookup=not self.spec.period, **options
        )
        return reader.schema(schema or self.schema).parquet(*paths)

    def _no_rows(self, schema: StructType | None = None) -> DataFrame:
        # limit(0) lets the optimizer detect that the DataFrame is empty.
        return self.spark.createDataFrame([], schema or self.schema).limit(0)
