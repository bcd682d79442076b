"""Keyed tables whose changes rewrite only the partitions they touch.

Each version of a table is a list of folders, one for each value of the partition column,
so a new version takes over the folders it doesn't change.  A second such table, dealt by a
hash of the key, says in which partition each key lies; a change reads it to find the
partitions that its keys leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quay.sinks import tables
from quay.streaming.jobs import many_files

#: The size below which adaptive execution merges the tasks of a write.
_LEAST = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
BUCKETS = 16


@contextmanager
def many_writers(spark: SparkSession) -> Iterator[None]:
    """Let small partitioned writes use all cores, since each folder takes time whatever its size."""
    before = spark.conf.get(_LEAST)
    spark.conf.set(_LEAST, "16k")
    try:
        yield
    finally:
        spark.conf.set(_LEAST, before)


class PartitionedTable:
    """Versions of a table below ``root``, split by ``column``, which ``schema`` has too.

    One writer at a time.  A version that is written again replaces itself, and reads only
    earlier ones, so a repeated batch changes nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, column: str):
        self.spark, self.root, self.column = spark, root.rstrip("/"), column
        self.schema = StructType.fromDDL(schema)
        self._listed({}).write.mode("ignore").parquet(f"{self.root}/_versions/version=-1")

    def _listed(self, folders: dict[str | None, str]) -> DataFrame:
        """A version's folders as rows, without a Python worker to make them."""
        columns = [pa.array(list(c), pa.string()) for c in (folders.keys(), folders.values())]
        return self.spark.createDataFrame(pa.table(columns, names=["value", "folder"])).coalesce(1)

    def folders(self, before: int | None = None) -> dict[str | None, str]:
        """The folder of each value in the newest version, or in the newest before ``before``."""
        found = self.spark.read.schema("value string, folder string, version long").parquet(f"{self.root}/_versions")
        found = found if before is None else found.where(F.col("version") < before)
        newest = found.agg(F.max("version")).first()[0]
        return {r.value: r.folder for r in found.where(F.col("version") == newest).collect()} if newest is not None else {}

    def read(self, values: set[str | None] | None = None, before: int | None = None) -> DataFrame:
        """Rows of the given partitions, or of all."""
        folders = self.folders(before)
        wanted = [f for v, f in folders.items() if values is None or v in values]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        with many_files(self.spark):
            return self.spark.read.schema(self.schema).parquet(*wanted)

    def replace(self, rows: DataFrame, values: set[str | None], version: int) -> DataFrame:
        """Make ``rows`` the content of the given partitions in a new version, and return them as stored.

        Partitions without rows disappear, all others keep their files.
        """
        path, key = f"{self.root}/version-{version:012d}", f"_{self.column}"
        with many_writers(rows.sparkSession):
            split = rows.select(*self.schema.names, F.col(self.column).alias(key)).hint("rebalance", key)
            split.write.mode("overwrite").partitionBy(key).parquet(path)
        with many_files(self.spark):
            written = self.spark.read.schema(self.schema).parquet(path)
        # The path comes as a URI, in which a plus sign stands for itself.
        folder = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
        new = {r[0]: r[1] for r in written.select(F.col(self.column).cast("string"), folder).distinct().collect()}
        kept = {v: f for v, f in self.folders(version).items() if v not in values}
        self._listed(kept | new).write.mode("overwrite").parquet(f"{self.root}/_versions/version={version}")
        return written

    def publish(self, name: str) -> None:
        """Show the newest version as the view ``name``; readers switch with one call."""
        table = tables.new_version_name(self.spark, name)
        ident = tables.quote_ident(table)
        key = f"_{self.column}"
        self.spark.sql(f"CREATE TABLE {ident} ({tables.columns_ddl(self.schema)}, `{key}` string) USING parquet PARTITIONED BY (`{key}`) LOCATION '{self.root}'")
        places = [(v, f.replace("'", "\\'")) for v, f in self.folders().items()]
        quoted = lambda v: "null" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if places:
            self.spark.sql(f"ALTER TABLE {ident} ADD " + " ".join(f"PARTITION (`{key}` = {quoted(v)}) LOCATION '{f}'" for v, f in places))
        tables.switch_view(self.spark, name, table, self.schema.names)


class KeyedPartitions:
    """A partitioned table with unique keys and an index from each key to its partition."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, column: str):
        self.key, self.column = key, column
        self.table = PartitionedTable(spark, f"{root}/table", schema, column)
        self.index = PartitionedTable(spark, f"{root}/keys", f"{key} string, {column} string, bucket int", "bucket")

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Store ``merge(stored, changes)``, which must have a row for every key of both.

        ``stored`` are the rows of all partitions that hold or get a changed key.  Their
        names, and those of index buckets, are all that comes to the driver.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")
        changes = changes.persist()  # read by every step below
        keys = changes.select(self.key)
        try:
            buckets = {str(r[0]) for r in changes.select(bucket).distinct().collect()}
            known = self.index.read(buckets, version)
            left = known.join(keys, self.key, "left_semi").select(self.column)
            touched = {r[0] for r in left.union(changes.select(self.column)).distinct().collect()}
            written = self.table.replace(merge(self.table.read(touched, version), changes), touched, version)
            moved = written.join(keys, self.key, "left_semi").select(self.key, self.column, bucket.alias("bucket"))
            self.index.replace(known.join(keys, self.key, "left_anti").unionByName(moved), buckets, version)
        finally:
            changes.unpersist()
