"""Publishing tables: versioned Parquet folders, manifests and catalog entries.

Spark cannot overwrite a path it is reading from (and would leave it empty), and
plain Parquet has no transactions.  So every change writes a complete new
version folder below the table root and then points readers at it: the catalog
entry is re-pointed and a manifest lists the version's data files for engines
that read file lists.  One writer per table at a time; no version is deleted
here, since a lazily evaluated reader may still hold it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote_ident(name: str) -> str:
    """Backquote an identifier (``db.t`` becomes ``\\`db\\`.\\`t\\```)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def normalise_location(path: str) -> str:
    """A folder location with exactly one trailing slash."""
    return path.rstrip("/") + "/"


def new_version_path(root: str) -> str:
    """A version folder below ``root`` that no earlier write used."""
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as a new Parquet version below ``root`` and return its folder."""
    path = new_version_path(root)
    data = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = data.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def columns_ddl(schema: StructType) -> str:
    """Column definitions of a schema for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files under a table folder, from a file listing (no scan)."""
    return sorted(spark.read.parquet(path).inputFiles())


def publish_manifest(spark: SparkSession, data_path: str, manifest_path: str) -> str:
    """Write a text manifest naming exactly the data files of ``data_path``.

    The listing replaces any earlier one at ``manifest_path``, so engines that
    read the manifest see only the current version's files.
    """
    files = data_files(spark, data_path)
    listing = spark.createDataFrame([(f,) for f in files], "value string")
    listing.coalesce(1).write.mode("overwrite").text(manifest_path)
    return manifest_path


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read only the files a manifest names."""
    files = [r.value for r in spark.read.text(manifest_path).collect()]
    if not files:
        raise ValueError(f"manifest {manifest_path} lists no files")
    return spark.read.parquet(*files)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: Sequence[str] | None = None,
    ddl: str | None = None,
) -> None:
    """Create the catalog table over ``location`` if absent, else re-point it there.

    A partitioned table is a view over a table of its own for each version, since its
    partitions can't be changed in one step; replacing the view switches readers at once.
    Tables of earlier versions stay until their owner drops them.  Give ``ddl`` where
    partition values could be read as another type.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name.split('.')[0])}")
    if partition_by:
        table = new_version_name(spark, name)
        parts = ", ".join(quote_ident(p) for p in partition_by)
        ddl = ddl or columns_ddl(spark.read.parquet(location).schema)
        spark.sql(f"CREATE TABLE {quote_ident(table)} ({ddl}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {quote_ident(table)} RECOVER PARTITIONS")
        switch_view(spark, name, table)
        return
    ident = quote_ident(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
    else:
        cols = f"({ddl}) " if ddl else ""
        spark.sql(f"CREATE TABLE {ident} {cols}USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {ident}")


def new_version_name(spark: SparkSession, name: str) -> str:
    """A name for the table behind one version of the view ``name``; its database is made if absent."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name.split('.')[0])}")
    return f"{name}_{uuid.uuid4().hex[:12]}"


def switch_view(spark: SparkSession, name: str, table: str, columns: Sequence[str] = ("*",)) -> None:
    """Let the view ``name`` show ``table`` from now on; queries that run already keep what they read."""
    shown = ", ".join(c if c == "*" else quote_ident(c) for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_ident(name)} AS SELECT {shown} FROM {quote_ident(table)}")


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    name: str | None = None,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
    manifest: bool = True,
) -> str:
    """Create or replace a table: new version, manifest, then catalog entry.

    Returns the version folder.  If the write fails (for example on a merge
    conflict) nothing is re-pointed and readers keep the previous version.
    """
    path = write_version(df, root, partition_by=partition_by, sort_by=sort_by)
    if manifest:
        publish_manifest(spark, path, f"{root.rstrip('/')}/_manifest")
    if name:
        register_table(spark, name, path, partition_by=partition_by, ddl=columns_ddl(df.schema))
    return path


def publish_external_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, location: str
) -> str:
    """Write Parquet, derive DDL from the written schema and create the table if absent.

    The database is created when missing; an existing table is left in place.
    Returns the normalised location.
    """
    loc = normalise_location(location)
    df.write.mode("overwrite").parquet(loc)
    written = spark.read.parquet(loc).schema
    ddl = columns_ddl(written)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(database + '.' + table)} ({ddl}) "
        f"USING parquet LOCATION '{loc}'"
    )
    return loc


def create_append(spark: SparkSession, df: DataFrame, name: str, location: str) -> None:
    """Create the table from the frame's own schema if absent, then append the rows.

    A second run appends again: there is no key, so reruns duplicate rows.
    """
    ddl = df.schema.toDDL()
    ident = quote_ident(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} ({ddl}) USING parquet LOCATION '{normalise_location(location)}'")
    df.write.mode("append").insertInto(name)


def replicate_table(spark: SparkSession, name: str, prefix: str = "repl_") -> str | None:
    """Drop and recreate ``<prefix><table>`` over the same files as ``name``.

    The replica keeps columns, partitioning, format and location; dropping it
    leaves the data alone because its location is external.  A table whose name
    already starts with the prefix is skipped (returns None).
    """
    db, _, tbl = name.rpartition(".")
    if tbl.startswith(prefix):
        return None
    replica = f"{db + '.' if db else ''}{prefix}{tbl}"
    location = table_location(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(replica)}")
    spark.sql(f"CREATE TABLE {quote_ident(replica)} LIKE {quote_ident(name)} LOCATION '{location}'")
    parts = spark.catalog.listColumns(name)
    if any(c.isPartition for c in parts):
        spark.sql(f"ALTER TABLE {quote_ident(replica)} RECOVER PARTITIONS")
    return replica


def compact_small_files(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    target_bytes: int = 134_217_728,
) -> str:
    """Rewrite a partitioned table so each partition has at most one small file.

    Rows are spread by partition value into files of one and a half times the
    target on average (at least one file), sized from the Parquet file sizes in
    ``_metadata``, so every file of a split partition stays above the limit
    and a smaller partition becomes one file.  ``df`` must be a direct
    file scan of the table.  Returns the new version folder.
    """
    cols = df.columns
    keyed = df.select(
        *cols,
        *[F.col(p).alias(f"_k{i}") for i, p in enumerate(partition_by)],
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_size").alias("_s"),
    )
    sizes = (
        keyed.select(*[f"_k{i}" for i in range(len(partition_by))], "_f", "_s")
        .dropDuplicates(["_f"])
        .groupBy(*[f"_k{i}" for i in range(len(partition_by))])
        .agg(F.sum("_s").alias("_bytes"))
        .select(
            *[F.col(f"_k{i}").alias(f"_j{i}") for i in range(len(partition_by))],
            F.greatest(F.lit(1), F.floor(F.col("_bytes") / F.lit(1.5 * target_bytes))).alias("_nfiles"),
        )
    )
    cond = [F.col(f"_k{i}").eqNullSafe(F.col(f"_j{i}")) for i in range(len(partition_by))]
    spread = keyed.join(sizes, cond, "left")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_nfiles"))
    out = spread.withColumn("_bucket", bucket).repartition(*[F.col(p) for p in partition_by], F.col("_bucket"))
    path = new_version_path(root)
    out.select(*cols).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path
