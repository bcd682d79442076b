"""Session-level helpers: working folders, table reading and time zone.

Jobs write intermediate and published tables below a shared working folder.
On a cluster that folder is ``spark.checkpoint.dir`` (it must be on storage all
executors see); a local session without that setting gets a fresh temporary
folder, which is also registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and texts of timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let a JSON object repeat a key, the last value counting, instead of failing to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme Spark gives it, for file libraries that take a bare path as local."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri().toString()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; jobs keep their "
            "tables, manifests and stream checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="quay-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, below the checkpoint root.

    Each call returns a path no earlier run used, so reruns never read
    or overwrite another run's files.
    """
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", label)
    return f"{checkpoint_root(spark)}/quay-runs/{safe}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    return path[5:] if path.startswith("file:") else path
