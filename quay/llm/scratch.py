"""Intermediate tables of one operator run, kept on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quay.session import work_dir

#: Whether Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Scratch:
    """Writes steps of a job as Parquet, so that a lost executor costs no earlier step.

    A table can be dropped as soon as nothing reads it any more; what a returned
    DataFrame still reads stays.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_dir(spark, label)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
        """Write ``df`` and read it back; the shuffle files of the write go at once.

        ``batch_rows`` says how many rows Python functions are sent at a time.
        """
        path = f"{self.root}/{name}"
        settings = {CLEAN_UP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
        before = {k: self.spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                self.spark.conf.set(k, v)
            df.write.option("compression", "zstd").parquet(path)
        finally:
            for k, v in before.items():
                self.spark.conf.set(k, v)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for path in (f"{self.root}/{name}" for name in names):
            if path in self._made:
                self._made.remove(path)
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
