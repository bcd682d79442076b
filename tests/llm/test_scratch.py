from pathlib import Path

from pyspark.sql import functions as F

from quay.llm.scratch import CLEAN_UP, Scratch


def test_kept_table_can_be_read_again_and_its_shuffle_files_are_gone(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    before = {p for d in folders for p in Path(d).rglob("shuffle_*.data")}
    setting = spark.conf.get(CLEAN_UP)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    kept = Scratch(spark, "test").keep(counts, "counts")
    assert {p for d in folders for p in Path(d).rglob("shuffle_*.data")} <= before
    assert spark.conf.get(CLEAN_UP) == setting
    assert sorted(kept.collect()) == sorted(counts.collect())
