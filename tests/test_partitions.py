from pyspark.sql import functions as F

from quay.operators import keyed
from quay.sinks.partitions import KeyedPartitions
from quay.sinks.tables import register_table


def replace_rows(stored, changes):
    return keyed.upsert_rows(stored, changes, ["k"], [F.col("v")])


def test_changes_rewrite_only_touched_partitions(spark, tmp_path):
    store = KeyedPartitions(spark, str(tmp_path), "k string, p string, v int", "k", "p")
    rows = lambda *r: spark.createDataFrame(list(r), "k string, p string, v int")
    store.upsert(rows(("a", "x", 1), ("b", "x", 1), ("c", "it's/y+ %", 1), ("d", None, 1), ("e", "", 1), ("f", "z", 1)), replace_rows, 0)
    before = store.table.folders()
    # b moves from x to z; the last row of a null partition goes to a new one.
    changes = rows(("b", "z", 2), ("d", "w", 2))
    for _ in range(2):  # a batch may run twice
        store.upsert(changes, replace_rows, 1)
        after = store.table.folders()
        assert {tuple(r) for r in store.table.read().collect()} == {("a", "x", 1), ("b", "z", 2), ("c", "it's/y+ %", 1), ("d", "w", 2), ("e", "", 1), ("f", "z", 1)}
        assert after["it's/y+ %"] == before["it's/y+ %"]
        assert after["x"] != before["x"] and after["z"] != before["z"]
    assert {(r.k, r.p) for r in store.index.read().collect()} == {("a", "x"), ("b", "z"), ("c", "it's/y+ %"), ("d", "w"), ("e", ""), ("f", "z")}


def test_changes_are_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = "k string, p string, v int"
    changes = spark.range(40).selectExpr("string(id) AS k", "string(id) AS p", "1 AS v").mapInPandas(count, schema)
    store = KeyedPartitions(spark, str(tmp_path), schema, "k", "p")
    store.upsert(changes, replace_rows, 0)
    assert seen.value == 40 and store.table.read().count() == 40


def test_readers_see_the_old_or_the_new_version(spark, tmp_path):
    store = KeyedPartitions(spark, str(tmp_path), "k string, p string, v int", "k", "p")
    one = spark.createDataFrame([("a", "007", 1), ("b", None, 1)], "k string, p string, v int")
    store.upsert(one, replace_rows, 0)
    store.table.publish("lake.switched")
    reader = spark.table("lake.switched")
    store.upsert(one.withColumn("v", F.lit(2)), replace_rows, 1)
    assert {tuple(r) for r in reader.collect()} == {("a", "007", 1), ("b", None, 1)}
    store.table.publish("lake.switched")
    assert {tuple(r) for r in reader.collect()} == {("a", "007", 1), ("b", None, 1)}
    assert {tuple(r) for r in spark.table("lake.switched").collect()} == {("a", "007", 2), ("b", None, 2)}


def test_partitioned_folders_are_switched_in_one_step(spark, tmp_path):
    for n in (1, 2):
        spark.range(n).withColumn("p", F.lit("x")).write.partitionBy("p").parquet(f"{tmp_path}/{n}")
        register_table(spark, "lake.folders", f"{tmp_path}/{n}", ["p"])
        assert spark.table("lake.folders").count() == n
