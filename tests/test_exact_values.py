"""Values that a looser pattern, division or CSV option gets wrong."""

from pyspark.sql import functions as F

from quay.functions.parse import parse_cents
from quay.sources.ranges import key_slice
from quay.sources.text import parse_csv_lines
from quay.streaming.jobs import CSV_OPTIONS


def test_money_with_a_line_break_does_not_parse(spark):
    df = spark.createDataFrame([("1.50",), ("1.50\n",)], "t string")
    assert [r[0] for r in df.select(parse_cents("t")).collect()] == [150, None]


def test_large_keys_keep_their_slice(spark):
    df = spark.createDataFrame([(13_999_999_999_999_999,), (14_000_000_000_000_000,), (-1,)], "k long")
    assert [r[0] for r in df.select(key_slice("k", 7_000_000)).collect()] == [1_999_999_999, 2_000_000_000, -1]


def test_doubled_quotes_give_one(spark):
    df = spark.createDataFrame([('"Ann ""Bo"" Lee",x',)], "line string")
    assert tuple(parse_csv_lines(df, "line", ["a", "b"]).first()) == ('Ann "Bo" Lee', "x")


def test_csv_sink_keeps_text(spark, tmp_path):
    ids = [" a ", "", None, "two\nlines", 'say "hi"']
    df = spark.createDataFrame([(t, i) for i, t in enumerate(ids)], "id string, n int").coalesce(1)
    df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "out"))
    back = spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(str(tmp_path / "out")).orderBy(F.col("n"))
    assert [r.id for r in back.collect()] == ids
