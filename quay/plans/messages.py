"""Escaped-message stream jobs: the fixed unescape chain and a safe nested decoder.

``wrapped_messages`` holds a recorded stream whose payloads are JSON objects
with a ``device`` and a ``body``; the body is often JSON encoded as a string,
once or twice over.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quay.functions.json import compact_json, json_string, parse_json, read_json
from quay.functions.text import json_unescape
from quay.operators.asof import json_entry, latest_known, map_get
from quay.plans import device
from quay.session import read_table, use_utc, work_dir
from quay.streaming import jobs

DECODED_TYPE = StructType(
    [StructField("device", StringType()), StructField("body", StringType()), StructField("depth", IntegerType())]
)
TEXT_ROWS = StructType([StructField("seq", LongType()), StructField("text", StringType())])


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "wrapped_messages")


def unescape_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the messages, unescape each payload with the fixed chain, store it as a text line.

    Each micro-batch appends its lines to text files and, for lookups by
    sequence number, the same rows with ``seq`` to Parquet; the checkpoint
    keeps progress so a restart neither loses nor repeats a record.
    """
    root = work_dir(spark, "wrapped_unescape_text")
    source = f"{base_dir.rstrip('/')}/wrapped_messages.parquet"
    stream = jobs.record_stream(spark, jobs.exact_file_glob(source), messages(spark, base_dir).schema)
    rows = stream.select("seq", json_unescape(F.col("data").cast("string")).alias("text"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("text").alias("value")).write.mode("overwrite").text(f"{root}/text/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")

    query = (
        rows.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(TEXT_ROWS).parquet(f"{root}/rows/*")


def decode_nested(payload: str | None) -> tuple[str | None, str | None, int | None]:
    """``(device, body, depth)`` of one payload, decoding string-encoded JSON bodies.

    While the body is a string that parses as JSON it is replaced by the parsed
    value; ``depth`` counts those decodings.  A payload that is not a JSON
    object gives ``(None, None, None)``.
    """
    if payload is None:
        return None, None, None
    try:
        obj = read_json(payload)
    except ValueError:
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None
    device = obj["device"].encode("utf-8", "replace").decode() if isinstance(obj.get("device"), str) else None
    if "body" not in obj:
        return device, None, 0
    body, depth = obj["body"], 0
    while isinstance(body, str):
        try:
            body = read_json(body)
        except ValueError:
            break
        depth += 1
    return device, compact_json(body), depth


@F.pandas_udf(DECODED_TYPE)
def _decode_nested_udf(payloads: pd.Series) -> pd.DataFrame:
    out = [decode_nested(p) for p in payloads]
    return pd.DataFrame(out, columns=["device", "body", "depth"]).astype({"depth": "Int32"})


def nested_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode each payload safely: device, the fully decoded body as compact JSON, and depth."""
    m = messages(spark, base_dir)
    d = _decode_nested_udf(F.col("data").cast("string"))
    return m.select("seq", d.alias("_d")).select("seq", "_d.device", "_d.body", "_d.depth")


def last_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message with the latest reading of its device that had arrived by then, or ``NA``."""
    readings = device.events(spark, base_dir).where("dt IS NOT NULL AND id IS NOT NULL")
    number = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("null"))
    readings = readings.select(F.col("id").alias("device"), "arrival_ts", "dt", "seq", F.concat(number("c1"), F.lit("_"), number("c2")).alias("reading"))
    sent = messages(spark, base_dir).select("seq", json_string(parse_json(F.col("data").cast("string")), "device").alias("device"), "arrival_ts")
    found = latest_known(sent, readings, "device", "arrival_ts", ["dt", "seq"])
    cache = F.when(F.col("known").isNotNull(), F.create_map(F.coalesce("device", F.lit("")), "known.reading"))
    found = found.withColumn("reading", map_get(cache, F.col("device"), F.lit("NA")))
    return found.select("seq", "device", F.col("known.dt").alias("reading_ts"), "reading", json_entry(F.col("device"), F.col("reading")).alias("entry"))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

UNESCAPE_TEXT_SQL = r"""
SELECT seq, replace(replace(replace(replace(decode(data), '\\\"', '"'), '\"', '"'), '"{', '{'), '"}"', '}') AS text
FROM wrapped_messages
"""

LAST_READING_SQL = "WITH " + device._DECODED + """,
m AS (SELECT seq, CAST(arrival_ts AS TIMESTAMP) AS at, CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
        AND json_type(decode(data), '$.device') = 'VARCHAR' THEN decode(data)->>'$.device' END AS device FROM wrapped_messages),
r AS (SELECT m.seq, m.device, ev.dt AS reading_ts,
        coalesce(CASE WHEN ev.seq IS NOT NULL THEN coalesce(CAST(c1 AS VARCHAR), 'null') || '_' || coalesce(CAST(c2 AS VARCHAR), 'null') END, 'NA') AS reading
      FROM m LEFT JOIN ev ON ev.id = m.device AND ev.dt IS NOT NULL AND ev.arrival_ts <= m.at
      QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY ev.dt DESC NULLS LAST, ev.seq DESC) = 1)
SELECT *, CASE WHEN device IS NOT NULL THEN '{' || to_json(device) || ':' || to_json(reading) || '}' END AS entry FROM r"""
