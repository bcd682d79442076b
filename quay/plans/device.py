"""Device record-stream jobs: decoding, window sums, lookups and reports.

``device_records`` is a recorded stream: one row per delivered record, with a
unique increasing ``seq``, the ``arrival_ts`` of its delivery and a binary JSON
payload ``{"dt", "id", "c1", "c2"}``.  Redeliveries are separate records.

The streaming jobs take the records in slots of arrival time (a minute, or 10
seconds for the lookup job), so their results don't depend on how files are cut
into micro-batches (see ``quay.streaming.windows``).  Each run processes what has
arrived since the last one and stops.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quay.functions.time import current_window_key, previous_window_key
from quay.operators.asof import latest_known
from quay.operators.udfs import udf_with_side_input
from quay.session import accept_repeated_keys, read_table, use_utc, work_dir
from quay.streaming import jobs, windows
from quay.streaming.decode import decode_device_payload

VALUES = ["c1", "c2"]
SLICE_WIDTH = 7_000_000

EVENT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("dt", TimestampType()),
        StructField("id", StringType()),
        StructField("c1", LongType()),
        StructField("c2", LongType()),
    ]
)
WINDOW_SUMS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("start_ts", TimestampType()),
        StructField("end_ts", TimestampType()),
        StructField("sum_c1", LongType()),
        StructField("sum_c2", LongType()),
    ]
)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "device_records")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records: ``seq, arrival_ts, dt, id, c1, c2``."""
    return decode_device_payload(records(spark, base_dir), keep=["seq", "arrival_ts"])


# ---------------------------------------------------------------- batch reports


def hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and event hour: records, sums of c1 and c2, and records missing c2."""
    ev = events(spark, base_dir).where(F.col("dt").isNotNull())
    return ev.groupBy("id", F.date_trunc("hour", "dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("c1").alias("sum_c1"),
        F.sum("c2").alias("sum_c2"),
        F.count_if(F.col("c2").isNull()).alias("n_null_c2"),
    )


def seq_slices(spark: SparkSession, base_dir: str, width: int = SLICE_WIDTH) -> DataFrame:
    """Counts per half-open slice ``[k*width, (k+1)*width)`` of the sequence space.

    The one job replaces launching a job per key range: each slice is a
    group, and every record lands in exactly one.
    """
    from quay.sources.ranges import key_slice

    ev = events(spark, base_dir).withColumn("_slice", key_slice("seq", width))
    return ev.groupBy("_slice").agg(
        (F.col("_slice") * width).alias("slice_lo"),
        ((F.col("_slice") + 1) * width).alias("slice_hi"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("dt").isNotNull() & F.col("id").isNotNull()).alias("n_decoded"),
        F.sum("c1").alias("sum_c1"),
    ).drop("_slice")


def minute_devices_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per event minute (HyperLogLog++, ~1% error) and exact record counts."""
    ev = events(spark, base_dir).where(F.col("dt").isNotNull() & F.col("id").isNotNull())
    return ev.groupBy(F.date_trunc("minute", "dt").alias("minute")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("devices"),
        F.count(F.lit(1)).alias("n_records"),
    )


def previous_window(spark: SparkSession, base_dir: str, size_s: int = 20, slide_s: int = 10) -> DataFrame:
    """Per device and sliding window, the sums and those of the window one slide earlier.

    Independent of arrival: a plain windowed aggregation joined to itself on
    ``(id, start - slide)``.  The join spreads by window as well as device, so
    a device sending a third of all records does not land in one task.
    """
    ev = events(spark, base_dir).where(F.col("dt").isNotNull())
    w = F.window("dt", f"{size_s} seconds", f"{slide_s} seconds")
    sums = ev.groupBy("id", w.alias("_w")).agg(F.sum("c1").alias("sum_c1"), F.sum("c2").alias("sum_c2"))
    cur = sums.select("id", F.col("_w.start").alias("start_ts"), F.col("_w.end").alias("end_ts"), "sum_c1", "sum_c2")
    prev = cur.select(
        F.col("id").alias("_pid"),
        (F.col("start_ts") + windows.seconds(slide_s)).alias("_pnext"),
        F.col("sum_c1").alias("prev_sum_c1"),
        F.col("sum_c2").alias("prev_sum_c2"),
    )
    cond = [cur["id"].eqNullSafe(prev["_pid"]), cur["start_ts"] == prev["_pnext"]]
    return cur.join(prev, cond, "left").select(
        "id", "start_ts", "end_ts", "sum_c1", "sum_c2", "prev_sum_c1", "prev_sum_c2"
    )


def outlier_readings(spark: SparkSession, base_dir: str, most_devices: int = 1_000_000) -> DataFrame:
    """Readings of c2 more than three interquartile ranges outside their device's quartiles.

    Quartiles are exact.  A vectorised function judges the readings, with the limits of all
    devices as a constant beside it; beyond ``most_devices``, the limits are joined instead.
    """
    readings = events(spark, base_dir).where("id IS NOT NULL AND c2 IS NOT NULL").select("seq", "id", "dt", "c2")
    quartile = lambda share: f"percentile_disc({share}) WITHIN GROUP (ORDER BY c2)"
    quartiles = readings.groupBy("id").agg(F.expr(quartile(0.25)).cast("long").alias("q1"), F.expr(quartile(0.75)).cast("long").alias("q3"))
    low, high = F.col("q1") - 3 * (F.col("q3") - F.col("q1")), F.col("q3") + 3 * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("id", low.alias("low"), high.alias("high"))
    few = limits.limit(most_devices + 1).toPandas()
    if len(few) > most_devices:
        return readings.join(limits, "id").where("c2 < low OR c2 > high").select("seq", "id", "dt", "c2", "low", "high")

    def judge(ids: pd.Series, values: pd.Series, known: pd.DataFrame) -> pd.DataFrame:
        own = known.loc[ids].reset_index(drop=True)
        return own.assign(outside=(values.to_numpy() < own["low"]) | (values.to_numpy() > own["high"]))

    judged = udf_with_side_input(spark, judge, few.set_index("id"), "low long, high long, outside boolean")("id", "c2")
    return readings.withColumn("j", judged).where("j.outside").select("seq", "id", "dt", "c2", "j.low", "j.high")


def even_series(spark: SparkSession, base_dir: str, longest_gap_ms: int = 3_600_000) -> DataFrame:
    """One value of c1 for each device and full minute between its first and last reading.

    A reading on the minute counts as it is.  Other minutes lie on the straight line between
    the readings around them, ``gap_ms`` apart; longer gaps than ``longest_gap_ms`` stay empty.
    Of readings with one time, that of the greatest ``seq`` counts.
    """
    root = work_dir(spark, "device_even_series")
    fields = events(spark, base_dir).select(F.struct("id", "seq", F.unix_millis("dt").alias("at"), "c1").alias("fields"))
    # Out of a generator, the fields are decoded once, not again for each use below.
    known = fields.select(F.inline(F.array("fields"))).where("id IS NOT NULL AND at IS NOT NULL AND c1 IS NOT NULL")
    # Only the first and last readings of a minute lie next to a full minute. One number orders them by time and seq.
    place = "int(pmod(at, 60000)) * 20000000000000000000BD"
    ends = known.groupBy("id", F.expr("at - pmod(at, 60000) AS minute")).agg(
        F.min("at").alias("first_at"), F.expr(f"min_by(c1, {place} - seq) AS first_c1"), F.max("at").alias("last_at"), F.expr(f"max_by(c1, {place} + seq) AS last_c1")
    )
    ends.write.mode("errorifexists").parquet(f"{root}/ends")
    ends = spark.read.parquet(f"{root}/ends")
    readings = ends.select("id", F.timestamp_millis("first_at").alias("dt"), F.col("first_c1").alias("c1"))
    # Times are whole milliseconds: known one later, a reading is found from the next one, not from itself.
    facts = ends.select("id", F.timestamp_millis(F.col("last_at") + 1).alias("dt"), F.col("last_at").alias("at"), F.col("last_c1").alias("c1"))
    pairs = latest_known(readings, facts, "id", "dt", ["at"]).select("id", "c1", F.unix_millis("dt").alias("at"), F.col("known.at").alias("at0"), F.col("known.c1").alias("c0"))
    first, last = "at0 - pmod(at0, 60000) + 60000", "at - 1 - pmod(at - 1, 60000)"
    between = F.expr(f"explode(CASE WHEN at - at0 <= {longest_gap_ms} AND {first} <= {last} THEN sequence({first}, {last}, 60000L) END)")
    line = F.expr("c0 + (double(c1) - c0) * (m - at0) / (at - at0)")
    lines = pairs.withColumn("m", between).select("id", F.timestamp_millis("m").alias("minute"), line.alias("value"), F.expr("at - at0 AS gap_ms"))
    on_minute = readings.where(F.unix_millis("dt") % 60000 == 0)
    return lines.unionByName(on_minute.select("id", F.col("dt").alias("minute"), F.col("c1").cast("double").alias("value"), F.lit(0).cast("long").alias("gap_ms")))


# ---------------------------------------------------------------- watermarked sliding sums


def event_stream(spark: SparkSession, source: str, slot_s: int = 60) -> DataFrame:
    """Decoded records of the files that ``source`` names, as they arrive, with their arrival slot."""
    use_utc(spark)
    accept_repeated_keys(spark)
    raw = jobs.record_stream(spark, source, spark.read.parquet(source).schema)
    return decode_device_payload(raw, keep=["seq", "arrival_ts"]).withColumn("slot", windows.slot_of("arrival_ts", slot_s))


def recorded(base_dir: str) -> str:
    """The recorded stream as a source of ``event_stream``."""
    return jobs.exact_file_glob(f"{base_dir.rstrip('/')}/device_records.parquet")


def append_window_sums(spark: SparkSession, source: str, root: str, size_s: int = 5, slide_s: int = 3, delay_s: int = 3) -> DataFrame:
    """Sum c1 and c2 by device and window, and append each window to JSON files when it has closed.

    ``root`` holds the files and the progress.  Another call with the same ``root`` goes
    on with the files that arrived since.  Returns all windows written so far.
    """
    events, maxima = windows.keep_events(event_stream(spark, source), "dt", root)
    sums = windows.window_sums(events, maxima, ["id"], "dt", size_s, slide_s, delay_s, VALUES)
    jobs.sink_files(sums, "json", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(WINDOW_SUMS_SCHEMA).json(f"{root}/out")


def sliding_sums_3s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums by device over 5 s windows every 3 s, with a delay of 3 s: each closed window once."""
    return append_window_sums(spark, recorded(base_dir), work_dir(spark, "device_sliding_sums"))


def update_mode_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last sums of every window, open ones included, from a stream that writes each change."""
    root = work_dir(spark, "device_update_mode")
    events, maxima = windows.keep_events(event_stream(spark, recorded(base_dir)), "dt", root)
    sums = windows.window_sums(events, maxima, ["id"], "dt", 5, 3, 3, VALUES)
    jobs.sink_batches(sums, f"{root}/out", f"{root}/checkpoint", mode="update").awaitTermination()
    return jobs.latest_per_key(spark, f"{root}/out", ["id", "start_ts"])


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and windows that the 5 s sums leave out because the window had closed."""
    rows = events(spark, base_dir).withColumn("slot", windows.slot_of("arrival_ts", 60))
    clock = windows.slot_clock(windows.slot_maxima(rows, "dt"), 3)
    late = windows.with_windows(rows, clock, "dt", 5, 3).where("late")
    return late.select("seq", "id", "dt", F.col("window.start").alias("window_start"))


def window_keys_10s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums over 10 s windows every 5 s, with each window's lookup key and its predecessor's."""
    sums = append_window_sums(spark, recorded(base_dir), work_dir(spark, "device_window_keys"), 10, 5, 5)
    return sums.select(
        "*",
        previous_window_key("start_ts", "id", 10, 5).alias("prev_lookup_key"),
        current_window_key("start_ts", "end_ts", "id").alias("curr_lookup_key"),
    )


def window_keys_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 10 s window next to the sums of its predecessor, found by its lookup key."""
    found = window_keys_10s(spark, base_dir)
    before = found.select(F.col("curr_lookup_key").alias("prev_lookup_key"), F.col("sum_c1").alias("prev_sum_c1"), F.col("sum_c2").alias("prev_sum_c2"))
    return found.join(before, "prev_lookup_key", "left").select(*WINDOW_SUMS_SCHEMA.names, "prev_sum_c1", "prev_sum_c2")


# ---------------------------------------------------------------- previous-batch lookup

LOOKUP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def lookup_rows(ev: DataFrame, group: list[str], size_s: int = 20, slide_s: int = 10) -> DataFrame:
    """One batch's window sums as text, with its lookup key and value."""
    w = F.window("dt", f"{size_s} seconds", f"{slide_s} seconds")
    sums = (
        ev.where(F.col("dt").isNotNull() & F.col("id").isNotNull())
        .groupBy(*group, "id", w.alias("_w"))
        .agg(F.sum("c1").alias("_s1"), F.sum("c2").alias("_s2"))
    )
    start_txt = F.date_format("_w.start", LOOKUP_TIME_FORMAT)
    s1 = F.coalesce(F.col("_s1").cast("string"), F.lit("null"))
    s2 = F.coalesce(F.col("_s2").cast("string"), F.lit("null"))
    return sums.select(
        *group,
        "id",
        F.col("_w.start").alias("_start"),
        start_txt.alias("start_ts"),
        F.date_format("_w.end", LOOKUP_TIME_FORMAT).alias("end_ts"),
        s1.alias("sum_c1"),
        s2.alias("sum_c2"),
        F.concat(F.col("id"), F.lit("_"), start_txt, F.lit(".0")).alias("lookup_key"),
        F.concat(s1, F.lit("_"), s2).alias("lookup_value"),
    )


def attach_previous(rows: DataFrame, slots: DataFrame, slide_s: int = 10) -> DataFrame:
    """Add what the slot before holds for the window one slide earlier, or ``NA``."""
    cur = rows.join(slots, "slot")
    prev = rows.select(
        F.col("slot").alias("previous"),
        "id",
        (F.col("_start") + windows.seconds(slide_s)).alias("_start"),
        F.col("lookup_value").alias("cached_value"),
    )
    found = cur.join(prev, ["previous", "id", "_start"], "left")
    return found.select(*[c for c in rows.columns if c != "_start"], F.coalesce("cached_value", F.lit("NA")).alias("cached_value"))


def append_batch_lookup(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Sum every 10 s of arrivals alone by device and 20 s window, with the value of the 10 s before.

    ``cached_value`` is the ``lookup_value`` that the arrivals before, if not empty, gave
    for ``<id>_<start - 10 s>.0``, else ``NA``.  Another call with the same ``root`` goes on
    with the files that arrived since.  Returns all rows written so far.
    """
    stream = event_stream(spark, source, 10)
    windows.append_previous_slot(stream, root, lambda ev: lookup_rows(ev, ["slot"]), attach_previous).awaitTermination()
    texts = ["id", "start_ts", "end_ts", "sum_c1", "sum_c2", "cached_value", "lookup_key", "lookup_value"]
    rows = spark.read.schema(", ".join(["slot timestamp", *(f"{c} string" for c in texts)])).json(f"{root}/out")
    return rows.select(F.col("slot").alias("batch_start"), *texts)


def batch_lookup_20s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sums of every 10 s of arrivals, with those of the arrivals before."""
    return append_batch_lookup(spark, recorded(base_dir), work_dir(spark, "device_batch_lookup"))


# ---------------------------------------------------------------- first deliveries


def append_first_deliveries(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Append every payload to a table once, as its first record delivered it.

    The state of the stream is an index of all payloads ever seen; with many, let Spark
    keep it on disk (``spark.sql.streaming.stateStore.providerClass``).  Records must arrive
    in the order of ``seq``: a payload is new if its first record comes after all stored ones.
    Another call with the same ``root`` goes on with the files that arrived since.
    """
    raw = jobs.record_stream(spark, source, spark.read.parquet(source).schema)
    first = raw.groupBy(F.sha2("data", 256).alias("digest")).agg(F.min(F.struct("seq", "arrival_ts", "shard", "data")).alias("first")).select("first.*")
    stored = jobs.table_of_batches(first, f"{root}/table")

    def only_new(rows: DataFrame, batch_id: int) -> DataFrame:
        before = stored().where(F.col("batch_id") < batch_id)
        last = before.agg(F.max(F.struct("batch_id", "seq"))).first()[0]
        return rows.where(F.col("seq") > last.seq) if last else rows

    jobs.sink_batches(first, f"{root}/table", f"{root}/checkpoint", mode="update", transform=only_new).awaitTermination()
    return decode_device_payload(stored(), keep=["seq", "arrival_ts", "shard"])


def drop_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device stream with each payload once."""
    records(spark, base_dir)
    return append_first_deliveries(spark, recorded(base_dir), work_dir(spark, "device_first_deliveries"))


# ---------------------------------------------------------------- live stream


def decode_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the records from the oldest, decode them and append them to CSV files.

    Progress lives in a checkpoint, so a restart continues where the last run
    stopped.  Returns the decoded rows as read back from the CSV output.
    """
    root = work_dir(spark, "device_decode_stream")
    source = f"{base_dir.rstrip('/')}/device_records.parquet"
    raw = jobs.record_stream(spark, jobs.exact_file_glob(source), records(spark, base_dir).schema)
    decoded = decode_device_payload(raw, keep=["seq"])
    query = jobs.sink_files(decoded, "csv", f"{root}/out", f"{root}/checkpoint", options=jobs.CSV_OPTIONS)
    query.awaitTermination()
    reader = spark.read.schema(EVENT_SCHEMA)
    for k, v in jobs.CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(f"{root}/out")


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# Each constant states one job's result over the raw ``device_records`` table.

_DECODED = r"""
raw AS (SELECT seq, CAST(arrival_ts AS TIMESTAMP) AS arrival_ts, decode(data) AS txt FROM device_records),
obj AS (SELECT seq, arrival_ts,
  CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM raw),
ev AS (SELECT seq, arrival_ts,
  CASE WHEN json_type(o, '$.dt') = 'VARCHAR'
        AND regexp_full_match(o->>'$.dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z?')
       THEN try_strptime(replace(o->>'$.dt', 'Z', ''), '%Y-%m-%dT%H:%M:%S.%g') END AS dt,
  CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN o->>'$.id' END AS id,
  CASE WHEN json_type(o, '$.c1') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o->>'$.c1' AS BIGINT) END AS c1,
  CASE WHEN json_type(o, '$.c2') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o->>'$.c2' AS BIGINT) END AS c2
  FROM obj)"""

DECODE_STREAM_SQL = "WITH " + _DECODED + "\nSELECT seq, dt, id, c1, c2 FROM ev"

DROP_REDELIVERIES_SQL = "WITH " + _DECODED + """
SELECT seq, ev.arrival_ts, shard, dt, id, c1, c2
FROM ev JOIN (SELECT min(seq) AS seq FROM device_records GROUP BY data) USING (seq)
JOIN (SELECT seq, shard FROM device_records) USING (seq)"""

HOURLY_TOTALS_SQL = "WITH " + _DECODED + """
SELECT id, date_trunc('hour', dt) AS hour, count(*) AS n_records, sum(c1)::BIGINT AS sum_c1,
       sum(c2)::BIGINT AS sum_c2, count(*) FILTER (WHERE c2 IS NULL) AS n_null_c2
FROM ev WHERE dt IS NOT NULL GROUP BY 1, 2"""

SEQ_SLICES_SQL = "WITH " + _DECODED + """
SELECT (seq // 7000000) * 7000000 AS slice_lo, (seq // 7000000 + 1) * 7000000 AS slice_hi,
       count(*) AS n_records, count(*) FILTER (WHERE dt IS NOT NULL AND id IS NOT NULL) AS n_decoded,
       sum(c1)::BIGINT AS sum_c1
FROM ev GROUP BY seq // 7000000"""


def _windows_sql(size_s: int, slide_s: int, delay_s: int, batch_s: int = 60) -> str:
    n = -(-size_s // slide_s)
    return f"""
e AS (SELECT *, epoch_us(arrival_ts) // {batch_s * 1000000} AS batch
      FROM ev WHERE dt IS NOT NULL),
b AS (SELECT batch, max(dt) AS bmax FROM e GROUP BY batch),
wm AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       - INTERVAL {delay_s} SECOND AS wm FROM b),
x AS (SELECT e.*, wm.wm,
        epoch_ms((epoch_ms(e.dt) // {slide_s * 1000} - k) * {slide_s * 1000}) AS ws
      FROM e JOIN wm USING (batch), range({n}) r(k)),
y AS (SELECT *, ws + INTERVAL {size_s} SECOND AS we FROM x WHERE dt < ws + INTERVAL {size_s} SECOND),
counted AS (SELECT * FROM y WHERE wm IS NULL OR we > wm),
sums AS (SELECT id, ws AS start_ts, we AS end_ts, sum(c1)::BIGINT AS sum_c1, sum(c2)::BIGINT AS sum_c2
         FROM counted GROUP BY id, ws, we)"""


SLIDING_SUMS_3S_SQL = "WITH " + _DECODED + "," + _windows_sql(5, 3, 3) + """
SELECT * FROM sums WHERE end_ts <= (SELECT max(dt) FROM e) - INTERVAL 3 SECOND"""

UPDATE_MODE_TOTALS_SQL = "WITH " + _DECODED + "," + _windows_sql(5, 3, 3) + "\nSELECT * FROM sums"

LATE_RECORDS_SQL = "WITH " + _DECODED + "," + _windows_sql(5, 3, 3) + """
SELECT seq, id, dt, ws AS window_start FROM y WHERE wm IS NOT NULL AND we <= wm"""

WINDOW_KEYS_10S_SQL = "WITH " + _DECODED + "," + _windows_sql(10, 5, 5) + """
SELECT *, strftime(start_ts - INTERVAL 5 SECOND, '%Y-%m-%dT%H:%M:%S') || ' '
          || strftime(start_ts + INTERVAL 5 SECOND, '%Y-%m-%dT%H:%M:%S') || '_' || id AS prev_lookup_key,
          strftime(start_ts, '%Y-%m-%dT%H:%M:%S') || ' ' || strftime(end_ts, '%Y-%m-%dT%H:%M:%S') || '_' || id
          AS curr_lookup_key
FROM sums WHERE end_ts <= (SELECT max(dt) FROM e) - INTERVAL 5 SECOND"""

WINDOW_KEYS_LOOKUP_SQL = "WITH w AS (" + WINDOW_KEYS_10S_SQL + """)
SELECT a.id, a.start_ts, a.end_ts, a.sum_c1, a.sum_c2, b.sum_c1 AS prev_sum_c1, b.sum_c2 AS prev_sum_c2
FROM w a LEFT JOIN w b ON b.curr_lookup_key = a.prev_lookup_key"""

OUTLIER_READINGS_SQL = "WITH " + _DECODED + """,
r AS (SELECT seq, id, dt, c2, row_number() OVER (PARTITION BY id ORDER BY c2) AS place, count(*) OVER (PARTITION BY id) AS n
      FROM ev WHERE id IS NOT NULL AND c2 IS NOT NULL),
q AS (SELECT id, max(c2) FILTER (WHERE place = (n + 3) // 4) AS q1, max(c2) FILTER (WHERE place = (3 * n + 3) // 4) AS q3 FROM r GROUP BY id),
l AS (SELECT id, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT seq, id, dt, c2, low, high FROM r JOIN l USING (id) WHERE c2 < low OR c2 > high"""

EVEN_SERIES_SQL = "WITH " + _DECODED + """,
r AS (SELECT id, dt, arg_max(c1, seq) AS c1 FROM ev WHERE id IS NOT NULL AND dt IS NOT NULL AND c1 IS NOT NULL GROUP BY id, dt),
p AS (SELECT *, lag(dt) OVER w AS dt0, lag(c1) OVER w AS c0 FROM r WINDOW w AS (PARTITION BY id ORDER BY dt)),
m AS (SELECT *, unnest(generate_series(date_trunc('minute', dt0) + INTERVAL 1 MINUTE, dt - INTERVAL 1 MILLISECOND, INTERVAL 1 MINUTE)) AS minute
      FROM p WHERE dt - dt0 <= INTERVAL 1 HOUR)
SELECT id, dt AS minute, c1::DOUBLE AS value, 0::BIGINT AS gap_ms FROM r WHERE dt = date_trunc('minute', dt)
UNION ALL SELECT id, minute, c0 + (c1::DOUBLE - c0) * (epoch_ms(minute) - epoch_ms(dt0)) / (epoch_ms(dt) - epoch_ms(dt0)), epoch_ms(dt) - epoch_ms(dt0) FROM m"""

PREVIOUS_WINDOW_SQL = "WITH " + _DECODED + """,
x AS (SELECT ev.*, epoch_ms((epoch_ms(dt) // 10000 - k) * 10000) AS ws FROM ev, range(2) r(k) WHERE dt IS NOT NULL),
s AS (SELECT id, ws AS start_ts, ws + INTERVAL 20 SECOND AS end_ts, sum(c1)::BIGINT AS sum_c1, sum(c2)::BIGINT AS sum_c2
      FROM x WHERE dt < ws + INTERVAL 20 SECOND GROUP BY id, ws)
SELECT a.*, p.sum_c1 AS prev_sum_c1, p.sum_c2 AS prev_sum_c2
FROM s a LEFT JOIN s p ON a.id IS NOT DISTINCT FROM p.id AND p.start_ts = a.start_ts - INTERVAL 10 SECOND"""

BATCH_LOOKUP_20S_SQL = "WITH " + _DECODED + """,
e AS (SELECT *, epoch_ms((epoch_us(arrival_ts) // 10000000) * 10000) AS batch_start
      FROM ev WHERE dt IS NOT NULL AND id IS NOT NULL),
x AS (SELECT e.*, epoch_ms((epoch_ms(dt) // 10000 - k) * 10000) AS ws FROM e, range(2) r(k)),
s AS (SELECT batch_start, id, ws, sum(c1)::BIGINT AS s1, sum(c2)::BIGINT AS s2
      FROM x WHERE dt < ws + INTERVAL 20 SECOND GROUP BY batch_start, id, ws),
t AS (SELECT batch_start, id, ws, strftime(ws, '%Y-%m-%d %H:%M:%S') AS start_ts,
        strftime(ws + INTERVAL 20 SECOND, '%Y-%m-%d %H:%M:%S') AS end_ts,
        coalesce(CAST(s1 AS VARCHAR), 'null') AS sum_c1, coalesce(CAST(s2 AS VARCHAR), 'null') AS sum_c2
      FROM s),
v AS (SELECT *, id || '_' || start_ts || '.0' AS lookup_key, sum_c1 || '_' || sum_c2 AS lookup_value FROM t),
bs AS (SELECT batch_start, lag(batch_start) OVER (ORDER BY batch_start) AS prev_batch
       FROM (SELECT DISTINCT batch_start FROM v))
SELECT v.batch_start, v.id, v.start_ts, v.end_ts, v.sum_c1, v.sum_c2,
       coalesce(p.lookup_value, 'NA') AS cached_value, v.lookup_key, v.lookup_value
FROM v JOIN bs USING (batch_start)
LEFT JOIN v p ON p.batch_start = bs.prev_batch AND p.id = v.id AND p.ws = v.ws - INTERVAL 10 SECOND"""
