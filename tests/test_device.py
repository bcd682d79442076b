import json
import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quay.plans import device
from quay.streaming import jobs, windows
from quay.streaming.decode import decode_device_payload
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

CASES = [
    (device.hourly_totals, device.HOURLY_TOTALS_SQL),
    (device.seq_slices, device.SEQ_SLICES_SQL),
    (device.even_series, device.EVEN_SERIES_SQL),
    (device.previous_window, device.PREVIOUS_WINDOW_SQL),
    (device.sliding_sums_3s, device.SLIDING_SUMS_3S_SQL),
    (device.update_mode_totals, device.UPDATE_MODE_TOTALS_SQL),
    (device.late_records, device.LATE_RECORDS_SQL),
    (device.window_keys_10s, device.WINDOW_KEYS_10S_SQL),
    (device.batch_lookup_20s, device.BATCH_LOOKUP_20S_SQL),
    (device.decode_stream, device.DECODE_STREAM_SQL),
    (device.drop_redeliveries, device.DROP_REDELIVERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_device_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


def test_minute_devices_within_error(spark):
    base = data_dir("sf0.01")
    got = {r.minute.isoformat(): (r.devices, r.n_records) for r in device.minute_devices_approx(spark, base).collect()}
    _, exact = duck(
        "WITH " + device._DECODED + """
        SELECT date_trunc('minute', dt), count(DISTINCT id), count(*) FROM ev
        WHERE dt IS NOT NULL AND id IS NOT NULL GROUP BY 1""",
        base,
    )
    assert len(got) == len(exact)
    for minute, n_distinct, n in exact:
        est, n_got = got[minute]
        assert n_got == n
        assert abs(est - n_distinct) <= 0.05 * n_distinct


def test_payload_decoding_types(spark):
    # Payloads made up for the test: good, reordered, trailing Z, quoted c1,
    # missing c2, bad time, non-object and truncated JSON.
    payloads = [
        '{"dt":"2024-03-04T00:00:01.250","id":"a","c1":1,"c2":2}',
        '{"c2":5,"id":"b","dt":"2024-03-04T00:00:02.000Z","c1":4}',
        '{"dt":"2024-03-04T00:00:03.000","id":"c","c1":"7","c2":9999999999}',
        '{"dt":"2024-03-04T00:00:04.000","id":null,"c1":3}',
        '{"dt":"not a time","id":"d","c1":1,"c2":1}',
        "[1,2,3]",
        '{"dt":"2024-03-04T00:00:05.0',
    ]
    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "seq long, data binary")
    got = {r.seq: r for r in decode_device_payload(df, keep=["seq"]).collect()}
    assert got[0].dt == datetime(2024, 3, 4, 0, 0, 1, 250000) and got[0].c2 == 2
    assert got[1].id == "b" and got[1].dt == datetime(2024, 3, 4, 0, 0, 2)
    assert got[2].c1 is None and got[2].c2 == 9999999999
    assert got[3].id is None and got[3].c2 is None
    assert got[4].dt is None and got[4].id == "d"
    assert all(getattr(got[5], f) is None for f in ("dt", "id", "c1", "c2"))
    assert all(getattr(got[6], f) is None for f in ("dt", "id", "c1", "c2"))


def test_window_keys_example(spark):
    from quay.functions.time import current_window_key, previous_window_key

    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 10), "a")], "start_ts timestamp, id string")
    r = df.select(
        current_window_key("start_ts", F.col("start_ts") + windows.seconds(10), "id").alias("cur"),
        previous_window_key("start_ts", "id", 10, 5).alias("prev"),
    ).first()
    assert r.cur == "2024-01-01T00:00:10 2024-01-01T00:00:20_a"
    assert r.prev == "2024-01-01T00:00:05 2024-01-01T00:00:15_a"


# ------------------------------------------------ streams that stop and go on

ARRIVED = "seq long, arrival_ts timestamp, data binary, shard string"
START = datetime(2024, 3, 4)


def made_up_records(minutes=7, per_minute=40, seed=7):
    """Records made up for the test: three devices (one null), late and undecodable ones."""
    rng = random.Random(seed)
    for minute in range(minutes):
        for n in range(per_minute):
            arrival = START + timedelta(minutes=minute, seconds=rng.uniform(0, 59.9))
            lag = rng.choice([0.1, 1, 4, 9, 30, 75]) if rng.random() < 0.3 else rng.uniform(0, 0.9)
            body = {"dt": (arrival - timedelta(seconds=lag)).isoformat(timespec="milliseconds"), "id": rng.choice(["a", "b", None]), "c1": n % 10, "c2": n % 7 or None}
            yield minute * per_minute + n, arrival, (json.dumps(body) if rng.random() < 0.95 else "heartbeat").encode(), f"s{n % 3}"


def run_in_steps(spark, job, cuts):
    """Run ``job`` again after every part of the records has landed."""
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    rows = spark.createDataFrame(list(made_up_records()), ARRIVED).coalesce(1)
    out = None
    for begin, end in zip([0, *cuts], [*cuts, 99], strict=True):
        minute = (F.unix_seconds("arrival_ts") - F.unix_seconds(F.lit(START))) / 60
        rows.where((minute >= begin) & (minute < end)).write.mode("append").parquet(f"{root}/landing")
        out = job(spark, f"{root}/landing", f"{root}/job")
    return sorted(rows_of_spark(out), key=str)


@pytest.mark.parametrize("job", [device.append_window_sums, device.append_batch_lookup, device.append_first_deliveries])
def test_restarts_do_not_change_results(spark, job):
    os.makedirs(spark.conf.get("spark.checkpoint.dir"), exist_ok=True)
    whole = run_in_steps(spark, job, [])
    assert len(whole) > 100
    assert run_in_steps(spark, job, [3]) == whole
    assert run_in_steps(spark, job, [1, 2, 5]) == whole


def test_late_records_are_those_that_sums_leave_out(spark):
    rows = spark.createDataFrame(list(made_up_records()), ARRIVED)
    events = decode_device_payload(rows, keep=["seq", "arrival_ts"]).withColumn("slot", windows.slot_of("arrival_ts", 60))
    clock = windows.slot_clock(windows.slot_maxima(events, "dt"), 3)
    found = windows.with_windows(events, clock, "dt", 5, 3).collect()
    latest = {}
    for r in found:
        latest[r.slot] = max(latest.get(r.slot, r.dt), r.dt)
    for r in found:
        before = [t for slot, t in latest.items() if slot < r.slot]
        assert r.late == bool(before and r.window.end <= max(before) - timedelta(seconds=3))
    assert 0 < sum(r.late for r in found) < len(found)


def test_even_series_on_small_gaps_and_large_ones(spark, tmp_path):
    # Made-up readings: time and c1.
    readings = [("00:00:00.000", 0), ("00:01:30.000", 90), ("00:01:30.000", 30), ("00:02:30.000", 90), ("01:02:30.001", 5), ("01:03:00.000", 7)]
    rows = [(i, json.dumps({"dt": f"2024-01-01T{t}", "id": "a", "c1": c, "c2": 0}).encode()) for i, (t, c) in enumerate(readings)]
    df = spark.createDataFrame(rows, "seq long, data binary").withColumn("arrival_ts", F.lit("2024-01-01").cast("timestamp"))
    df.write.parquet(str(tmp_path / "device_records.parquet"))
    got = [(str(r.t), r.value, r.gap_ms) for r in device.even_series(spark, str(tmp_path)).withColumn("t", F.date_format("minute", "HH:mm:ss")).orderBy("minute").collect()]
    assert got == [("00:00:00", 0.0, 0), ("00:01:00", 20.0, 90_000), ("00:02:00", 60.0, 60_000), ("01:03:00", 7.0, 0)]


def test_even_series_looks_up_one_reading_a_minute(spark, tmp_path, monkeypatch):
    # Payloads made up for the test: 120 readings in two minutes, and a later record for the last time of the first minute.
    times = [(i, f"2024-03-04T00:{i // 60:02d}:{i % 60:02d}.500", i) for i in range(120)] + [(120, "2024-03-04T00:00:59.500", 99)]
    rows = [(seq, datetime(2024, 3, 4), bytearray(json.dumps({"dt": dt, "id": "a", "c1": c1}).encode())) for seq, dt, c1 in times]
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, data binary").write.parquet(str(tmp_path / "device_records.parquet"))
    looked_up, latest_known = [], device.latest_known

    def spy(df, facts, *args):
        looked_up.append((df.count(), facts.count()))
        return latest_known(df, facts, *args)

    monkeypatch.setattr(device, "latest_known", spy)
    assert [(r.value, r.gap_ms) for r in device.even_series(spark, str(tmp_path)).collect()] == [(79.5, 1000)]
    assert looked_up == [(2, 2)]


def test_arriving_payloads_are_decoded_once(spark, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def decode(at):
        decoded.add(1)
        return at

    rows = spark.createDataFrame(list(made_up_records()), ARRIVED).select("arrival_ts").persist()
    rows.write.parquet(str(tmp_path / "landing"))
    stream = jobs.record_stream(spark, str(tmp_path / "landing"), rows.schema)
    stream = stream.select(windows.slot_of("arrival_ts", 60).alias("slot"), decode.asNondeterministic()("arrival_ts").alias("dt"))
    events, maxima = windows.keep_events(stream, "dt", str(tmp_path / "job"))
    jobs.sink_files(events, "parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == decoded.value == rows.count()
    assert maxima.count() == rows.select(windows.slot_of("arrival_ts", 60)).distinct().count()
