import pytest
from pyspark.sql import functions as F

from quay.plans import trips
from quay.sources.files import scan_parquet_merged
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [(trips.zone_daily_totals, trips.ZONE_DAILY_TOTALS_SQL), (trips.quality_report, trips.QUALITY_REPORT_SQL), (trips.peak_load, trips.PEAK_LOAD_SQL)],
    ids=["zone_daily_totals", "quality_report", "peak_load"],
)
def test_trip_reports_match_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("scale", SCALES)
def test_bulk_load_keeps_rows_and_generates_unique_keys(spark, scale):
    base = data_dir(scale)
    out = trips.bulk_load(spark, base, parallelism=7)
    keys = out.agg(F.count("pk_col"), F.countDistinct("pk_col"), F.min("pk_col")).first()
    assert keys[0] == keys[1] == out.count() and keys[2] >= 1
    assert out.columns == [*trips.TRIP_COLUMNS, "pk_col"]
    assert_same_rows(out.drop("pk_col"), trips.BULK_LOAD_ROWS_SQL, base)
    files = out.select(F.input_file_name().alias("f"), "pk_col")
    spans = files.groupBy("f").agg(F.min("pk_col").alias("lo"), F.max("pk_col").alias("hi")).orderBy("lo").collect()
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))


def test_fare_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    got = {r.source_file: r for r in trips.fare_quantiles_approx(spark, base).collect()}
    _, fares = duck(
        "SELECT source_file, list(fare_amount ORDER BY fare_amount) FROM trip_records WHERE fare_amount IS NOT NULL GROUP BY 1",
        base,
    )
    assert len(got) == len(fares)
    for source_file, values in fares:
        r = got[source_file]
        n = len(values)
        assert r.n_trips == n
        for est, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a fare of the file"
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_merged_read_widens_and_fills(spark, tmp_path):
    a = spark.createDataFrame([(1, 2.0)], "passenger_count int, fare double")
    b = spark.createDataFrame([(3, 4.0, 0.5)], "passenger_count long, fare double, congestion double")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    out = scan_parquet_merged(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert dict(out.dtypes)["passenger_count"] == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0, None), (3, 4.0, 0.5)]


def test_peak_load_over_midnight(spark, tmp_path):
    times = [
        ("2020-01-01 23:00:00", "2020-01-02 01:00:00"),
        ("2020-01-01 23:00:00", "2020-01-02 00:00:00"),  # not under way on the second day
        ("2020-01-02 01:00:00", "2020-01-02 02:00:00"),  # starts as the first one ends
        ("2020-01-02 05:00:00", "2020-01-02 05:00:00"),
        ("1969-12-31 12:00:00", "1970-01-02 00:00:00"),
    ]
    rows = spark.createDataFrame(times, "a string, b string").selectExpr("timestamp(a) tpep_pickup_datetime", "timestamp(b) tpep_dropoff_datetime")
    rows.write.parquet(str(tmp_path / "trip_records.parquet"))
    got = [(str(r.day), r.peak, r.at, r.mean_load) for r in trips.peak_load(spark, str(tmp_path)).withColumn("at", F.col("peak_start").cast("string")).orderBy("day").collect()]
    assert got == [
        ("1969-12-31", 1, "1969-12-31 12:00:00", 0.5),
        ("1970-01-01", 1, "1970-01-01 00:00:00", 1.0),
        ("2020-01-01", 2, "2020-01-01 23:00:00", 2 / 24),
        ("2020-01-02", 1, "2020-01-02 00:00:00", 2 / 24),
    ]
