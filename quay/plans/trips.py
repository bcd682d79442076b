"""Taxi trip jobs: keyed bulk load, daily zone totals, fare quantiles, data quality.

``trip_records`` holds monthly trip CSV files as read under the declared
schema, with ``source_file`` naming the file (``yellow_tripdata_2019-07.csv``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quay.operators.keyed import upsert_rows
from quay.session import read_table, unique_name, use_utc, work_dir
from quay.sources.files import scan_csv_typed
from quay.sinks import tables
from quay.sources.files import scan_parquet_merged

TRIP_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
#: Microseconds.
DAY = 24 * 3600 * 1_000_000
LOAD_FILE_PREFIXES = ["yellow_tripdata_2018", "yellow_tripdata_2019", "yellow_tripdata_2020"]


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "trip_records")


def cents(c: str) -> Column:
    """A money value rounded to whole cents, as bigint."""
    return F.round(F.col(c) * 100).cast("bigint")


def bulk_load(
    spark: SparkSession,
    base_dir: str,
    prefixes: list[str] = LOAD_FILE_PREFIXES,
    parallelism: int = 68,
    table: str | None = None,
) -> DataFrame:
    """Initial load of the selected trip files into an unpartitioned keyed table.

    ``pk_col`` is generated (positive and unique, with gaps).  The table is
    range-partitioned on the key into ``parallelism`` files, each sorted by it,
    the layout a later keyed upsert (ordered by pick-up time) reads best.
    Raise ``parallelism`` with the data: a task should write a few hundred MB.
    """
    root = work_dir(spark, "trips_bulk_load")
    name = table or f"lake.{unique_name('trips')}"
    picked = F.lit(False)
    for p in prefixes:
        picked = picked | F.col("source_file").startswith(p)
    rows = trips(spark, base_dir).where(picked).select(*TRIP_COLUMNS)
    keyed = rows.withColumn("pk_col", F.monotonically_increasing_id() + 1)
    laid_out = keyed.repartitionByRange(parallelism, "pk_col")
    path = tables.overwrite_table(spark, laid_out, root, name=name, sort_by=["pk_col"])
    return spark.read.parquet(path)


def zone_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pick-up day (UTC) and pick-up zone: trips, passengers, money in cents, mean distance."""
    t = trips(spark, base_dir)
    return t.groupBy(F.to_date("tpep_pickup_datetime").alias("day"), "pulocationid").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("n_passengers"),
        F.coalesce(F.sum(cents("fare_amount")), F.lit(0)).cast("bigint").alias("fare_cents"),
        F.coalesce(F.sum(cents("tip_amount")), F.lit(0)).cast("bigint").alias("tip_cents"),
        F.coalesce(F.sum(cents("total_amount")), F.lit(0)).cast("bigint").alias("total_cents"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: the most trips under way at once, when that was first so, and the day's mean.

    A trip is under way from its pick-up until just before its drop-off, and counts
    in every day that it touches.  Starts and ends are summed per moment and then
    run up hour by hour, so a day's moments never meet in one task.
    """
    t = trips(spark, base_dir).select(F.unix_micros("tpep_pickup_datetime").alias("a"), F.unix_micros("tpep_dropoff_datetime").alias("b"))
    day = F.explode(F.expr(f"sequence(a div {DAY} - int(a < 0), (b - 1) div {DAY} - int(b < 1))"))
    parts = t.where("b > a").select("a", "b", day.alias("day"))
    parts = parts.select("day", F.greatest("a", F.col("day") * DAY).alias("a"), F.least("b", (F.col("day") + 1) * DAY).alias("b"))
    ends = F.expr("inline(array(struct(a AS at, 1 AS step, b - a AS time), struct(b AS at, -1 AS step, 0L AS time)))")
    steps = parts.select("day", ends).groupBy("day", "at").agg(F.sum("step").alias("step"), F.sum("time").alias("time"))
    steps = steps.withColumn("hour", F.expr(f"(at - day * {DAY}) div {DAY // 24}"))

    hours = steps.groupBy("day", "hour").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("day", "hour", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    load = steps.withColumn("load", F.sum("step").over(so_far)).join(hours, ["day", "hour"])
    # The day's last moment is the midnight after it, when its load is 0.
    top = F.max(F.struct((F.col("load") + F.col("before")).alias("load"), (-F.col("at")).alias("at")))
    found = load.groupBy("day").agg(top.alias("top"), F.sum("time").alias("time"))
    return found.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("top.load").alias("peak"),
        F.timestamp_micros(-F.col("top.at")).alias("peak_start"),
        (F.col("time") / DAY).alias("mean_load"),
    )


def fare_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of fares per monthly file (Greenwald-Khanna sketch).

    The estimates are fares of the file whose rank is within ``1/accuracy`` of
    the exact rank; ``n_trips`` is exact.
    """
    t = trips(spark, base_dir).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return t.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q")).select(
        "source_file", "n_trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly file: rows, rule breaks and exact repeats.

    One shuffle: rows are grouped on all their columns (a map-side partial
    aggregation collapses repeats early), and every rule is a function of a
    row, so each group contributes its count once per rule it breaks.
    """
    t = trips(spark, base_dir)
    groups = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_k"))
    ym = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    breaks_time = F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")
    negative = F.col("fare_amount") < 0
    outside = F.date_format("tpep_pickup_datetime", "yyyy-MM") != ym

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_k"))), F.lit(0)).cast("bigint")

    return groups.groupBy("source_file").agg(
        F.sum("_k").cast("bigint").alias("n_rows"),
        weighted(breaks_time).alias("n_drop_before_pick"),
        weighted(negative).alias("n_negative_fare"),
        weighted(outside).alias("n_outside_month"),
        F.sum(F.col("_k") - 1).cast("bigint").alias("n_repeats"),
    )


def merged_schema_read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Trip file sets whose columns drift between years, read as one table."""
    use_utc(spark)
    return scan_parquet_merged(spark, paths, order_like=[*TRIP_COLUMNS, "source_file"])


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

ZONE_DAILY_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, pulocationid, count(*) AS n_trips,
  CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS n_passengers,
  CAST(coalesce(sum(CAST(round(fare_amount * 100) AS BIGINT)), 0) AS BIGINT) AS fare_cents,
  CAST(coalesce(sum(CAST(round(tip_amount * 100) AS BIGINT)), 0) AS BIGINT) AS tip_cents,
  CAST(coalesce(sum(CAST(round(total_amount * 100) AS BIGINT)), 0) AS BIGINT) AS total_cents,
  avg(trip_distance) AS avg_distance
FROM trip_records GROUP BY 1, 2
"""

QUALITY_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS k FROM trip_records GROUP BY ALL)
SELECT source_file, CAST(sum(k) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(k) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime), 0) AS BIGINT) AS n_drop_before_pick,
  CAST(coalesce(sum(k) FILTER (WHERE fare_amount < 0), 0) AS BIGINT) AS n_negative_fare,
  CAST(coalesce(sum(k) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)), 0) AS BIGINT) AS n_outside_month,
  CAST(sum(k - 1) AS BIGINT) AS n_repeats
FROM g GROUP BY source_file
"""

BULK_LOAD_ROWS_SQL = """
SELECT * EXCLUDE (source_file) FROM trip_records
WHERE source_file LIKE 'yellow_tripdata_2018%' OR source_file LIKE 'yellow_tripdata_2019%'
   OR source_file LIKE 'yellow_tripdata_2020%'
"""

MERGED_SCHEMA_READ_SQL = """
SELECT * REPLACE (CAST(passenger_count AS BIGINT) AS passenger_count,
  CASE WHEN source_file < 'yellow_tripdata_2019' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge)
FROM trip_records
"""


UPSERT_BY_PICKUP_SQL = """
WITH later AS (
    SELECT * REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag),
        row_number() OVER (PARTITION BY pk_col ORDER BY tpep_pickup_datetime DESC, vendorid DESC NULLS LAST,
            tpep_dropoff_datetime DESC, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
            ratecodeid DESC NULLS LAST, nullif(store_and_fwd_flag, '') DESC NULLS LAST, pulocationid DESC,
            dolocationid DESC, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST,
            mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
            improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST,
            congestion_surcharge DESC NULLS LAST) AS nth
    FROM trip_updates WHERE pk_col IS NOT NULL
)
SELECT * EXCLUDE nth FROM later WHERE nth = 1
UNION ALL
SELECT * FROM keyed_trips WHERE pk_col NOT IN (SELECT pk_col FROM later)
"""


def upsert_by_pickup(spark: SparkSession, stored: DataFrame, later_csv: str, table: str | None = None) -> DataFrame:
    """Upsert a later CSV delivery into the keyed trip table and publish the result.

    Each key of the file takes its row with the latest pick-up, which replaces the
    stored row whole.  File rows without a key can't be applied; they are written
    to ``no-key`` beside the table.  Applying a file again changes nothing.
    """
    root = work_dir(spark, "trips_upsert_by_pickup")
    later = scan_csv_typed(spark, later_csv, stored.schema)
    later.where("pk_col IS NULL").write.parquet(f"{root}/no-key")
    merged = upsert_rows(stored, later, ["pk_col"], ["tpep_pickup_datetime"])
    name = table or f"lake.{unique_name('trips')}"
    return spark.read.parquet(tables.overwrite_table(spark, merged, f"{root}/table", name=name))

PEAK_LOAD_SQL = """
WITH t AS (SELECT tpep_pickup_datetime::TIMESTAMP AS a, tpep_dropoff_datetime::TIMESTAMP AS b FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
p AS (SELECT d::DATE AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM t)),
loads AS (SELECT m.day, m.a, count(*) AS load FROM (SELECT DISTINCT day, a FROM p) m JOIN p ON p.day = m.day AND p.a <= m.a AND p.b > m.a GROUP BY 1, 2),
means AS (SELECT day, sum(epoch_us(b) - epoch_us(a)) / 86400000000 AS mean_load FROM p GROUP BY 1)
SELECT day, max(load) AS peak, arg_min(a, (-load, a)) AS peak_start, any_value(mean_load) AS mean_load FROM loads JOIN means USING (day) GROUP BY day"""
