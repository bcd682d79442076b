"""Sales jobs: load, merge, upsert and delete cycles on keyed sales files.

The input ``txn_rows`` holds the sales CSV files as read with a header only, so
every field is text.  Batch 0 is the initial load; batches 1 to 5 are upsert
files applied in order, and ``txn_deletes`` lists ids to delete after each
upsert batch.  Keys compare as exact text: case and spaces count, and a NULL
key never matches anything.

Each job writes its table to a new version folder below a working folder,
publishes a manifest of the version's data files and points a catalog table at
it, then returns the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.functions.parse import parse_cents, parse_date_dual, parse_int_text
from quay.operators import keyed
from quay.session import read_table, unique_name, use_utc, work_dir
from quay.sinks import tables
from quay.sources.files import scan_csv_by_header

SALES_COLUMNS = ["txn_id", "txn_date", "customer_id", "product_id", "quantity", "total_sales"]
KEY = ["txn_id"]
BATCHES = [1, 2, 3, 4, 5]


def _txn(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "txn_rows")


def _deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_deletes")


def batch_rows(txn: DataFrame, batch_no: int) -> DataFrame:
    """The rows of one sales file, the six text columns only."""
    return txn.where(F.col("batch_no") == batch_no).select(*SALES_COLUMNS)


def delete_ids(deletes: DataFrame, batch_no: int) -> DataFrame:
    return deletes.where(F.col("batch_no") == batch_no).select("txn_id")


# ---------------------------------------------------------------- loading


def initial_load(spark: SparkSession, base_dir: str, table: str = "lake.sales") -> DataFrame:
    """Load the batch-0 file as the base table, replacing any earlier table.

    Values stay text exactly as read; repeats and NULL keys are kept.  Writes a
    new version, publishes its manifest and creates or re-points the catalog
    table.
    """
    root = work_dir(spark, "sales_initial_load")
    path = tables.overwrite_table(spark, batch_rows(_txn(spark, base_dir), 0), root, name=table)
    return spark.read.parquet(path)


def keyed_insert(spark: SparkSession, base_dir: str, table: str = "lake.sales_keyed") -> DataFrame:
    """Create the keyed table (key ``txn_id``) by plain insert: rows are not combined.

    Rows without a record key cannot be stored; they are written to the
    ``_rejected`` folder next to the table as the report.
    """
    root = work_dir(spark, "sales_keyed_insert")
    rows = batch_rows(_txn(spark, base_dir), 0)
    rows.where(F.col("txn_id").isNull()).write.mode("overwrite").parquet(f"{root}/_rejected")
    path = tables.overwrite_table(spark, rows.where(F.col("txn_id").isNotNull()), root, name=table)
    return spark.read.parquet(path)


def create_append(spark: SparkSession, base_dir: str, runs: int = 1) -> DataFrame:
    """Create the table from the file's own columns if absent, then append the file.

    Every run appends all batch-0 rows again, so after ``runs`` runs each row
    appears ``runs`` times as often as in the file.
    """
    root = work_dir(spark, "sales_create_append")
    name = f"lake.{unique_name('sales_append')}"
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")
    rows = batch_rows(_txn(spark, base_dir), 0)
    for _ in range(runs):
        tables.create_append(spark, rows, name, f"{root}/data")
    return spark.read.parquet(f"{root}/data")


def publish_external_table(spark: SparkSession, base_dir: str, database: str = "lake_ext") -> DataFrame:
    """Write the batch-0 rows as Parquet, derive DDL and create the external table if absent."""
    root = work_dir(spark, "sales_publish_external_table")
    name = unique_name("sales")
    tables.publish_external_table(spark, batch_rows(_txn(spark, base_dir), 0), database, name, f"{root}/sales")
    return spark.table(f"{database}.{name}")


def replicate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a catalog table over the batch-0 rows and replicate it as ``repl_<name>``."""
    root = work_dir(spark, "sales_replicate_table")
    name = f"lake.{unique_name('sales')}"
    tables.overwrite_table(spark, batch_rows(_txn(spark, base_dir), 0), root, name=name)
    replica = tables.replicate_table(spark, name)
    return spark.table(replica)


# ---------------------------------------------------------------- merges


def merge_total(target: DataFrame, source: DataFrame) -> DataFrame:
    """Matched keys take only the source total; unmatched source rows are inserted whole."""
    return keyed.merge_update(target, source, KEY, update=["total_sales"])


def merge_update_total(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """Merge upsert file ``batch_no`` into the batch-0 table, updating only the total.

    Fails, leaving the table as it was, when two different source rows match
    one stored row.
    """
    root = work_dir(spark, "sales_merge_update_total")
    txn = _txn(spark, base_dir)
    path = tables.overwrite_table(spark, merge_total(batch_rows(txn, 0), batch_rows(txn, batch_no)), root)
    return spark.read.parquet(path)


MERGE_INSERT_ALL_SQL = """
WITH src AS (SELECT DISTINCT * FROM {source}),
matched AS (
  SELECT txn_id, count(*) AS n_src, first(total_sales) AS total_sales
  FROM src WHERE txn_id IS NOT NULL GROUP BY txn_id)
SELECT t.txn_id, t.txn_date, t.customer_id, t.product_id, t.quantity,
       CASE WHEN m.n_src > 1 THEN raise_error('merge failed: two different source rows match one target row')
            WHEN m.n_src IS NOT NULL THEN m.total_sales
            ELSE t.total_sales END AS total_sales
FROM {target} t LEFT JOIN matched m ON t.txn_id = m.txn_id
UNION ALL
SELECT src.* FROM src
WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.txn_id = src.txn_id)
"""


def merge_insert_all(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """The merge stated in SQL over named views: update the total, insert all columns.

    ``MERGE INTO`` needs a table format with row-level operations; over plain
    Parquet the same statement is a left join for matches plus ``NOT EXISTS``
    for inserts, and the result is written as a new version.
    """
    root = work_dir(spark, "sales_merge_insert_all")
    txn = _txn(spark, base_dir)
    tgt, src = unique_name("sales_target"), unique_name("sales_source")
    batch_rows(txn, 0).createOrReplaceTempView(tgt)
    batch_rows(txn, batch_no).createOrReplaceTempView(src)
    merged = spark.sql(MERGE_INSERT_ALL_SQL.format(target=tgt, source=src))
    path = tables.overwrite_table(spark, merged.select(*SALES_COLUMNS), root)
    return spark.read.parquet(path)


def merge_delete(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """Delete from the batch-0 table every row whose key is in delete file ``batch_no``."""
    root = work_dir(spark, "sales_merge_delete")
    txn = _txn(spark, base_dir)
    out = keyed.merge_delete(batch_rows(txn, 0), delete_ids(_deletes(spark, base_dir), batch_no), KEY)
    path = tables.overwrite_table(spark, out, root)
    return spark.read.parquet(path)


DELETE_IN_SUBQUERY_SQL = """
SELECT * FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM ({ids}) d WHERE d.txn_id = t.txn_id)
"""


def delete_in_subquery(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """``DELETE ... WHERE txn_id IN (subquery)`` with NULL-safe semantics.

    Written as ``NOT EXISTS`` (an anti join): a NULL id in the subquery removes
    nothing and, unlike ``NOT IN``, does not stop other deletions.
    """
    root = work_dir(spark, "sales_delete_in_subquery")
    tgt, ids = unique_name("sales_target"), unique_name("sales_deletes")
    batch_rows(_txn(spark, base_dir), 0).createOrReplaceTempView(tgt)
    _deletes(spark, base_dir).createOrReplaceTempView(ids)
    subquery = f"SELECT txn_id FROM {ids} WHERE batch_no = {int(batch_no)}"
    out = spark.sql(DELETE_IN_SUBQUERY_SQL.format(target=tgt, ids=subquery))
    path = tables.overwrite_table(spark, out, root)
    return spark.read.parquet(path)


def replay_frames(spark: SparkSession, base_dir: str, root: str) -> str:
    """Apply batch 0, then each batch's merge and deletes in order; return the final version.

    Every intermediate table is written to its own version folder and its
    manifest refreshed, which also cuts the lineage between steps.
    """
    txn = _txn(spark, base_dir)
    dels = _deletes(spark, base_dir)
    path = tables.overwrite_table(spark, batch_rows(txn, 0), root)
    for b in BATCHES:
        current = spark.read.parquet(path)
        path = tables.overwrite_table(spark, merge_total(current, batch_rows(txn, b)), root)
        current = spark.read.parquet(path)
        path = tables.overwrite_table(spark, keyed.merge_delete(current, delete_ids(dels, b), KEY), root)
    return path


def replay_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the current sales table from all files, strictly in batch order."""
    root = work_dir(spark, "sales_replay_batches")
    return spark.read.parquet(replay_frames(spark, base_dir, root))


def publish_manifest(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """After the delete of ``batch_no``, read the table only through its manifest."""
    root = work_dir(spark, "sales_publish_manifest")
    txn = _txn(spark, base_dir)
    first = tables.overwrite_table(spark, batch_rows(txn, 0), root)
    out = keyed.merge_delete(spark.read.parquet(first), delete_ids(_deletes(spark, base_dir), batch_no), KEY)
    tables.overwrite_table(spark, out, root)
    return tables.read_manifest(spark, f"{root}/_manifest")


# ---------------------------------------------------------------- whole-row upserts


def _text_order(df: DataFrame) -> list:
    return [F.col("total_sales"), F.col("txn_date"), F.col("customer_id"), F.col("product_id"), F.col("quantity")]


def upsert_whole_rows_frame(base: DataFrame, source: DataFrame) -> DataFrame:
    """Replace stored rows by key with the source's greatest row (total as text)."""
    one_per_key = keyed.precombine(base, KEY, _text_order(base))
    return keyed.upsert_rows(one_per_key, source, KEY, _text_order(source))


def upsert_whole_rows(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """Upsert file ``batch_no`` into the keyed table: whole rows, one per key."""
    root = work_dir(spark, "sales_upsert_whole_rows")
    txn = _txn(spark, base_dir)
    out = upsert_whole_rows_frame(batch_rows(txn, 0), batch_rows(txn, batch_no))
    path = tables.overwrite_table(spark, out, root)
    return spark.read.parquet(path)


def delete_by_key(spark: SparkSession, base_dir: str, batch_no: int = 1) -> DataFrame:
    """Delete from the keyed table by writing key-only delete records.

    The stored table is the whole-row upsert after ``batch_no``; the delete ids
    of that batch become tombstones that replace their key whatever its total.
    """
    root = work_dir(spark, "sales_delete_by_key")
    txn = _txn(spark, base_dir)
    stored_path = tables.overwrite_table(
        spark, upsert_whole_rows_frame(batch_rows(txn, 0), batch_rows(txn, batch_no)), root
    )
    stored = spark.read.parquet(stored_path)
    out = keyed.delete_by_tombstones(stored, delete_ids(_deletes(spark, base_dir), batch_no), KEY)
    path = tables.overwrite_table(spark, out, root)
    return spark.read.parquet(path)


def merge_on_read_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current sales rows from the first load, later uploads and deletes, none of them rewritten.

    Uploads and key-only delete records are appended to a change log.  Of each key, the latest
    batch counts, and its delete before its rows.
    """
    root = work_dir(spark, "sales_merge_on_read")
    rows = _txn(spark, base_dir).withColumn("is_delete", F.lit(False))
    rows.where("batch_no = 0").write.parquet(f"{root}/base")
    rows.where("batch_no > 0").write.mode("append").parquet(f"{root}/changes")
    _deletes(spark, base_dir).withColumn("is_delete", F.lit(True)).write.mode("append").parquet(f"{root}/changes")
    base, changes = spark.read.parquet(f"{root}/base"), spark.read.schema(rows.schema).parquet(f"{root}/changes")
    order = ["batch_no", "is_delete", "total_sales", "txn_date", "customer_id", "product_id", "quantity"]
    return keyed.merge_on_read(base, changes, ["txn_id"], order, delete_flag="is_delete").select(*SALES_COLUMNS)


def change_feed(spark: SparkSession, base_dir: str, from_version: int = 0, to_version: int | None = None) -> DataFrame:
    """Keys that were inserted, updated or deleted between two versions of the sales table.

    A version holds all uploads and deletes up to its batch number; without
    ``to_version`` it is the latest.  Both versions come from one pass over the change
    log: of each key, the greatest record counts, once up to either version.
    """
    rows = _txn(spark, base_dir).withColumn("is_delete", F.lit(False))
    log = rows.unionByName(_deletes(spark, base_dir).withColumn("is_delete", F.lit(True)), allowMissingColumns=True)
    record = F.struct("batch_no", "is_delete", "total_sales", "txn_date", "customer_id", "product_id", "quantity")
    until = lambda version: F.lit(True) if version is None else F.col("batch_no") <= version
    last = log.where("txn_id is not null").groupBy("txn_id").agg(
        F.max(F.when(until(from_version), record)).alias("old"), F.max(F.when(until(to_version), record)).alias("new")
    )
    stored = lambda c: F.when(~F.col(f"{c}.is_delete"), F.col(c).dropFields("batch_no", "is_delete"))
    both = last.select("txn_id", stored("old").alias("old"), stored("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("txn_id", change.alias("change"), F.col("old.total_sales").alias("old_total"), F.col("new.total_sales").alias("new_total"))


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV deliveries below ``folder`` as one text table; ``batch_no`` comes from their folders.

    Each file's columns are matched by its own header, whatever their order and case.
    """
    rows = scan_csv_by_header(spark, folder)
    batch = F.regexp_extract("path", "/batch_no=([0-9]+)/", 1).cast("int")
    return rows.select(*SALES_COLUMNS, batch.alias("batch_no"))


def precombine_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per key over all upsert files: the greatest total compared as text.

    ``'9'`` beats ``'100'``; ties go to the greatest date, customer, product,
    quantity, then batch number.
    """
    txn = _txn(spark, base_dir).where(F.col("batch_no").between(1, 5))
    order = [*_text_order(txn), F.col("batch_no")]
    return keyed.precombine(txn, KEY, order)


def precombine_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per key over all upsert files: the greatest total as a number.

    An unparseable total loses to any parsed one; ties go to the later batch,
    then the greatest text fields.
    """
    txn = _txn(spark, base_dir).where(F.col("batch_no").between(1, 5))
    order = [
        parse_cents("total_sales"),
        F.col("batch_no"),
        F.col("txn_date"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("quantity"),
        F.col("total_sales"),
    ]
    return keyed.precombine(txn, KEY, order)


def schema_evolve_append(spark: SparkSession, table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append a file whose columns differ: the table keeps the union of columns.

    The widened schema is recorded by writing the new version with it and
    re-pointing the catalog table, whose definition is recreated to match.
    """
    root = work_dir(spark, "sales_schema_evolve_append")
    name = f"lake.{unique_name('sales_evolving')}"
    first = tables.overwrite_table(spark, table, root, name=name)
    widened = keyed.evolve_schema(spark.read.parquet(first), incoming)
    path = tables.write_version(widened, root)
    tables.publish_manifest(spark, path, f"{root}/_manifest")
    spark.sql(f"DROP TABLE IF EXISTS {tables.quote_ident(name)}")
    tables.register_table(spark, name, path)
    return spark.table(name)


# ---------------------------------------------------------------- typing and reports


def validate_types(
    spark: SparkSession, base_dir: str, clean_table: str = "lake.sales_clean", quarantine_table: str = "lake.sales_quarantine"
) -> DataFrame:
    """Type every sales row: rows that parse go to the clean table, the others to quarantine.

    ``reason`` names the first failing item among the key, date, quantity and
    total.  Quarantined rows keep their text as well, so that they can be mended and
    loaded again.  Returns both tables' rows together.
    """
    root = work_dir(spark, "sales_validate_types")
    typed = {"sale_date": parse_date_dual("txn_date"), "qty": parse_int_text("quantity"), "total_cents": parse_cents("total_sales")}
    reason = (
        F.when(F.col("txn_id").isNull(), F.lit("txn_id"))
        .when(F.col("sale_date").isNull(), F.lit("txn_date"))
        .when(F.col("qty").isNull(), F.lit("quantity"))
        .when(F.col("total_cents").isNull(), F.lit("total_sales"))
    )
    checked = _txn(spark, base_dir).withColumns(typed).withColumn("reason", reason)
    columns = ["txn_id", "batch_no", *typed]
    clean = tables.overwrite_table(spark, checked.where("reason is null").select(columns), f"{root}/clean", name=clean_table)
    rest = tables.overwrite_table(spark, checked.where("reason is not null"), f"{root}/quarantine", name=quarantine_table)
    rows = spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string"))
    return rows.unionByName(spark.read.parquet(rest).select(*columns, "reason"))


def _current_table(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    root = work_dir(spark, label)
    return spark.read.parquet(replay_frames(spark, base_dir, root))


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer of the current table: transactions, summed cents, unparsed totals."""
    cur = _current_table(spark, base_dir, "sales_customer_totals")
    cents = parse_cents("total_sales")
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("total_cents"),
        F.count_if(cents.isNull()).alias("n_unparsed"),
    )


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale date of the current table; unparseable dates form one NULL group."""
    cur = _current_table(spark, base_dir, "sales_daily_totals")
    cents = parse_cents("total_sales")
    return cur.groupBy(parse_date_dual("txn_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("total_cents"),
        F.count_if(cents.isNull()).alias("n_unparsed"),
    )


def monthly_customers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sale month over all files (HyperLogLog++).

    ``rsd`` 0.01 keeps estimates well inside a 5% error; ``n_rows`` is exact.
    """
    txn = _txn(spark, base_dir)
    d = parse_date_dual("txn_date")
    rows = txn.where(d.isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.date_format(d, "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# Each constant states one job's result over the raw tables ``txn_rows`` and
# ``txn_deletes``; tests compare the Spark job with it.

_COLS = "txn_id, txn_date, customer_id, product_id, quantity, total_sales"
_CENTS = (
    "CASE WHEN regexp_full_match(trim(total_sales), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN CAST(CAST(trim(total_sales) AS DECIMAL(38,2)) * 100 AS BIGINT) END"
)
_DATE = (
    "coalesce(CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match(txn_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE) END)"
)


def _replay_ctes() -> str:
    parts = [f"s0 AS (SELECT {_COLS} FROM txn_rows WHERE batch_no = 0)"]
    for b in BATCHES:
        p = f"s{b - 1}"
        parts.append(f"src{b} AS (SELECT DISTINCT {_COLS} FROM txn_rows WHERE batch_no = {b})")
        parts.append(
            f"k{b} AS (SELECT txn_id, any_value(total_sales) AS total_sales FROM src{b} "
            f"WHERE txn_id IS NOT NULL GROUP BY txn_id)"
        )
        parts.append(
            f"m{b} AS (SELECT t.txn_id, t.txn_date, t.customer_id, t.product_id, t.quantity, "
            f"CASE WHEN k.txn_id IS NOT NULL THEN k.total_sales ELSE t.total_sales END AS total_sales "
            f"FROM {p} t LEFT JOIN k{b} k ON t.txn_id = k.txn_id "
            f"UNION ALL SELECT * FROM src{b} s WHERE NOT EXISTS (SELECT 1 FROM {p} t WHERE t.txn_id = s.txn_id))"
        )
        parts.append(
            f"s{b} AS (SELECT * FROM m{b} t WHERE NOT EXISTS "
            f"(SELECT 1 FROM txn_deletes d WHERE d.batch_no = {b} AND d.txn_id = t.txn_id))"
        )
    return "WITH " + ",\n".join(parts)


BATCH0_ROWS_SQL = f"SELECT {_COLS} FROM txn_rows WHERE batch_no = 0"

KEYED_INSERT_SQL = f"SELECT {_COLS} FROM txn_rows WHERE batch_no = 0 AND txn_id IS NOT NULL"

MERGE_UPDATE_TOTAL_B1_SQL = f"""
WITH t AS (SELECT {_COLS} FROM txn_rows WHERE batch_no = 0),
s AS (SELECT DISTINCT {_COLS} FROM txn_rows WHERE batch_no = 1),
k AS (SELECT txn_id, any_value(total_sales) AS total_sales FROM s WHERE txn_id IS NOT NULL GROUP BY txn_id)
SELECT t.txn_id, t.txn_date, t.customer_id, t.product_id, t.quantity,
       CASE WHEN k.txn_id IS NOT NULL THEN k.total_sales ELSE t.total_sales END AS total_sales
FROM t LEFT JOIN k ON t.txn_id = k.txn_id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.txn_id = s.txn_id)
"""

MERGE_DELETE_B1_SQL = f"""
SELECT {_COLS} FROM txn_rows t WHERE batch_no = 0
AND NOT EXISTS (SELECT 1 FROM txn_deletes d WHERE d.batch_no = 1 AND d.txn_id = t.txn_id)
"""

_ONE_PER_KEY = """(SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY txn_id
  ORDER BY total_sales DESC NULLS LAST, txn_date DESC NULLS LAST, customer_id DESC NULLS LAST,
  product_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
  FROM txn_rows WHERE batch_no = {b} AND txn_id IS NOT NULL) WHERE rn = 1)"""

UPSERT_WHOLE_ROWS_B1_SQL = f"""
WITH b AS {_ONE_PER_KEY.format(cols=_COLS, b=0)},
s AS {_ONE_PER_KEY.format(cols=_COLS, b=1)}
SELECT * FROM b WHERE txn_id NOT IN (SELECT txn_id FROM s)
UNION ALL SELECT * FROM s
"""

DELETE_BY_KEY_B1_SQL = f"""
WITH u AS ({UPSERT_WHOLE_ROWS_B1_SQL})
SELECT * FROM u WHERE txn_id NOT IN
  (SELECT txn_id FROM txn_deletes WHERE batch_no = 1 AND txn_id IS NOT NULL)
"""

PRECOMBINE_TEXT_SQL = f"""
SELECT {_COLS}, batch_no FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY total_sales DESC NULLS LAST,
    txn_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity DESC NULLS LAST, batch_no DESC) AS rn
  FROM txn_rows WHERE batch_no BETWEEN 1 AND 5 AND txn_id IS NOT NULL) WHERE rn = 1
"""

PRECOMBINE_NUMERIC_SQL = f"""
SELECT {_COLS}, batch_no FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {_CENTS} DESC NULLS LAST,
    batch_no DESC, txn_date DESC NULLS LAST, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, total_sales DESC NULLS LAST) AS rn
  FROM txn_rows WHERE batch_no BETWEEN 1 AND 5 AND txn_id IS NOT NULL) WHERE rn = 1
"""

REPLAY_BATCHES_SQL = _replay_ctes() + "\nSELECT * FROM s5"

CUSTOMER_TOTALS_SQL = (
    _replay_ctes()
    + f"""
SELECT customer_id, count(*) AS n_txn, CAST(coalesce(sum({_CENTS}), 0) AS BIGINT) AS total_cents,
       count(*) FILTER (WHERE ({_CENTS}) IS NULL) AS n_unparsed
FROM s5 GROUP BY customer_id"""
)

DAILY_TOTALS_SQL = (
    _replay_ctes()
    + f"""
SELECT {_DATE} AS sale_date, count(*) AS n_txn, CAST(coalesce(sum({_CENTS}), 0) AS BIGINT) AS total_cents,
       count(*) FILTER (WHERE ({_CENTS}) IS NULL) AS n_unparsed
FROM s5 GROUP BY 1"""
)

VALIDATE_TYPES_SQL = f"""
SELECT txn_id, batch_no, sale_date, qty, total_cents,
  CASE WHEN txn_id IS NULL THEN 'txn_id' WHEN sale_date IS NULL THEN 'txn_date'
       WHEN qty IS NULL THEN 'quantity' WHEN total_cents IS NULL THEN 'total_sales' END AS reason
FROM (SELECT txn_id, batch_no, {_DATE} AS sale_date,
  CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+(\\.0)?')
       THEN TRY_CAST(regexp_replace(trim(quantity), '\\.0$', '') AS INTEGER) END AS qty,
  {_CENTS} AS total_cents FROM txn_rows)
"""

SCHEMA_EVOLVE_APPEND_SQL = f"""
SELECT {_COLS}, CAST(NULL AS VARCHAR) AS channel FROM txn_rows WHERE batch_no = 0
UNION ALL
SELECT txn_id, txn_date, customer_id, product_id, CAST(NULL AS VARCHAR), total_sales, 'web'
FROM txn_rows WHERE batch_no = 1
"""

_VERSION = f"""
SELECT {_COLS} FROM (
  SELECT {_COLS}, batch_no, false AS gone FROM txn_rows
  UNION ALL SELECT txn_id, NULL, NULL, NULL, NULL, NULL, batch_no, true FROM txn_deletes)
WHERE txn_id IS NOT NULL AND batch_no <= {{version}}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_no DESC, gone DESC, total_sales DESC NULLS LAST,
  txn_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST) = 1 AND NOT gone"""

MERGE_ON_READ_TOMBSTONES_SQL = _VERSION.format(version=2**31 - 1)

CHANGE_FEED_SQL = f"""
SELECT txn_id, CASE WHEN o.old IS NULL THEN 'insert' WHEN n.new IS NULL THEN 'delete' ELSE 'update' END AS change,
  o.total_sales AS old_total, n.total_sales AS new_total
FROM (SELECT *, 1 AS old FROM ({_VERSION.format(version=0)})) o
FULL JOIN (SELECT *, 1 AS new FROM ({_VERSION.format(version=2**31 - 1)})) n USING (txn_id)
WHERE o.old IS NULL OR n.new IS NULL
  OR (o.txn_date, o.customer_id, o.product_id, o.quantity, o.total_sales) IS DISTINCT FROM
     (n.txn_date, n.customer_id, n.product_id, n.quantity, n.total_sales)"""

CSV_HEADERS_LOAD_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in SALES_COLUMNS) + ", batch_no FROM txn_rows"
