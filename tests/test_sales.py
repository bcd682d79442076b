import pytest
from pyspark.sql import functions as F

from quay.plans import sales
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]

CASES = [
    (sales.initial_load, sales.BATCH0_ROWS_SQL),
    (sales.keyed_insert, sales.KEYED_INSERT_SQL),
    (sales.create_append, sales.BATCH0_ROWS_SQL),
    (sales.publish_external_table, sales.BATCH0_ROWS_SQL),
    (sales.replicate_table, sales.BATCH0_ROWS_SQL),
    (sales.merge_update_total, sales.MERGE_UPDATE_TOTAL_B1_SQL),
    (sales.merge_insert_all, sales.MERGE_UPDATE_TOTAL_B1_SQL),
    (sales.merge_delete, sales.MERGE_DELETE_B1_SQL),
    (sales.delete_in_subquery, sales.MERGE_DELETE_B1_SQL),
    (sales.publish_manifest, sales.MERGE_DELETE_B1_SQL),
    (sales.upsert_whole_rows, sales.UPSERT_WHOLE_ROWS_B1_SQL),
    (sales.delete_by_key, sales.DELETE_BY_KEY_B1_SQL),
    (sales.precombine_text, sales.PRECOMBINE_TEXT_SQL),
    (sales.precombine_numeric, sales.PRECOMBINE_NUMERIC_SQL),
    (sales.validate_types, sales.VALIDATE_TYPES_SQL),
    (sales.change_feed, sales.CHANGE_FEED_SQL),
    (sales.replay_batches, sales.REPLAY_BATCHES_SQL),
    (sales.customer_totals, sales.CUSTOMER_TOTALS_SQL),
    (sales.daily_totals, sales.DAILY_TOTALS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


def test_create_append_twice_doubles_rows(spark):
    base = data_dir("sf0.001")
    out = sales.create_append(spark, base, runs=2)
    _, rows = duck(sales.BATCH0_ROWS_SQL, base)
    assert out.count() == 2 * len(rows)


def test_monthly_customers_within_error(spark):
    base = data_dir("sf0.01")
    got = {r.month: (r.customers, r.n_rows) for r in sales.monthly_customers_approx(spark, base).collect()}
    _, exact = duck(
        f"""SELECT strftime({sales._DATE}, '%Y-%m') AS month, count(DISTINCT customer_id), count(*)
        FROM txn_rows WHERE {sales._DATE} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
        base,
    )
    assert len(got) == len(exact)
    for month, n_distinct, n_rows in exact:
        est, n = got[month]
        assert n == n_rows
        assert abs(est - n_distinct) <= 0.05 * n_distinct


def test_merge_fails_on_two_matching_source_rows(spark):
    target = spark.createDataFrame([("1", "2", "10"), ("2", "1", "20")], "txn_id string, quantity string, total_sales string")
    source = spark.createDataFrame([("2", "1", "21"), ("2", "1", "22")], "txn_id string, quantity string, total_sales string")
    from quay.operators.keyed import merge_update

    with pytest.raises(Exception, match="two different source rows"):
        merge_update(target, source, ["txn_id"], ["total_sales"]).collect()


def test_schema_evolve_append(spark):
    base = data_dir("sf0.01")
    txn = spark.read.parquet(f"{base}/txn_rows.parquet")
    table = sales.batch_rows(txn, 0)
    incoming = sales.batch_rows(txn, 1).drop("quantity").withColumn("channel", F.lit("web"))
    out = sales.schema_evolve_append(spark, table, incoming)
    assert out.columns == [*sales.SALES_COLUMNS, "channel"]
    assert_same_rows(out, sales.SCHEMA_EVOLVE_APPEND_SQL, base)


def test_change_feed_between_versions(spark, tmp_path):
    row = lambda key, total, batch, quantity="1": (key, "2020-01-01", "c", "p", quantity, total, batch)
    rows = [row("same", "1", 0), row("same", "1", 1), row("new", "2", 1), row("gone", "3", 0), row("changed", "4", 0), row("changed", "4", 2, "9"), row(None, "5", 1)]
    columns = ", ".join(f"{c} string" for c in sales.SALES_COLUMNS)
    spark.createDataFrame(rows, f"{columns}, batch_no int").write.parquet(str(tmp_path / "txn_rows.parquet"))
    spark.createDataFrame([("gone", 2), ("never", 1)], "txn_id string, batch_no int").write.parquet(str(tmp_path / "txn_deletes.parquet"))
    feed = lambda *versions: sorted(tuple(r) for r in sales.change_feed(spark, str(tmp_path), *versions).collect())
    assert feed() == [("changed", "update", "4", "4"), ("gone", "delete", "3", None), ("new", "insert", None, "2")]
    assert feed(0, 1) == [("new", "insert", None, "2")]
    assert feed(2, 0) == [("changed", "update", "4", "4"), ("gone", "insert", None, "3"), ("new", "delete", "2", None)]


def test_rows_that_fail_are_quarantined_with_their_text(spark):
    base = data_dir("odd")
    n = sales.validate_types(spark, base).count()
    clean, rest = spark.table("lake.sales_clean"), spark.table("lake.sales_quarantine")
    assert clean.count() + rest.count() == n and "reason" not in clean.columns
    assert rest.where("reason is null").count() == 0 and set(sales.SALES_COLUMNS) <= set(rest.columns)
