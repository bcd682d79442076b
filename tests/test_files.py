from quay.sources.files import scan_csv_by_header, scan_parquet_merged

SCHEMA = '{"type": "record", "name": "p", "fields": [{"name": "name", "type": "string"}, {"name": "price", "type": "int"}, {"name": "note", "type": ["null", "string"]}]}'


def test_csv_columns_follow_their_own_header(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/1.csv").write_text('B,a\n" x ","1,""2"""\n,\n')
    (tmp_path / "2.csv").write_text('A,b,C\n"line\nbreak",é,3\n')
    got = {(r.a, r.b, r.c, r.path[-5:]) for r in scan_csv_by_header(spark, str(tmp_path)).collect()}
    assert got == {('1,"2"', " x ", None, "1.csv"), (None, None, None, "1.csv"), ("line\nbreak", "é", "3", "2.csv")}


def test_merged_parquet_keeps_columns_of_single_files(spark, tmp_path):
    folder = str(tmp_path / "set")
    spark.sql("SELECT 1 AS id").write.parquet(folder)
    spark.sql("SELECT 2L AS id, 'y' AS y").write.mode("append").parquet(folder)
    assert {tuple(r) for r in scan_parquet_merged(spark, [folder], ["id", "y"]).collect()} == {(1, None), (2, "y")}
