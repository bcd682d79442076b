import csv
import json
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quay.functions.text import json_unescape, str_reverse
from quay.plans import docs, messages, records, staff, visitors
from tests.conftest import _key, assert_same_rows, data_dir, rows_of_spark

SCALES = ["sf0.01", "odd"]


def table(scale, name):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def same_multiset(got, expected):
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)


# ---------------------------------------------------------------- escaped messages


@pytest.mark.parametrize("scale", SCALES)
def test_unescape_text_stream_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(messages.unescape_text(spark, base), messages.UNESCAPE_TEXT_SQL, base)


def test_unescape_chain_vectors(spark):
    cases = [
        ('{"p":"{\\"q\\":\\"{\\\\\\"a\\\\\\":1}\\"}"}', '{"p":{"q":{"a":1}}}'),
        ('{"p":"{\\"a\\":\\"x\\"}"}', '{"p":{"a":"x}}'),
        ('{"p":"{\\"a\\":1}"}', '{"p":{"a":1}"}'),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    got = {r.i: r.u for r in df.select("i", json_unescape("s").alias("u")).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


@pytest.mark.parametrize("scale", SCALES)
def test_nested_decode_matches_python(spark, scale):
    got = rows_of_spark(messages.nested_decode(spark, data_dir(scale)))
    t = table(scale, "wrapped_messages")
    expected = []
    for seq, data in zip(t["seq"], t["data"]):
        dev, body, depth = messages.decode_nested(bytes(data).decode("utf-8"))
        expected.append((int(seq), dev, body, depth))
    same_multiset(got, expected)
    depths = {r[3] for r in got}
    assert {0, 1} <= depths


def test_nested_decode_cases():
    # Payloads made up for the test.
    assert messages.decode_nested('{"device":"d","body":"{\\"a\\":\\"{\\\\\\"b\\\\\\":1}\\"}"}') == ("d", '{"a":"{\\"b\\":1}"}', 1)
    assert messages.decode_nested('{"device":"d","body":"\\"{\\\\\\"b\\\\\\":1}\\""}') == ("d", '{"b":1}', 2)
    assert messages.decode_nested('{"device":1,"body":{"x":[1,2]}}') == (None, '{"x":[1,2]}', 0)
    assert messages.decode_nested('{"device":"d","body":"plain"}') == ("d", '"plain"', 0)
    assert messages.decode_nested("heartbeat") == (None, None, None)
    assert messages.decode_nested("[1]") == (None, None, None)


# ---------------------------------------------------------------- XML and records


@pytest.mark.parametrize("scale", SCALES)
def test_xml_explode_matches_python(spark, scale):
    got = rows_of_spark(visitors.xml_explode(spark, data_dir(scale)))
    expected = []
    for name, loc, xml in table(scale, "visitor_docs").itertuples(index=False):
        if xml is None:
            continue
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        for child in root:
            expected.append((name, loc, child.get("id", "NA"), child.get("age", "NA"), child.get("sex", "NA")))
    same_multiset(got, expected)


def test_xml_children_vectors():
    assert visitors.xml_children('<r><v id="01"/></r>') == ("y", [{"id": "01", "age": "NA", "gender": "NA"}])
    assert len(visitors.xml_children('<r><v id="1"/><w id="2"/></r>')[1]) == 2
    assert visitors.xml_children("<r/>") == ("y", [])
    assert visitors.xml_children("<r><v") == (None, None)
    assert visitors.xml_children('<r><v id="a~b" age="3" sex="F"/></r>')[1][0]["id"] == "a~b"


@pytest.mark.parametrize("scale", SCALES)
def test_record_split_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(records.split_files(spark, base), records.SPLIT_FILES_SQL, base)


def test_record_split_edges(spark):
    df = spark.createDataFrame(
        [("a", "x009 00000y009 00000"), ("b", "x009 00000009 00000y"), ("c", "p009  00000q")], "path string, content string"
    )
    df.write.mode("overwrite").parquet(f"{spark.conf.get('spark.checkpoint.dir')}/rf/record_files.parquet")
    out = records.split_files(spark, f"{spark.conf.get('spark.checkpoint.dir')}/rf")
    got = sorted((r.path, r.record_no, r.text) for r in out.collect())
    sfx = records.SUFFIX
    assert got == [("a", 0, "x" + sfx), ("a", 1, "y" + sfx), ("b", 0, "x" + sfx), ("b", 1, sfx), ("b", 2, "y" + sfx), ("c", 0, "p009  00000q" + sfx)]


# ---------------------------------------------------------------- staff


def parsed_staff(scale):
    out = []
    for line_id, line in table(scale, "staff_lines").itertuples(index=False):
        fields = next(csv.reader([line])) if line else []
        fields = [f if f != "" else None for f in fields][:7]
        fields += [None] * (7 - len(fields))
        out.append((int(line_id), *fields))
    return out


def _int_or_none(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if t.lstrip("+-").isdigit() and t.count("-") + t.count("+") <= 1 and t[-1].isdigit() else None


@pytest.mark.parametrize("scale", SCALES)
def test_filter_full_names_matches_python(spark, scale):
    got = rows_of_spark(staff.filter_full_names(spark, data_dir(scale)))
    expected = []
    for lid, first, last, age, city, *_ in parsed_staff(scale):
        a = _int_or_none(age)
        if a is not None and a > 30:
            full = f"{first} {last}" if first is not None and last is not None else None
            expected.append((lid, full, a, city))
    same_multiset(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_sql_functions_match_python(spark, scale):
    base = data_dir(scale)
    rev = rows_of_spark(staff.custom_rev_sql(spark, base))
    full = rows_of_spark(staff.reverse_full_name_sql(spark, base))
    rows = parsed_staff(scale)
    same_multiset(rev, [(r[0], r[1], r[1][::-1] if r[1] is not None else None) for r in rows])
    expected_full = []
    for lid, first, last, *_ in rows:
        both = first is not None and last is not None
        expected_full.append((lid, first, last, f"{first} {last}"[::-1] if both else None))
    same_multiset(full, expected_full)


def test_reverse_vectors(spark):
    cases = [("hello", "olleh"), ("world", "dlrow"), ("a", "a"), ("", ""), (None, None), ("hello world", "dlrow olleh"), ("abc123", "321cba"), ("racecar", "racecar")]
    df = spark.createDataFrame(cases, "s string, want string")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION custom_rev(s STRING) RETURNS STRING RETURN reverse(s)")
    got = df.select(str_reverse("s").alias("a"), F.expr("custom_rev(s)").alias("b"), "want").collect()
    assert all(r.a == r.want and r.b == r.want for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_bonus_partition_function_equals_builtin(spark, scale):
    base = data_dir(scale)
    part = rows_of_spark(staff.bonus_per_partition(spark, base))
    built = rows_of_spark(staff.bonus_builtin(staff.staff(spark, base)))
    same_multiset(part, built)
    assert any(r[2] is None for r in part) and any(r[2] is not None for r in part)


@pytest.mark.parametrize("scale", SCALES)
def test_state_filter_forms_agree_and_push_down(spark, scale):
    base = data_dir(scale)
    by_col = staff.state_filter(spark, base)
    by_rec = staff.state_filter(spark, base, by_record=True)
    same_multiset(rows_of_spark(by_col), rows_of_spark(by_rec))
    expected = [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in parsed_staff(scale) if r[5] == "IN"]
    same_multiset(rows_of_spark(by_col), expected)
    plan = by_col._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,IN)]" in plan


# ---------------------------------------------------------------- documents


@pytest.mark.parametrize("scale", SCALES)
def test_search_bulk_matches_python(spark, scale):
    got = {r.doc_id: r for r in docs.search_bulk(spark, data_dir(scale)).collect()}
    t = table(scale, "doc_exports")
    assert len(got) == len(t)
    for doc_id, body in t.itertuples(index=False):
        r = got[doc_id]
        assert json.loads(r.action) == {"index": {"_index": "docs", "_id": doc_id}}
        want = json.loads(body)
        want.pop("_id", None)
        assert json.loads(r.source) == want


def test_collection_scan_infers_union_of_fields(spark):
    base = data_dir("sf0.01")
    df = docs.collection_scan(spark, base)
    assert df.count() == len(table("sf0.01", "doc_exports"))
    for field in ("_id", "title", "headline", "tags"):
        assert field in df.columns
