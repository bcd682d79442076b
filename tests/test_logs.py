"""Jobs over logs: latest readings, outliers, histories and profiles."""

from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from quay.operators.asof import latest_known
from quay.operators.runs import equal_runs
from quay.plans import device, docs
from tests.conftest import assert_same_rows, data_dir


def test_limits_can_be_joined_instead(spark):
    base = data_dir("sf0.01")
    assert_same_rows(device.outlier_readings(spark, base, most_devices=1), device.OUTLIER_READINGS_SQL, base)


def test_latest_known_fact(spark):
    at = lambda s: datetime(2024, 1, 1) + timedelta(seconds=s)
    facts = spark.createDataFrame([("a", at(10), 5, "x"), ("a", at(20), 3, "y"), ("a", at(95), 9, "z"), ("b", at(1), 1, "b")], "k string, t timestamp, n int, v string")
    rows = spark.createDataFrame([(1, "a", at(9)), (2, "a", at(10)), (3, "a", at(94)), (4, "a", at(95)), (5, "c", at(99)), (6, None, at(99))], "i int, k string, t timestamp")
    for slot_s in (1, 30, 600):
        got = {r.i: r.known and r.known.v for r in latest_known(rows, facts, "k", "t", ["n"], slot_s).collect()}
        assert got == {1: None, 2: "x", 3: "x", 4: "z", 5: None, 6: None}


def test_runs_of_equal_values(spark):
    rows = [("a", i, v) for i, v in enumerate([None, None, "x", "x", None, "y", "x"])] + [("b", 0, "x")]
    got = equal_runs(spark.createDataFrame(rows, "k string, i int, v string"), "k", "i", "v")
    assert {(r.k, r.v, r["first"], r.n) for r in got.collect()} == {("a", None, 0, 2), ("a", "x", 2, 2), ("a", None, 4, 1), ("a", "y", 5, 1), ("a", "x", 6, 1), ("b", "x", 0, 1)}


def test_field_types_of_made_up_documents():
    got = docs.field_types('{"a": [1, {"b": null, "b": "x"}, [true]], "é ": 1.5, "c": {}}')
    want = {("a", "array"), ("a[]", "number"), ("a[]", "object"), ("a[].b", "string"), ("a[]", "array"), ("a[][]", "boolean"), ("é ", "number"), ("c", "object")}
    assert got == want
    assert [docs.field_types(b) for b in ("[1]", "{", "", None, "{}")] == [None, None, None, None, set()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile_counts_documents(spark, scale):
    want = Counter(f for body in pd.read_parquet(f"{data_dir(scale)}/doc_exports.parquet")["body"] for f in docs.field_types(body) or ())
    assert {(r.path, r.json_type): r.n_docs for r in docs.field_profile(spark, data_dir(scale)).collect()} == want
