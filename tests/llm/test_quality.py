import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quay.llm.quality import FEATURES, Machine, document_quality, features, fit, quality
from quay.session import read_table
from tests.conftest import data_dir
from tests.llm.rows import frame, texts


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = Machine(0.5, rng.normal(size=FEATURES), rng.normal(size=(FEATURES, 3)))
    rows = [t for _, t in texts()]
    tags = pa.array([[f"0={i % 3}", "1=none"] for i in range(len(rows))])
    seen = 0
    for first, feature, value in features(pa.array(rows), tags):
        got, _ = machine.raw(first, feature, value)
        for d, (a, b) in enumerate(zip(first, first[1:], strict=False)):
            f, x = feature[a:b], value[a:b]
            pairs = np.triu((machine.vector[f] @ machine.vector[f].T) * np.outer(x, x), 1).sum() if b - a < 2000 else None
            if pairs is not None:
                assert np.isclose(got[d], 0.5 + machine.weight[f] @ x + pairs)
            seen += 1
    assert seen == len(rows)


def test_held_out_documents_are_told_apart(spark):
    scored = document_quality(spark, data_dir("sf0.1"))
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    for kind in (0, 1):
        right = [r.predicted == kind for r in rows if r.quality == kind]
        assert len(right) > 50 and np.mean(right) > 0.95


def test_any_row_gets_a_score_that_neighbours_do_not_change(spark):
    df = frame(spark, texts())
    label = F.when(F.col("doc_id") % 4 > 0, F.length("text") % 2)
    machine = fit(df, label, F.col("text"), [F.col("lang"), F.col("code")])
    tags = [F.col("lang"), F.col("code")]
    key = lambda rows: sorted((str(r[0]), str(r[1]), round(r[2], 9)) for r in rows)
    one = df.select("doc_id", "text", quality(machine, F.col("text"), tags).alias("s")).collect()
    other = df.repartition(7).select("doc_id", "text", quality(machine, F.col("text"), tags).alias("s")).collect()
    assert key(one) == key(other) and all(0 <= r.s <= 1 for r in one) and len(one) == df.count()
    for rows, score in ((df.limit(0), 0.5), (df.where("doc_id = 1"), 1.0)):
        same = fit(rows, F.lit(1), F.col("text"))
        assert abs(df.select(quality(same, F.col("text")).alias("s")).first().s - score) < 0.01
    assert df.limit(0).select(quality(machine, F.col("text"), tags)).count() == 0
