import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quay.plans import cad
from tests.conftest import _key, data_dir

SCALES = ["sf0.01", "odd"]
TYPES = {"Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3}


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_feature(body):
    """Brute-force reading of one feature line: (name, type, parts) or None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("geometry"), dict):
        return None
    g = doc["geometry"]
    t, c = g.get("type"), g.get("coordinates")
    if t not in TYPES:
        return None

    def pts(arr):
        if not isinstance(arr, list) or not all(isinstance(p, list) and len(p) >= 2 and all(_num(v) for v in p) for p in arr):
            raise ValueError
        return [(float(p[0]), float(p[1])) for p in arr]

    try:
        if t == "Point":
            parts = [pts([c])]
        elif t == "LineString":
            parts = [pts(c)]
        elif t == "MultiPoint":
            parts = [[p] for p in pts(c)]
        else:
            if not isinstance(c, list):
                raise ValueError
            parts = [pts(r) for r in c]
    except ValueError:
        return None
    props = doc.get("properties")
    name = props.get("NAME") if isinstance(props, dict) and isinstance(props.get("NAME"), str) else None
    return name, t, parts


def features(scale):
    t = pd.read_parquet(f"{data_dir(scale)}/geo_features.parquet")
    out = []
    for fid, layer, body in t.itertuples(index=False):
        f = py_feature(body)
        if f:
            out.append((int(fid), layer, *f, body))
    return out


def same(got, expected):
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def _geom(t, parts):
    return (t, tuple(tuple((round(x, 6), round(y, 6)) for x, y in part) for part in parts))


def _inside(x, y, ring):
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
    crossings = 0
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            crossings += 1
    return crossings % 2 == 1


# ---------------------------------------------------------------- CAD

# A drawing made up for the test: a LINE with Z, a CIRCLE, a TEXT, an ARC and a
# LINE inside a block definition (not model space).
DRAWING = "\n".join(
    [
        "0", "SECTION", "2", "HEADER", "9", "$ACADVER", "1", "AC1024", "0", "ENDSEC",
        "0", "SECTION", "2", "BLOCKS", "0", "BLOCK", "2", "TAG", "0", "LINE", "8", "0",
        "10", "0.0", "20", "0.0", "30", "0.0", "11", "1.0", "21", "1.0", "31", "0.0", "0", "ENDBLK", "0", "ENDSEC",
        "0", "SECTION", "2", "ENTITIES",
        "0", "LINE", "8", "Murs", "10", "1.5", "20", "2.5", "30", "7.0", "11", "4.5", "21", "6.5", "31", "7.0",
        "0", "CIRCLE", "8", "DOORS", "10", "3.0", "20", "4.0", "30", "0.0", "40", "2.25",
        "0", "TEXT", "8", "TEXT", "10", "5.0", "20", "6.0", "30", "0.0", "40", "1.5", "1", "Niveau 2 — Sortie",
        "0", "ARC", "8", "DOORS", "10", "0.0", "20", "0.0", "30", "0.0", "40", "1.0", "50", "0.0", "51", "90.0",
        "0", "ENDSEC", "0", "EOF",
    ]
) + "\n"


def test_dxf_vectors_and_roundtrip(spark, tmp_path):
    ok, rows = cad.decode_dxf(DRAWING)
    assert ok and [r["type"] for r in rows] == ["LINE", "CIRCLE", "TEXT"]
    assert rows[0]["start"] == [1.5, 2.5] and rows[0]["end"] == [4.5, 6.5] and rows[0]["layer"] == "Murs"
    assert rows[1]["center"] == [3.0, 4.0] and rows[1]["radius"] == 2.25
    assert rows[2]["text"] == "Niveau 2 — Sortie" and rows[2]["position"] == [5.0, 6.0] and rows[2]["height"] == 1.5
    assert cad.decode_dxf(DRAWING[: len(DRAWING) // 2]) == (None, None)
    files = spark.createDataFrame([("a.dxf", DRAWING), ("b.dxf", DRAWING[:-8])], "path string, content string")
    scanned = cad.read_drawings(files)
    assert scanned.count() == 3
    written = cad.write_drawings(scanned, str(tmp_path / "out"))
    [w] = written.collect()
    again = cad.decode_dxf(open(w.file.replace("file://", "")).read())[1]
    assert again == rows


def test_dxf_writer_accepts_flat_columns(spark, tmp_path):
    flat = spark.createDataFrame(
        [("d", "LINE", "L", 0.0, 0.0, 3.0, 4.0, None, None, None, None, None, None, None)],
        "drawing string, entity_type string, layer string, start_x double, start_y double, end_x double, end_y double, "
        "center_x double, center_y double, radius double, text string, text_height double, text_position_x double, text_position_y double",
    )
    [w] = cad.write_drawings(flat, str(tmp_path / "flat"), drawing="drawing").collect()
    rows = cad.decode_dxf(open(w.file.replace("file://", "")).read())[1]
    assert rows == [{"type": "LINE", "layer": "L", "start": [0.0, 0.0], "end": [3.0, 4.0], "center": None, "radius": None, "text": None, "position": None, "height": None}]


@pytest.mark.parametrize("scale", SCALES)
def test_dxf_scan_roundtrip_and_summary(spark, scale):
    base = data_dir(scale)
    scanned = cad.dxf_scan(spark, base)
    back = cad.dxf_roundtrip(spark, base)
    assert scanned.exceptAll(back).count() == 0 and back.exceptAll(scanned).count() == 0
    t = pd.read_parquet(f"{base}/cad_files.parquet")
    expected = {}
    for path, content in t.itertuples(index=False):
        ok, rows = cad.decode_dxf(content)
        for r in rows or []:
            e = expected.setdefault((r["layer"], r["type"]), [0, set(), 0.0])
            e[0] += 1
            e[1].add(path)
            if r["type"] == "LINE":
                e[2] += math.hypot(r["end"][0] - r["start"][0], r["end"][1] - r["start"][1])
    assert scanned.count() == sum(v[0] for v in expected.values())
    got = {(r.layer, r.type): (r.n_entities, r.n_drawings, r.line_length) for r in cad.layer_summary(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (n, paths, length) in expected.items():
        assert got[k][0] == n and got[k][1] == len(paths) and abs(got[k][2] - length) < 1e-6 * max(1.0, length)


def test_drawings_are_given_out_one_at_a_time():
    files = pa.RecordBatch.from_pydict({"path": ["a", "b", "c"], "content": [DRAWING, DRAWING[:20], DRAWING]})
    found = list(cad._decode(iter([files])))
    assert [set(f["path"].to_pylist()) for f in found] == [{"a"}, {"b"}, {"c"}]
    assert found[0]["entity"].to_pylist() == cad.decode_dxf(DRAWING)[1]
    assert found[1]["entity"].to_pylist() == [None]
