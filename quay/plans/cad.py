"""DXF drawings: parallel reading of model-space entities and writing drawings back.

A drawing is text of group-code/value line pairs.  Each file is decoded or
encoded by one task, so many drawings are processed in parallel; only LINE,
CIRCLE and TEXT entities of the ENTITIES section are read (block definitions
are not model space), in 2-D.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from quay.session import full_uri, read_table, work_dir

READ_TYPES = ("LINE", "CIRCLE", "TEXT")
ENTITY = StructType(
    [
        StructField("type", StringType()),
        StructField("layer", StringType()),
        StructField("start", ArrayType(DoubleType())),
        StructField("end", ArrayType(DoubleType())),
        StructField("center", ArrayType(DoubleType())),
        StructField("radius", DoubleType()),
        StructField("text", StringType()),
        StructField("position", ArrayType(DoubleType())),
        StructField("height", DoubleType()),
    ]
)
DECODED = StructType([StructField("path", StringType()), StructField("entity", ENTITY)])
_ARROW = {StringType(): pa.string(), DoubleType(): pa.float64(), ArrayType(DoubleType()): pa.list_(pa.float64())}
ARROW_ENTITY = pa.struct([(f.name, _ARROW[f.dataType]) for f in ENTITY.fields])
FLAT_COLUMNS = [
    "entity_type", "layer", "start_x", "start_y", "end_x", "end_y", "center_x", "center_y",
    "radius", "text", "text_height", "text_position_x", "text_position_y",
]


def _pairs(content: str) -> list[tuple[str, str]]:
    lines = content.replace("\r\n", "\n").split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return [(lines[i].strip(), lines[i + 1]) for i in range(0, len(lines) - 1, 2)]


def _entity(kind: str, codes: dict[str, str]) -> dict:
    def num(c):
        return float(codes[c]) if c in codes else None

    def xy(cx, cy):
        return [num(cx), num(cy)] if cx in codes and cy in codes else None

    row = {k: None for k in ENTITY.fieldNames()}
    row["type"], row["layer"] = kind, codes.get("8")
    if kind == "LINE":
        row["start"], row["end"] = xy("10", "20"), xy("11", "21")
    elif kind == "CIRCLE":
        row["center"], row["radius"] = xy("10", "20"), num("40")
    else:
        row["text"], row["position"], row["height"] = codes.get("1"), xy("10", "20"), num("40")
    return row


def decode_dxf(content: str | None) -> tuple[str | None, list[dict] | None]:
    """Model-space LINE, CIRCLE and TEXT entities of one drawing.

    A drawing whose last pair is not ``0/EOF`` is unreadable: ``(None, None)``.
    """
    if content is None:
        return None, None
    pairs = _pairs(content)
    if not pairs or pairs[-1][0] != "0" or pairs[-1][1].strip() != "EOF":
        return None, None
    out, section, current, codes = [], None, None, {}
    expect_name = False
    for code, value in pairs:
        v = value.strip()
        if code == "0":
            if current in READ_TYPES and section == "ENTITIES":
                out.append(_entity(current, codes))
            current, codes = v, {}
            if v == "SECTION":
                expect_name = True
            elif v == "ENDSEC":
                section = None
            continue
        if expect_name and code == "2":
            section, expect_name = v, False
            continue
        if code not in codes:
            codes[code] = value if code in ("1", "8") else v
    return "y", out


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of each drawing, given out before the next one is read; one null for an unreadable drawing."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            ok, entities = decode_dxf(content.as_py())
            rows = pa.array(entities if ok else [None], ARROW_ENTITY, from_pandas=True)
            yield pa.RecordBatch.from_arrays([pa.repeat(path, len(rows)), rows], ["path", "entity"])


def read_drawings(files: DataFrame, path: str = "path", content: str = "content", report: str | None = None) -> DataFrame:
    """Entity rows of many drawings (``path`` and ``content`` columns), decoded in parallel.

    Unreadable drawings give no rows; with ``report`` their paths are written there.
    """
    decoded = files.select(F.col(path).alias("path"), F.col(content).alias("content")).mapInArrow(_decode, DECODED)
    if report:
        decoded.where("entity IS NULL").select("path").write.mode("errorifexists").parquet(report)
    return decoded.where("entity IS NOT NULL").select("path", "entity.*")


def dxf_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per model-space LINE, CIRCLE and TEXT entity of every drawing."""
    root = work_dir(spark, "cad_dxf_scan")
    files = read_table(spark, base_dir, "cad_files")
    out = read_drawings(files, report=f"{root}/unreadable")
    out.write.mode("errorifexists").parquet(f"{root}/entities")
    return spark.read.parquet(f"{root}/entities")


def layer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per layer and entity type: entities, drawings and total 2-D line length."""
    e = read_drawings(read_table(spark, base_dir, "cad_files"))
    length = F.when(
        F.col("type") == "LINE",
        F.hypot(F.col("end")[0] - F.col("start")[0], F.col("end")[1] - F.col("start")[1]),
    ).otherwise(F.lit(0.0))
    return e.groupBy("layer", "type").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.countDistinct("path").alias("n_drawings"),
        F.coalesce(F.sum(length), F.lit(0.0)).alias("line_length"),
    )


# ---------------------------------------------------------------- writing


def _fmt(x: float) -> str:
    return repr(float(x))


def encode_dxf(rows: list[dict]) -> str:
    """An R2010 (AC1024) drawing holding the given LINE, CIRCLE and TEXT rows."""
    out = ["0", "SECTION", "2", "HEADER", "9", "$ACADVER", "1", "AC1024", "0", "ENDSEC"]
    out += ["0", "SECTION", "2", "ENTITIES"]
    for r in rows:
        kind = r["type"]
        layer = r["layer"] if r["layer"] is not None else "0"
        if kind == "LINE":
            out += ["0", "LINE", "8", layer, "10", _fmt(r["start"][0]), "20", _fmt(r["start"][1]), "30", "0.0"]
            out += ["11", _fmt(r["end"][0]), "21", _fmt(r["end"][1]), "31", "0.0"]
        elif kind == "CIRCLE":
            out += ["0", "CIRCLE", "8", layer, "10", _fmt(r["center"][0]), "20", _fmt(r["center"][1]), "30", "0.0"]
            out += ["40", _fmt(r["radius"])]
        elif kind == "TEXT":
            out += ["0", "TEXT", "8", layer, "10", _fmt(r["position"][0]), "20", _fmt(r["position"][1]), "30", "0.0"]
            out += ["40", _fmt(r["height"]), "1", r["text"] if r["text"] is not None else ""]
    out += ["0", "ENDSEC", "0", "EOF"]
    return "\n".join(out) + "\n"


def _from_flat(pdf: pd.DataFrame) -> list[dict]:
    rows = []
    for r in pdf.to_dict("records"):

        def pair(a, b):
            return None if r.get(a) is None or (isinstance(r.get(a), float) and math.isnan(r[a])) else [r[a], r[b]]

        rows.append(
            {
                "type": r["entity_type"],
                "layer": r["layer"],
                "start": pair("start_x", "start_y"),
                "end": pair("end_x", "end_y"),
                "center": pair("center_x", "center_y"),
                "radius": r.get("radius"),
                "text": r.get("text"),
                "position": pair("text_position_x", "text_position_y"),
                "height": r.get("text_height"),
            }
        )
    return rows


def write_drawings(entities: DataFrame, location: str, drawing: str = "path") -> DataFrame:
    """Write one DXF drawing per value of ``drawing``, each by one task.

    Accepts the read layout (``type``, ``start``, ...) or flat columns
    (``entity_type``, ``start_x``, ...).  Rows keep their order of appearance
    within a drawing.  Returns ``path`` (the source value) and ``file``.
    """
    flat = "entity_type" in entities.columns
    cols = FLAT_COLUMNS if flat else ENTITY.fieldNames()
    staged = entities.select(F.col(drawing).alias("_drawing"), *cols, F.monotonically_increasing_id().alias("_order"))

    uri = full_uri(entities.sparkSession, location)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order", kind="stable")
        source = str(pdf["_drawing"].iloc[0])
        rows = _from_flat(pdf) if flat else [
            {k: (list(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") else v) for k, v in r.items()}
            for r in pdf[ENTITY.fieldNames()].to_dict("records")
        ]
        fs, root = pafs.FileSystem.from_uri(uri)
        fs.create_dir(root, recursive=True)
        name = hashlib.sha1(source.encode("utf-8")).hexdigest()[:20] + ".dxf"
        with fs.open_output_stream(f"{root}/{name}") as out:
            out.write(encode_dxf(rows).encode("utf-8"))
        return pd.DataFrame({"path": [source], "file": [f"{location.rstrip('/')}/{name}"]})

    return staged.groupBy("_drawing").applyInPandas(write, "path string, file string")


def dxf_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan every drawing, write the entities back as one drawing per source, read them again."""
    root = work_dir(spark, "cad_dxf_roundtrip")
    entities = dxf_scan(spark, base_dir)
    written = write_drawings(entities, f"{root}/drawings")
    written.write.mode("errorifexists").parquet(f"{root}/written")
    index = spark.read.parquet(f"{root}/written")
    texts = spark.read.format("binaryFile").option("pathGlobFilter", "*.dxf").load(f"{root}/drawings")
    files = texts.select(F.col("path").alias("file"), F.col("content").cast("string").alias("content"))
    named = files.join(index.select(F.regexp_replace("file", "^.*/", "").alias("_n"), "path"),
                       F.regexp_replace(files["file"], "^.*/", "") == F.col("_n"))
    return read_drawings(named, path="path", content="content")
