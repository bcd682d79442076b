"""Visitor documents with embedded XML: one row per child of the XML root."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quay.session import read_table, work_dir

# Attribute names read from each child and the column each becomes.
ATTRIBUTES = [("id", "id"), ("age", "age"), ("sex", "gender")]
MISSING = "NA"

CHILD = StructType([StructField(col, StringType()) for _, col in ATTRIBUTES])
PARSED = StructType([StructField("ok", StringType()), StructField("children", ArrayType(CHILD))])


def xml_children(text: str | None) -> tuple[str | None, list[dict] | None]:
    """Attributes of every direct child of the root, whatever its tag.

    Returns ``(None, None)`` for NULL or malformed XML.  A missing attribute is
    ``NA``; values are exact text.
    """
    if text is None:
        return None, None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None, None
    return "y", [{col: child.attrib.get(attr, MISSING) for attr, col in ATTRIBUTES} for child in root]


@F.pandas_udf(PARSED)
def _xml_children_udf(texts: pd.Series) -> pd.DataFrame:
    parsed = [xml_children(t) for t in texts]
    return pd.DataFrame(parsed, columns=["ok", "children"])


def xml_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explode each document's XML into one row per child with ``id, age, gender``.

    Documents whose ``xml_data`` is NULL or malformed give no row and are
    written to the ``rejected`` report.
    """
    root = work_dir(spark, "visitors_xml_explode")
    docs = read_table(spark, base_dir, "visitor_docs")
    parsed = docs.withColumn("_x", _xml_children_udf("xml_data"))
    parsed.write.mode("errorifexists").parquet(f"{root}/parsed")
    stored = spark.read.parquet(f"{root}/parsed")
    stored.where(F.col("_x.ok").isNull()).select("name", "location", "xml_data").write.mode(
        "errorifexists"
    ).parquet(f"{root}/rejected")
    rows = stored.where(F.col("_x.ok").isNotNull()).select("name", "location", F.explode("_x.children").alias("_c"))
    return rows.select("name", "location", "_c.id", "_c.age", "_c.gender")
