"""Document-collection export: schema inference and search-index bulk lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quay.functions.json import compact_json, json_is_object, parse_json, read_json
from quay.session import accept_repeated_keys, read_table, work_dir


def collection_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exported documents with one schema inferred from all of them.

    The export's JSON lines are staged as text and read with JSON inference
    over every document (``samplingRatio`` 1), so fields present in only some
    documents still get columns; conflicting types widen to string.
    """
    root = work_dir(spark, "docs_collection_scan")
    read_table(spark, base_dir, "doc_exports").select(F.col("body").alias("value")).write.mode(
        "errorifexists"
    ).text(f"{root}/export")
    return spark.read.option("samplingRatio", 1.0).json(f"{root}/export")


def bulk_source(body: str | None) -> str | None:
    """The document without its ``_id`` field, as compact JSON."""
    if body is None:
        return None
    try:
        doc = read_json(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    doc.pop("_id", None)
    return compact_json(doc)


@F.pandas_udf(StringType())
def _bulk_source_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(bulk_source)


def search_bulk(spark: SparkSession, base_dir: str, index: str = "docs") -> DataFrame:
    """Bulk-load lines for a search index: an ``index`` action and the source per document.

    The pairs are written as newline-delimited JSON (action line, then source
    line), ready for a bulk request; the frame returned holds them per document.
    """
    root = work_dir(spark, "docs_search_bulk")
    docs = read_table(spark, base_dir, "doc_exports")
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    )
    out = docs.select("doc_id", action.alias("action"), _bulk_source_udf("body").alias("source"))
    out.write.mode("errorifexists").parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    pairs.select(F.concat_ws("\n", "action", "source").alias("value")).write.mode("errorifexists").text(
        f"{root}/bulk"
    )
    return pairs


def field_types(body: str | None) -> set[tuple[str, str]] | None:
    """Every field path of a JSON document with the types found there; None if it is no JSON object."""
    try:
        doc = read_json(body or "")
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    found, left = set(), [("", doc)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        left += [(p, v) for p, v in inner if isinstance(v, dict | list)]
    return found


JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _count_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of a task have each path and type."""
    counts = Counter()
    for batch in batches:
        for body in batch["body"]:
            counts.update(field_types(body) or ())
    # Half a surrogate pair in a name has no UTF-8 form.
    rows = [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in counts.items()]
    yield pd.DataFrame(rows, columns=["path", "json_type", "n"])


def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field path of a document collection, the JSON types found there and in how many documents.

    Documents that are no JSON objects are listed in a report beside the result.
    """
    accept_repeated_keys(spark)
    root = work_dir(spark, "docs_field_profile")
    docs = read_table(spark, base_dir, "doc_exports")
    docs.where(~json_is_object(parse_json("body"))).select("doc_id", "body").write.parquet(f"{root}/no_objects")
    counts = docs.select("body").mapInPandas(_count_types, "path string, json_type string, n long")
    return counts.groupBy("path", "json_type").agg(F.sum("n").alias("n_docs"))
