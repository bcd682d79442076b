"""File sources: typed CSV, JSON under a declared or Avro schema, drifting Parquet."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quay.functions.json import json_field, json_int, json_is_object, json_string, json_type

# Avro primitive types and the Spark types they read as.
AVRO_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


#: CSV text as it was written: fields may hold spaces, quotes and line breaks.
EXACT_CSV = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files below ``folder`` as one table of texts, matched by the names in their own headers.

    Names are in lower case, a column that a file lacks is null, and so are empty fields.
    ``path`` names the file of each row.  Headers are one line without quoted commas.
    """
    everywhere = spark.read.option("recursiveFileLookup", True)
    first = everywhere.text(folder).select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row"))
    # Rows of a file rise with their place in it.
    headers = first.groupBy("path").agg(F.min_by("value", F.struct("row")).alias("header"))
    alike = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    tables = []
    for group in sorted(alike):
        names = [n.strip().strip('"').lower() for n in group.header.split(",")]
        schema = StructType([StructField(n, StringType()) for n in names])
        tables.append(spark.read.schema(schema).options(**EXACT_CSV).csv(group.paths).select("*", F.col("_metadata.file_path").alias("path")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV with a header under a declared schema; ``path`` may be a glob like ``x_{2018,2019}*.csv``."""
    return spark.read.schema(schema).option("header", True).csv(path)


def avro_schema_to_struct(avsc: str | dict) -> StructType:
    """A Spark schema from an Avro record schema (primitive and nullable-union fields)."""
    rec = json.loads(avsc) if isinstance(avsc, str) else avsc
    fields = []
    for f in rec["fields"]:
        t = f["type"]
        nullable = False
        if isinstance(t, list):
            nullable = "null" in t
            t = next(x for x in t if x != "null")
        if isinstance(t, dict) and t.get("type") == "array":
            dt: DataType = ArrayType(AVRO_TYPES[t["items"]])
        else:
            dt = AVRO_TYPES[t]
        fields.append(StructField(f["name"], dt, nullable))
    return StructType(fields)


def fields_by_schema(value: Column, schema: StructType) -> Column:
    """A parsed JSON object as a struct of ``schema``, or null where it breaks the schema.

    A field fits if its JSON type is the declared one, so a quoted number is no number, and
    integers fit their width.  Required fields must be there; fields not declared are dropped.
    """
    readers = {StringType(): json_string, LongType(): json_int, IntegerType(): lambda v, n: json_int(v, n, 32)}
    fits, fields = json_is_object(value), []
    for field in schema:
        raw = json_field(value, field.name)
        read = readers.get(field.dataType)
        typed = read(value, field.name) if read else F.try_variant_get(raw, "$", field.dataType.simpleString())
        missing = F.coalesce(json_type(raw) == "VOID", F.lit(True))
        fits &= typed.isNotNull() | (missing & F.lit(field.nullable))
        fields.append(typed.alias(field.name))
    return F.when(fits, F.struct(*fields))


def scan_parquet_merged(spark: SparkSession, paths: Sequence[str], order_like: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet file sets whose columns drift as one table with the union of columns.

    ``mergeSchema`` refuses an int column that another file stores as bigint, so
    files are grouped by their own schema, each group is read in one scan, and the groups
    are unioned by name: Spark widens numeric types across the union and a
    column a set lacks is NULL.  Columns follow ``order_like`` or, by default,
    the widest set's order.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    for file in spark.read.parquet(*paths).inputFiles():
        s = spark.read.parquet(file).schema
        groups.setdefault(s.json(), []).append(file)
        schemas[s.json()] = s
    ordered = sorted(groups, key=lambda k: -len(schemas[k].fields))
    frames = [spark.read.parquet(*groups[k]) for k in ordered]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if order_like:
        rest = [c for c in out.columns if c not in order_like]
        out = out.select(*[c for c in order_like if c in out.columns], *rest)
    return out
