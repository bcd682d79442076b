"""Staff CSV lines: parsing, filters, SQL-registered functions and per-partition logic.

``staff_lines`` holds headerless CSV text lines
``first,last,age,city,state,job_title,salary``.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quay.functions.parse import parse_decimal_trimmed, parse_int_trimmed
from quay.functions.text import full_name
from quay.operators import udfs
from quay.session import read_table, unique_name, work_dir
from quay.sinks import tables
from quay.sources.text import parse_csv_lines

FIELDS = ["first_name", "last_name", "age", "city", "state", "job_title", "salary"]


def staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed staff lines: ``line_id`` and the seven text fields."""
    lines = read_table(spark, base_dir, "staff_lines")
    return parse_csv_lines(lines, "line", FIELDS, keep=["line_id"])


def filter_full_names(spark: SparkSession, base_dir: str, min_age: int = 30) -> DataFrame:
    """People older than ``min_age`` with their full names; the kept count goes to a report."""
    root = work_dir(spark, "staff_filter_full_names")
    s = staff(spark, base_dir)
    age = parse_int_trimmed("age")
    kept = s.where(age > min_age).select(
        "line_id", full_name("first_name", "last_name").alias("full_name"), age.alias("age"), "city"
    )
    kept.write.mode("errorifexists").parquet(f"{root}/kept")
    out = spark.read.parquet(f"{root}/kept")
    out.agg(F.count(F.lit(1)).alias("n_kept")).write.mode("errorifexists").json(f"{root}/report")
    return out


@F.pandas_udf(StringType())
def reverse_full_name_udf(first: pd.Series, last: pd.Series) -> pd.Series:
    """``first + ' ' + last`` with its code points reversed; NULL when either is NULL."""
    full = first + " " + last
    return full.map(lambda s: s[::-1] if isinstance(s, str) else None)


def reverse_full_name_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the vectorised reverse-full-name function and apply it in SQL over a view."""
    view = unique_name("staff")
    staff(spark, base_dir).createOrReplaceTempView(view)
    udfs.register_sql(spark, "reverse_full_name", reverse_full_name_udf)
    return spark.sql(
        f"SELECT line_id, first_name, last_name, reverse_full_name(first_name, last_name) AS reversed FROM {view}"
    )


def custom_rev_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call the SQL function ``custom_rev`` (string reversal, JVM side) on every first name."""
    view = unique_name("staff")
    staff(spark, base_dir).createOrReplaceTempView(view)
    udfs.register_sql_function(spark, "custom_rev", "s STRING", "STRING", "reverse(s)")
    return spark.sql(f"SELECT line_id, first_name, custom_rev(first_name) AS rev FROM {view}")


_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")


def bonus_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """One batch of a partition: name and a ten-percent bonus (``salary * 10 / 100``)."""
    salary = pdf["salary"].map(lambda s: float(s.strip()) if isinstance(s, str) and _DECIMAL.match(s.strip()) else np.nan)
    name = pdf["first_name"] + " " + pdf["last_name"]
    return pd.DataFrame({"line_id": pdf["line_id"], "name": name, "bonus": salary * 10 / 100})


def bonus_per_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's name and bonus, computed by a function over whole partitions of rows."""
    s = staff(spark, base_dir).select("line_id", "first_name", "last_name", "salary")
    return udfs.map_partitions(s, lambda batches: map(bonus_batch, batches), "line_id long, name string, bonus double")


def bonus_builtin(df: DataFrame) -> DataFrame:
    """The same bonus with built-in expressions, for checking the partition function."""
    return df.select(
        "line_id",
        full_name("first_name", "last_name").alias("name"),
        (parse_decimal_trimmed("salary") * 10 / 100).alias("bonus"),
    )


def state_filter(spark: SparkSession, base_dir: str, state: str = "IN", by_record: bool = False) -> DataFrame:
    """Staff of one state read through a catalog table.

    The column predicate reaches the Parquet scan as a pushed filter; the
    record-function form (``by_record``) returns the same rows but must read
    everything.
    """
    root = work_dir(spark, "staff_state_filter")
    name = f"lake.{unique_name('staff')}"
    tables.overwrite_table(spark, staff(spark, base_dir), root, name=name, manifest=False)
    t = spark.table(name)
    if by_record:
        kept = udfs.filter_records(t, lambda r: r["state"] == state)
    else:
        kept = t.where(F.col("state") == state)
    return kept.select("line_id", "first_name", "last_name", "age", "city", "state")
