"""Exact deduplication by naming blocks.

Texts are cut into fixed-size blocks.  Equal blocks get one integer name, given
out in sorted order; then pairs of neighbouring names get names of their own,
until one name stands for a whole text.  Names come from comparing contents, so
two texts share their last name only if they are equal.

A text with a block that no other text has needs no further naming.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.session import read_table

BLOCK_CHARS = 4096


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    In a text of ASCII only, ``lower`` does just that, and much faster.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _name(symbols: DataFrame, scratch: Scratch, step: str) -> DataFrame:
    """Replace ``value`` by its name, for texts all of whose values occur elsewhere too."""
    found = symbols.groupBy("value").agg(F.count("*").alias("n"), F.min("key").alias("only"))
    again = F.col("n") > 1
    found = scratch.keep(found.select(F.when(again, F.col("value")).alias("value"), F.when(~again, F.col("only")).alias("only")), f"{step}-found")
    alone = found.where("only is not null").select(F.col("only").alias("key")).distinct()
    # After a global sort these ids rise with the value.
    names = found.where("value is not null").sort("value").select("value", F.monotonically_increasing_id().alias("name"))
    names = scratch.keep(names, f"{step}-names")
    return symbols.join(alone, "key", "left_anti").join(names, "value").select("key", "place", "name")


def equal_texts(df: DataFrame, key: Column, text: Column) -> DataFrame:
    """``key`` and ``identity`` of every text that occurs more than once; equal texts have equal identities.

    ``key`` must tell different texts apart.  Null texts count as empty.
    """
    scratch = Scratch(df.sparkSession, "equal-texts")
    text = F.coalesce(text, F.lit(""))
    whole = df.select(key.alias("key"), text.alias("text"))
    longest = whole.agg(F.max(F.char_length("text"))).first()[0] or 0
    # (?s). takes any character; an empty text is one empty block.
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    )
    symbols = whole.select("key", F.posexplode(blocks).alias("place", "value"))
    names, step, read = _name(symbols, scratch, "blocks"), 0, ["blocks-found", "blocks-names"]
    width = -(-max(longest, 1) // BLOCK_CHARS)
    while True:
        even = F.col("place") % 2 == 0
        pairs = names.groupBy("key", F.shiftright("place", 1).alias("place")).agg(
            F.struct(F.max(F.when(even, F.col("name"))).alias("l"), F.max(F.when(~even, F.col("name"))).alias("r")).alias("value")
        )
        pairs = scratch.keep(pairs, f"pairs-{step}")
        scratch.drop(*read)
        if width == 1:
            return pairs.select("key", F.col("value.l").alias("identity"))
        width, step = -(-width // 2), step + 1
        names = _name(pairs, scratch, f"round-{step}")
        read = [f"pairs-{step - 1}", f"round-{step}-found", f"round-{step}-names"]


def _key(id_col: str, text_col: str) -> Column:
    """The id, and a hash to tell texts apart that share one."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tell"))


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row for each text, that of the largest id; A to Z count as a to z.

    Null texts are empty.  Of rows that repeat id and text, any one stays.
    """
    same = equal_texts(df, _key(id_col, text_col), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))))
    kept = same.groupBy("identity").agg(F.max("key").alias("key"))
    rows = df.select(_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    # Only texts that occur again are compared; the others are passed on without a shuffle.
    single = rows.join(same, "key", "left_anti")
    return single.union(rows.join(kept, "key", "left_semi").dropDuplicates(["key"])).select("row.*")


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are equal after lower-casing A to Z.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group, whose row stays), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  A null text is empty.  Null ids stay only where a group has
    no other; rows that repeat id and text share all results.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    key = _key(id_col, text_col)
    same = equal_texts(df, key, text)
    rows = df.select(key.alias("key"), F.sha2(text, 256).alias("text_sha256")).join(same, "key", "left")
    rows = Scratch(df.sparkSession, "exact-duplicates").keep(rows, "rows")
    groups = rows.where("identity is not null").groupBy("identity").agg(F.max("key.id").alias("keep_id"), F.count("*").alias("group_size"))
    single = F.col("identity").isNull()
    return rows.join(groups, "identity", "left").select(
        F.col("key.id").alias(id_col),
        F.when(single, F.col("key.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("key.id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
