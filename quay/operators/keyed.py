"""Row-level maintenance of keyed tables, written as joins and aggregations.

A keyed table is a DataFrame plus a record key, an optional ordering field and
an optional partition column.  None of these functions writes anything; they
return the new table state, which ``quay.sinks.tables`` writes to a fresh
folder before the catalog is pointed at it.

Scale notes:

* One-row-per-key selection is ``max(struct(order..., row...))`` per key, a
  sort aggregate with a map-side partial step, so a key holding a third of the
  rows is reduced inside every map task before the shuffle.
* Upserts union the stored and incoming rows and run that aggregation once:
  one shuffle, no join.
* Merges use a left join of the target with the per-key source, plus a left
  anti join for inserts.  With adaptive execution a small change set becomes a
  broadcast at run time, measured rather than guessed, and a skewed target key
  is split.  A NULL key never matches, so such rows pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPLE_MATCH_ERROR = "merge failed: two different source rows match one target row"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _keys_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, NULL lowest.

    Ties go to the greatest of ``tie_break`` columns (default: every non-key
    column in table order), so exact repeats collapse and reruns give the same
    row.  Output has the input's columns in the input's order.
    """
    others = [c for c in df.columns if c not in keys]
    tie = list(tie_break) if tie_break is not None else others
    order_fields = [_col(o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    tie_fields = [F.col(c).alias(f"_t{i}") for i, c in enumerate(tie)]
    payload = [F.col(c).alias(f"_p{i}") for i, c in enumerate(others)]
    best = F.max(F.struct(*order_fields, *tie_fields, *payload)).alias("_w")
    out = df.groupBy(*keys).agg(best)
    return out.select(
        *[F.col(c) if c in keys else F.col(f"_w._p{others.index(c)}").alias(c) for c in df.columns]
    )


def precombine(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key chosen by the ordering field(s); rows with a NULL key are dropped."""
    return pick_per_key(df.where(_keys_not_null(keys)), keys, order_by)


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """SQL ``MERGE`` with ``WHEN MATCHED UPDATE SET <update>`` and ``WHEN NOT MATCHED INSERT``.

    Exact repeated source rows count once.  A matched target row takes the
    source values of the ``update`` columns, even NULL ones, and keeps the rest.
    Unmatched source rows, including every NULL-key row, are inserted through
    ``insert`` (target column -> expression over the source; default: columns by
    name).  Two different source rows matching one target row raise an error
    while the result is computed, so a write of it fails before anything is
    published.
    """
    src = source.dropDuplicates()
    keyed = (
        src.where(_keys_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n_src"), *[F.first(c).alias(f"_u_{c}") for c in update])
    )
    joined = target.join(keyed, list(keys), "left")
    matched = F.col("_n_src").isNotNull()
    too_many = F.col("_n_src") > 1
    cols = []
    for c in target.columns:
        if c in update:
            expr = (
                F.when(too_many, F.raise_error(F.lit(MULTIPLE_MATCH_ERROR)))
                .when(matched, F.col(f"_u_{c}"))
                .otherwise(F.col(c))
            )
            cols.append(expr.cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    updated = joined.select(*cols)

    target_keys = target.select(*keys).where(_keys_not_null(keys)).distinct()
    new_rows = src.join(target_keys, list(keys), "left_anti")
    if insert is None:
        inserted = new_rows.select(
            *[
                (F.col(c) if c in src.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
                for c in target.columns
            ]
        )
    else:
        inserted = new_rows.select(
            *[insert.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns]
        )
    return updated.unionByName(inserted)


def merge_delete(target: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key equals a non-NULL key of ``ids``.

    However often an id is listed it deletes once; NULL keys on either side never
    match, so NULL-key target rows stay.
    """
    doomed = ids.select(*keys).where(_keys_not_null(keys)).distinct()
    return target.join(doomed, list(keys), "left_anti")


def upsert_rows(
    base: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    only_if_newer: bool = False,
) -> DataFrame:
    """Replace whole stored rows by key and insert new keys.

    Within the source, each key keeps its greatest row by ``order_by``.  By
    default that row replaces the stored one whatever its ordering value; with
    ``only_if_newer`` it replaces it only when its ordering values are not older
    (on a full tie the source wins), so the end state does not depend on arrival
    order when the stored table keeps its ordering columns.  Source rows with a NULL
    key are ignored.  The stored table should already hold one row per key.
    """
    cols = base.columns
    src = source.where(_keys_not_null(keys)).select(*cols)
    both = base.withColumn("_from_source", F.lit(0)).unionByName(
        src.withColumn("_from_source", F.lit(1))
    )
    if only_if_newer:
        order = [*[_col(o) for o in order_by], F.col("_from_source")]
    else:
        order = [F.col("_from_source"), *[_col(o) for o in order_by]]
    out = pick_per_key(both, keys, order, tie_break=[c for c in cols if c not in keys])
    return out.select(*cols)


def tombstones(ids: DataFrame, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """Key-only delete records shaped like ``like``, flagged by ``_is_delete``."""
    proto = ids.select(*keys).where(_keys_not_null(keys)).distinct()
    return proto.select(
        *[
            (F.col(c) if c in keys else F.lit(None).cast(like.schema[c].dataType)).alias(c)
            for c in like.columns
        ]
    ).withColumn("_is_delete", F.lit(True))


def delete_by_tombstones(base: DataFrame, ids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete by writing key-only records that win over any stored row of their key.

    The delete ignores ordering values: the tombstone is taken as newer than
    every stored row, then dropped along with the row it replaced.
    """
    stored = base.where(_keys_not_null(keys)).withColumn("_is_delete", F.lit(False))
    both = stored.unionByName(tombstones(ids, keys, base))
    others = [c for c in base.columns if c not in keys]
    winner = pick_per_key(both, keys, [F.col("_is_delete")], tie_break=others)
    return winner.where(~F.col("_is_delete")).drop("_is_delete").unionByName(
        base.where(~_keys_not_null(keys))
    )


def merge_on_read(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    delete_flag: str | None = None,
) -> DataFrame:
    """Current state from a compacted base plus an appended change log.

    Both inputs hold whole rows; the greatest row per key by ``order_by`` wins,
    and a winning row whose ``delete_flag`` is true removes the key.  Nothing is
    rewritten: saving the result is the compaction.
    """
    both = base.unionByName(changes, allowMissingColumns=True)
    won = pick_per_key(both.where(_keys_not_null(keys)), keys, order_by)
    if delete_flag:
        won = won.where(~F.coalesce(F.col(delete_flag), F.lit(False))).drop(delete_flag)
    return won


def evolve_schema(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append rows with a different column set: the union of columns by name.

    Old columns keep their order, new ones follow; a column a side lacks is NULL.
    """
    return base.unionByName(incoming, allowMissingColumns=True)
