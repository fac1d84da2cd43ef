"""MERGE semantics on plain, append-only Parquet tables.

Without a table format that supports ``MERGE INTO``, updates and upserts are
expressed as joins and unions that produce the new state, and control tables
keep an append-only log reduced to its current state on read.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key (NULLs lowest).

    ``max`` over a struct is an ordinary partial aggregate, so no window sort
    is needed and hot keys are combined map-side.
    """
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max(ranked).alias("_w"), F.count(F.lit(1)).alias("_n")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in columns], F.col("_n")
    )


def one_row_per_key(source: DataFrame, keys: list[str]) -> DataFrame:
    """``source``, failing when it is read if two rows share a key.

    A merge could not tell which of them counts. Keys with a NULL match
    nothing, so they may repeat.
    """
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])
    repeated = has_key & (F.col("_rows") > 1)
    return source.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(
        F.when(repeated, F.raise_error("two source rows for one key of a merge").cast("boolean")).otherwise(True)
    ).drop("_rows")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key matches a source row; insert the rest.

    NULL keys never match: a target row with a NULL key is kept, and a source
    row with one is inserted. Two source rows for one key are an error.
    """
    match = reduce(and_, [target[k] == source[k] for k in keys])
    kept = target.join(source, match, "left_anti")
    return kept.unionByName(one_row_per_key(source, keys).select(*target.columns))


def merge_update_from(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Update target rows whose key matches a source row; insert nothing.

    Every column of ``source`` that isn't a key replaces the target's, NULLs
    included. Two source rows for one key are an error.
    """
    new = [c for c in source.columns if c not in keys]
    rows = one_row_per_key(source, keys).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(*new).alias("_new")
    )
    match = reduce(and_, [F.col(k) == F.col(f"_key_{k}") for k in keys])
    return target.join(rows, match, "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
        for c in target.columns
    ])


def merge_update(target: DataFrame, matches: Column, assignments: dict[str, Column]) -> DataFrame:
    """Update the target rows selected by ``matches``; insert nothing.

    For a merge whose source is a single parameter row the match is a
    predicate on the target, and the update is a projection with no join.
    """
    return target.select(*[
        F.when(matches, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ])
