"""Telling rows apart when ids repeat or are missing.

A row's key is a hash of its contents, so it is the same whenever the table is read
again. Only rows that are equal throughout share a key, and of those any one will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many keys (16 MB) are sent to all tasks; more are joined by a shuffle.
SENT_KEYS = 1 << 20


def row_key(docs: DataFrame) -> Column:
    """A 64-bit hash of a row of ``docs``. Maps, which have no order, are left out."""
    own = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    # Nulls leave a hash unchanged, so their places are hashed too.
    return F.xxhash64(*own, *[c.isNull() for c in own])


def sent(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table, marked to be sent to all tasks unless it is large."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def one_of_each(docs: DataFrame, repeated: DataFrame, key: str = "row_key") -> DataFrame:
    """``docs`` with one row for each ``key`` listed in ``repeated``, a stored table;
    other rows stay as they are and aren't shuffled."""
    if repeated.isEmpty():
        return docs
    keys = sent(repeated.select(key))
    return docs.join(keys, key, "left_anti").unionByName(docs.join(keys, key, "left_semi").dropDuplicates([key]))


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``position``, counting from 0 in ascending ``order`` (nulls first).

    They are sorted by ranges and stored in ``folder``; only the number of rows in each
    range meets in one task.
    """
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_range": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    }).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    return stored.join(F.broadcast(starts), "_range").withColumn("position", F.col("_at") + F.col("_start")).drop(
        "_range", "_at", "_start"
    )
