"""Dealing documents to shards of limited size by extendible hashing.

A shard holds all rows whose hash starts with its bits. Only a shard that is too
large is split, on one more bit, so shards have prefixes of different lengths and
adding data moves few rows. The sizes of all prefixes come from one sum per cell
of the directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.sources.tables import read_input, shared_dir

MAX_BYTES = 16 << 20
#: Bits that one directory covers; what is too large for it gets another one.
DIRECTORY_BITS = 15
DIRECTORIES = 4


def _prefix(bits: Column, length: Column | int) -> Column:
    return F.substr(bits, F.lit(1), F.lit(length) if isinstance(length, int) else length)


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = MAX_BYTES) -> DataFrame:
    """``key, n_bytes, shard, shard_bytes`` for every row of ``docs``.

    Rows with equal keys stay together unless they outweigh a shard: the first 30
    bits come from the key, later ones from the text. ``shard`` is its bits. Equal
    rows that still outweigh one are dealt to numbered pages of it. Only a text
    that is longer than ``max_bytes`` exceeds it, alone in its shard. Null and
    empty texts weigh nothing; a null key is a key.
    """
    shared_dir(docs.sparkSession)

    def bits(value: Column) -> Column:
        return F.substr(F.lpad(F.bin(value), 64, "0"), F.lit(1), F.lit(DIRECTORY_BITS * 2))

    open_rows = docs.select(
        F.col(key).alias(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.concat(bits(F.xxhash64(key)), bits(F.xxhash64(key, text))).alias("bits"),
    ).checkpoint()
    done: list[DataFrame] = []
    for level in range(DIRECTORIES):
        low, high = level * DIRECTORY_BITS, (level + 1) * DIRECTORY_BITS
        cells = open_rows.groupBy(_prefix(F.col("bits"), high).alias("cell")).agg(F.sum("n_bytes").alias("size"))
        prefixes = cells.select("cell", "size", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")).withColumn(
            "shard", _prefix(F.col("cell"), F.col("depth"))
        )
        sizes = prefixes.groupBy("shard").agg(F.sum("size").alias("shard_bytes")).where(F.col("shard_bytes") <= max_bytes)
        # The shortest prefix that is small enough; all longer ones are, too.
        directory = prefixes.join(sizes, "shard").groupBy("cell").agg(
            F.min(F.struct("depth", "shard", "shard_bytes")).alias("at")
        )
        found = open_rows.withColumn("cell", _prefix(F.col("bits"), high)).join(directory, "cell", "left").select(
            *open_rows.columns, "at.shard", "at.shard_bytes"
        ).checkpoint()
        done.append(found.where("shard is not null").drop("bits"))
        open_rows = found.where("shard is null").select(*open_rows.columns)
        if open_rows.isEmpty():
            break
    else:
        # Equal rows: any may go to any page. Tasks take parts of a large group.
        part = F.pmod(F.monotonically_increasing_id(), F.lit(64))
        each = F.greatest(F.lit(1), F.floor(max_bytes / F.greatest(F.lit(1), F.col("n_bytes"))))
        number = F.row_number().over(Window.partitionBy("bits", "part").orderBy("n_bytes"))
        paged = open_rows.withColumn("part", part).withColumn("shard", F.concat_ws(
            ".", "bits", "part", F.floor((number - 1) / each).cast("string")
        )).checkpoint()
        weights = paged.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
        done.append(paged.join(weights, "shard").select(key, "n_bytes", "shard", "shard_bytes"))
    return reduce(DataFrame.unionByName, done)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its shard of at most 16 MB of text."""
    return assign_shards(read_input(spark, root, "documents").select("doc_id", "text"))
