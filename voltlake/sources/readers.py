"""Readers for raw folders: listing, header-aware CSV, schema-grouped Parquet.

Per-file metadata (a CSV header line, a Parquet footer) is read on the
executors with ``mapInPandas`` over the list of paths, one small read per
file; row data is always read by Spark's own CSV and Parquet sources in a
single scan.
"""

from __future__ import annotations

import re
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.functions import listed_path, normalize_path

# The per-batch functions below run in Python workers, which need not have
# this package installed; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files under a folder (recursively), without reading content.

    The ``binaryFile`` source lists files and only reads bytes when the
    ``content`` column is selected, which it never is here. Hidden names
    (``_x``, ``.x``) are skipped by the source; empty files are dropped.
    A missing folder raises.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.to_utc_timestamp("modificationTime", F.current_timezone()).cast("timestamp_ntz").alias("modified_at"),
        )
    )
    return listed.where(F.col("size_bytes") > 0).withColumn(
        "file_name", F.substring_index("file_path", "/", -1)
    )


def literal_path(path: str) -> str:
    """``path`` for a reader that would take some of its characters for a pattern."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def _open_local_or_remote(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def _first_lines(batches):
    for b in batches:
        heads = []
        for p in b["file_path"]:
            fs, local = _open_local_or_remote(p)
            with fs.open_input_stream(local) as f:
                chunk = more = f.read(1 << 16)
                while more and b"\n" not in more:
                    more = f.read(1 << 16)
                    chunk += more
            line = chunk.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig", errors="replace")
            heads.append(line)
        yield pd.DataFrame({"file_path": b["file_path"], "header": heads})


def csv_headers(files: DataFrame) -> DataFrame:
    """``(file_path, header)``: the first line of each file, read on executors."""
    return files.select("file_path").mapInPandas(_first_lines, "file_path string, header string")


def read_csv_by_header(spark: SparkSession, files: DataFrame, paths: list[str], columns: list[str],
                       sep: str = ";") -> DataFrame:
    """Read ``sep``-separated files with a header, matching fields to
    ``columns`` by header name (case ignored) file by file.

    Each file's fields are read positionally in one scan of all files (the
    source drops each file's header line); the per-file header, one row per
    file, maps positions to names. Fields keep their text and padding; an
    empty field is NULL. Returns ``columns`` plus ``source_file``.
    """
    heads = csv_headers(files).select(
        listed_path("file_path").alias("_key"),
        F.split(F.lower(F.col("header")), sep, -1).alias("_names"),
    )
    width = heads.agg(F.max(F.size("_names"))).first()[0] or 1
    positional = StructType.fromDDL(", ".join(f"_c{i} string" for i in range(width)))
    data = (
        spark.read.schema(positional)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv([literal_path(p) for p in paths])
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    joined = data.join(heads, normalize_path(data["source_file"]) == heads["_key"])
    out = []
    for c in columns:
        pick = [F.when(F.trim(F.get(F.col("_names"), i)) == c.lower(), F.col(f"_c{i}")) for i in range(width)]
        out.append(F.coalesce(*pick).alias(c))
    return joined.select(*out, "source_file")


def missing_header_columns(files: DataFrame, columns: list[str], sep: str = ";") -> list[tuple[str, str]]:
    """(file, column) pairs where a file's header lacks a required column
    (one row per offending file reaches the driver, to name them)."""
    heads = csv_headers(files).select(
        "file_path", F.transform(F.split(F.lower("header"), sep, -1), F.trim).alias("names")
    )
    exprs = [F.when(~F.array_contains("names", c.lower()), F.lit(c)) for c in columns]
    bad = heads.select("file_path", F.array_compact(F.array(*exprs)).alias("missing")).where(F.size("missing") > 0)
    return [(r["file_path"], m) for r in bad.collect() for m in r["missing"]]


def _footers(batches):
    import pyarrow.parquet as pq

    for b in batches:
        layouts = []
        for p in b["file_path"]:
            fs, local = _open_local_or_remote(p)
            schema = pq.read_schema(local, filesystem=fs)
            layouts.append(",".join(f"{f.name}:{f.type}" for f in schema))
        yield pd.DataFrame({"file_path": b["file_path"], "layout": layouts})


def parquet_layouts(files: DataFrame) -> DataFrame:
    """``(file_path, layout)`` from each file's footer, read on executors."""
    return files.select("file_path").mapInPandas(_footers, "file_path string, layout string")


def scan_parquet_grouped(spark: SparkSession, files: DataFrame, align) -> DataFrame:
    """Read Parquet files whose column types differ between files.

    Files are grouped by footer layout; each group is read by the Parquet
    source under its own schema, passed through ``align`` (a function of a
    DataFrame) with ``source_file`` taken from the scan, and the groups are
    unioned by name into one plan, so one write covers every file. Only the
    distinct layouts and their path lists reach the driver, as the reader
    API takes paths.
    """
    groups = parquet_layouts(files).groupBy("layout").agg(F.collect_list("file_path").alias("paths")).collect()
    frames = []
    for g in groups:
        scan = spark.read.parquet(*map(literal_path, g["paths"]))
        frames.append(align(scan.withColumn("source_file", F.col("_metadata.file_path"))))
    if not frames:
        return None
    return reduce(DataFrame.unionByName, frames)
