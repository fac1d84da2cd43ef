"""Path-based Parquet tables with a declared schema.

A table is a folder: partition sub-folders with data files, plus a
``_schema`` folder holding one empty Parquet file that records the table's
columns and types. Readers skip ``_``-prefixed folders, so the marker never
shows up as data, and reading with the declared schema keeps partition values
such as ``'01'`` as text.

A rewrite (``Lake.replace``) puts its files under ``_rewrites`` and then, in one small
file under ``_replaced``, names the data files that they stand for. Readers see the old
files until that file appears and the new ones from then on, so a rewrite that stops
midway changes nothing. Replaced files stay on disk for readers that have already listed
them. On a disk, files of partitioned tables hold all columns and lie under ``_whole``
instead, and appends are rewrites that replace nothing; other appends add plain data
files. One writer per table at a time is assumed.

Parquet reads a folder named after an empty string as NULL. Columns marked by
``in_folders`` therefore store a value made of n quotes as n + 1 quotes.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from voltlake.plans.partition_files import write_partitions
from voltlake.sources.tables import local_spelling

REWRITES, WHOLE, REPLACED = "_rewrites", "_whole", "_replaced"
REPLACED_SCHEMA = pa.schema({"rewrite": pa.string(), "data_file": pa.string(), "files": pa.int64()})

#: On a local disk Hadoop adds a checksum file to each data file, and creating a file is
#: what a write into many partition folders spends most of its time on. Parquet pages hold
#: checksums of their own. Other storage ignores these options.
DATA_FILES_ONLY = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true",
}


def in_folders(schema: StructType, columns: tuple[str, ...]) -> StructType:
    """``schema`` with ``columns`` marked as text that names partition folders."""
    return StructType([
        StructField(f.name, f.dataType, f.nullable, {"folder": True} if f.name in columns else f.metadata)
        for f in schema.fields
    ])


def _folder_value(f: StructField):
    """How a column is written to folder names."""
    c = F.col(f.name)
    return F.when(c.rlike("^'*$"), F.concat(c, F.lit("'"))).otherwise(c).alias(f.name) if f.metadata.get("folder") else c


def _column_value(f: StructField):
    """How a column is read from folder names."""
    c = F.col(f.name)
    return F.when(c.rlike("^'+$"), F.substr(c, F.lit(2))).otherwise(c).alias(f.name) if f.metadata.get("folder") else c


def _rewrite_of(data_file: str) -> str | None:
    """The rewrite that a data file belongs to; None for one that was appended."""
    found = re.search(f"/(?:{REWRITES}|{WHOLE})/rewrite=([^/]*)/", data_file)
    return found[1] if found else None


def _among(column: str, names: set[str]) -> Column:
    """Whether ``column`` is one of ``names``. Thousands of names take far less time as
    one expression than as a literal each."""
    quoted = [n.replace("\\", "\\\\").replace("'", "\\'") for n in sorted(names)]
    return F.expr(f"{column} IN ('" + "', '".join(quoted) + "')") if names else F.lit(False)


def months_from_glob(month: str) -> str:
    """A Hadoop glob matching every ``yyyy-MM`` at or after ``month``.

    Later months of the same year, then every later year digit by digit
    (e.g. from ``2024-06``: ``2024-0[6-9]``, ``2024-1[0-2]``, ``202[5-9]-??``,
    ``20[3-9]?-??``, ``2[1-9]??-??``, ``[3-9]???-??``).
    """
    year, mon = int(month[:4]), int(month[5:7])
    ys = f"{year:04d}"
    alts = [f"{ys}-0[{mon}-9]", f"{ys}-1[0-2]"] if mon <= 9 else [f"{ys}-1[{mon - 10}-2]"]
    for i, ch in enumerate(ys):
        if ch != "9":
            alts.append(ys[:i] + f"[{int(ch) + 1}-9]" + "?" * (3 - i) + "-??")
    return "{" + ",".join(alts) + "}"


@contextmanager
def by_folder(rows: DataFrame, partition_by: tuple[str, ...]) -> Iterator[DataFrame]:
    """``rows`` dealt to tasks in the order of their partition folders.

    A folder lies in one task, or in several that follow each other if it has many rows.
    Whatever the size of the data, there are at most as many files as folders and tasks
    together, and no task gets much more than its share. To find even shares Spark goes
    through ``rows`` twice, so they are kept while the ``with`` block lasts."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.storageLevel != StorageLevel.NONE
    if not kept:
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows.repartitionByRange(tasks, *partition_by, F.xxhash64(*rows.columns))
    finally:
        if not kept:
            rows.unpersist()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list the folders of a table in a few tasks for each core. By default it
    starts a task for each folder, which takes far longer than to list it."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    own, few = spark.conf.get(name, None), 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(name, str(min(few, int(own)) if own else few))
    try:
        yield
    finally:
        if own:
            spark.conf.set(name, own)
        else:
            spark.conf.unset(name)


@dataclass
class Lake:
    """A root folder holding named tables, e.g. on shared storage."""

    spark: SparkSession
    root: str
    _schemas: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def schema(self, name: str) -> StructType | None:
        """The declared schema; remembered once seen, as it never changes."""
        if name not in self._schemas:
            try:
                self._schemas[name] = self.spark.read.parquet(f"{self.path(name)}/_schema").schema
            except AnalysisException:
                return None
        return self._schemas[name]

    def exists(self, name: str) -> bool:
        return self.schema(name) is not None

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create the table if absent; returns True when it was created."""
        if self.exists(name):
            return False
        (self.spark.createDataFrame([], schema).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path(name)}/_schema"))
        self._schemas[name] = schema
        return True

    def _declared(self, name: str) -> StructType:
        schema = self.schema(name)
        if schema is None:
            raise LookupError(f"table {name!r} does not exist under {self.root}")
        return schema

    def _replacements(self, name: str) -> tuple[set[str], set[str], set[str]]:
        """Finished rewrites, those of which data files are left, and the replaced data
        files of these and of appends: at most as many as the table has had, which the
        driver lists for every read anyway."""
        rows, on_disk = [], f"{local_spelling(self.path(name))}/{REPLACED}"
        if os.path.isdir(on_disk):  # without starting a Spark job
            rows = dataset(on_disk, REPLACED_SCHEMA, "parquet").to_table().to_pylist()
        elif not self._on_disk(name):
            try:
                rows = self.spark.read.schema("rewrite string, data_file string, files long").parquet(
                    f"{self.path(name)}/{REPLACED}").collect()
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
        sizes = {r["rewrite"]: r["files"] for r in rows if not r["data_file"]}
        source = {r["data_file"]: _rewrite_of(r["data_file"]) for r in rows if r["data_file"]}
        gone = Counter(source.values())
        left = {rewrite for rewrite, size in sizes.items() if size is None or gone[rewrite] < size}
        return set(sizes), left, {f for f, rewrite in source.items() if rewrite is None or rewrite in left}

    def _live(self, name: str, load, pattern: str = "") -> list[DataFrame]:
        """What readers see: ``load(base, folders)`` reads data files under ``base``, where
        ``folders`` leads to the table's partitions that match ``pattern``.

        By default these are the folders above the event months, so that one Spark job
        lists all months; from the table's root Spark would start a job for each folder."""
        pattern = pattern or "/*=*" * sum("folder" in f.metadata for f in self._declared(name).fields)
        _, rewrites, gone = self._replacements(name)
        chosen = f"rewrite={{{','.join(sorted(rewrites))}}}"
        base, frames = self.path(name), []
        for at, below in ((base, base), *[(f"{base}/{d}", f"{base}/{d}/{chosen}") for d in (REWRITES, WHOLE)]):
            if at != base and not rewrites:
                continue
            try:
                with few_listing_tasks(self.spark):
                    rows = load(at, below + pattern)
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                continue
            # Spark applies this to the list of files, before any is opened.
            frames.append(rows.where(~_among("_metadata.file_path", gone)) if gone else rows)
        return frames

    def _scan(self, name: str, pattern: str = "", with_files: bool = False) -> DataFrame:
        schema = self._declared(name)
        columns = [_column_value(f) for f in schema.fields]
        if with_files:
            columns.append(F.col("_metadata.file_path").alias("data_file"))

        def load(base: str, folders: str) -> DataFrame:
            files = self.spark.read.schema(schema)
            if base.endswith(f"/{WHOLE}"):
                return files.option("recursiveFileLookup", "true").parquet(folders)
            return files.option("basePath", base).parquet(folders)

        frames = self._live(name, load, pattern)
        if not frames:
            more = [StructField("data_file", StringType())] if with_files else []
            return self.spark.createDataFrame([], StructType([*schema.fields, *more]))
        return reduce(DataFrame.unionByName, [f.select(*columns) for f in frames])

    def read(self, name: str) -> DataFrame:
        return self._scan(name)

    def read_with_files(self, name: str) -> DataFrame:
        """All rows, each with its ``data_file``."""
        return self._scan(name, with_files=True)

    def read_files(self, name: str, files: DataFrame) -> DataFrame:
        """The rows of ``files`` (``data_file``), each with its file. No others are opened:
        Spark leaves them out of the list that the driver makes for every read."""
        names = {r["data_file"] for r in files.select("data_file").collect()}
        return self.read_with_files(name).where(_among("data_file", names))

    def files(self, name: str) -> DataFrame:
        """``data_file, bytes, folder`` of the files that readers see, empty ones too;
        ``folder`` is the partition's, the same for appended and rewritten files."""
        frames = self._live(name, lambda base, folders: self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true").load(folders))
        listed = [f.select(F.col("_metadata.file_path").alias("data_file"), F.col("length").alias("bytes")) for f in frames]
        folder = F.regexp_replace(F.regexp_extract("data_file", "^(.*)/", 1), f"/(?:{REWRITES}|{WHOLE})/rewrite=[^/]*", "")
        none = self.spark.createDataFrame([], "data_file string, bytes long")
        return reduce(DataFrame.unionByName, listed or [none]).withColumn("folder", folder)

    def read_since(self, name: str, identity: tuple[str, ...], month: str) -> DataFrame:
        """Rows of partitions whose ``event_month`` is ``month`` or later.

        The months are selected by a path glob, so folders of earlier months
        are never listed: on a table with decades of monthly partitions an
        incremental read lists only the recent ones. ``identity`` names the
        partition columns above ``event_month``.
        """
        return self._scan(name, "/" + "/".join([*[f"{c}=*" for c in identity], f"event_month={months_from_glob(month)}"]))

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns, matched by name, as files hold them."""
        schema = self._declared(name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).select(
            *[_folder_value(f) for f in schema.fields]
        )

    def _on_disk(self, name: str) -> bool:
        """Whether what Spark stores for the table is found on a disk of this machine."""
        return os.path.isdir(f"{local_spelling(self.path(name))}/_schema")

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (),
               observation: Observation | None = None, metrics=()) -> None:
        """Append matching columns by name, laid out by the partition columns in few
        files (``by_folder``). ``metrics`` are observed in the pass that writes.
        """
        with by_folder(df, partition_by) if partition_by else nullcontext(df) as out:
            # Above the shuffle, which goes through its input twice.
            out = out if observation is None else out.observe(observation, *metrics)
            if partition_by and self._on_disk(name):
                self.replace(name, self.spark.createDataFrame([], "data_file string"), out, partition_by)
            else:
                self._written(name, out).write.options(**DATA_FILES_ONLY).mode("append").partitionBy(
                    *partition_by).parquet(self.path(name))

    def rewrites(self, name: str) -> set[str]:
        """Names of the table's finished rewrites."""
        return self._replacements(name)[0]

    def replace(self, name: str, files: DataFrame, rows: DataFrame, partition_by: tuple[str, ...] = (),
                rewrite: str | None = None) -> None:
        """Let ``rows`` stand for the data files listed in ``files`` (``data_file``), in
        one step for readers. ``rows`` is written with the partitioning it has. A caller
        that must know later whether the step was done names it: ``rewrite``, new each time."""
        rewrite = rewrite or uuid.uuid4().hex
        written, count = self._written(name, rows), None
        if partition_by and self._on_disk(name):
            table = local_spelling(self.path(name))
            count = write_partitions(written, table, f"{table}/{WHOLE}/rewrite={rewrite}", partition_by)
        else:
            written.write.options(**DATA_FILES_ONLY).partitionBy(*partition_by).parquet(
                f"{self.path(name)}/{REWRITES}/rewrite={rewrite}"
            )
        # One task, hence one file, which appears whole or not at all.
        mark = self.spark.range(1).select(F.lit(None).cast("string").alias("data_file"), F.lit(count).cast("long").alias("files"))
        files.select("data_file", F.lit(None).cast("long").alias("files")).unionByName(mark).select(
            F.lit(rewrite).alias("rewrite"), "data_file", "files"
        ).coalesce(1).write.mode("append").parquet(f"{self.path(name)}/{REPLACED}")


def ensure_inferred_table(lake: Lake, name: str, folder: str, fmt: str,
                          partition_columns: tuple[str, ...] = ("event_month",)) -> bool:
    """Create ``name`` from the schema inferred over a raw folder (plus the
    lineage and partition columns) unless it exists.

    An empty folder creates nothing (no schema from nothing); an unknown
    format raises. Returns True when the table was created.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    from voltlake.sources.schema_infer import infer_schema

    if lake.exists(name):
        return False
    inferred = infer_schema(lake.spark, folder, fmt)
    if inferred is None:
        return False
    known = {f.name for f in inferred.fields}
    extra = [StructField(c, StringType()) for c in partition_columns if c not in known]
    return lake.ensure(name, StructType(list(inferred.fields) + extra))
