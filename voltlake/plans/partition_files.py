"""Writing Parquet files into many partition folders on a disk.

Where Hadoop has no native library, it starts a process for every file and folder that
it creates on a disk. With thousands of small partitions nearly all of a write is spent
on that, so tasks write such files through Arrow. The files hold the partition columns
too, so that readers needn't work them out from thousands of folder names.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a folder are collected up to so many bytes, which make one row group.
ROW_GROUP_BYTES = 64 << 20


def _in_path(text: object) -> str:
    """A column's name or value as Spark spells it in folder names."""
    if text is None or text == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(text))


def _pieces(batches: Iterator[pa.RecordBatch], partition_by: tuple[str, ...]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows of one partition, with the partition's values."""
    for batch in batches:
        keys, start = [batch.column(c) for c in partition_by], 0
        if batch.num_rows:
            for end in sorted(set().union(*[pc.run_end_encode(k).run_ends.to_pylist() for k in keys])):
                yield tuple(k[start].as_py() for k in keys), batch.slice(start, end - start)
                start = end


def _row_groups(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += piece.nbytes
        if size >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_partitions(rows: DataFrame, table: str, target: str, partition_by: tuple[str, ...]) -> int:
    """Write ``rows`` under ``target``, a new folder below the folder ``table``, which all
    executors must see: one file for each partition and task. A task that is repeated
    replaces its files, so ``target`` is complete once this returns, and not before. Returns the number of files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(table):
            raise FileNotFoundError(f"{table} is not on a disk that this executor shares")
        task, count = TaskContext.get().partitionId(), 0
        for values, pieces in groupby(_pieces(batches, partition_by), itemgetter(0)):
            folder = "/".join([target, *[f"{_in_path(c)}={_in_path(v)}" for c, v in zip(partition_by, values)]])
            os.makedirs(folder, exist_ok=True)
            unfinished, out = f"{folder}/.{uuid.uuid4().hex}", None
            for group in _row_groups(piece for _, piece in pieces):
                out = out or pq.ParquetWriter(unfinished, group.schema, store_schema=False)
                out.write_table(group)
            out.close()
            os.replace(unfinished, f"{folder}/part-{task:05}-{count:05}.parquet")
            count += 1
        yield pa.record_batch({"files": pa.array([count], pa.int64())})

    written = rows.sortWithinPartitions(*partition_by).mapInArrow(write, "files long").collect()
    return sum(task["files"] for task in written)
