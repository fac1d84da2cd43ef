"""A trie of conversations that begin alike, with what its shared openings would save.

A node stands for a distinct sequence of first turns (role and text); conversations that
start with it are its members. Totals over subtrees go from the leaves to the root by
time-forward processing: nodes are sorted by falling depth, and each one sends its
totals to its parent through a priority queue that moves messages to disk when it grows.

The trie is cut into shards below the nodes with more than ``SHARD_MEMBERS`` members, so
that a very common opening is spread over many tasks. Each shard is passed through on its
own; what the shards' topmost nodes send is added up by Spark and passed through the few
nodes above them.

Null roles and texts count as empty. Turns with equal numbers are ordered by content.
Rows without a ``conv_id`` belong to no conversation and are left out. Without
conversations there is no node.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import sys
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.rows import sent
from voltlake.sources.tables import fresh_dir

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Nodes with more members lie above all shards.
SHARD_MEMBERS = 4096
#: Messages that a queue holds in memory, about 50 MB.
QUEUE_MESSAGES = 200_000
#: Conversation ids that are joined to one text before they are hashed in order.
IDS_AT_ONCE = 10_000
ROOT = bytes(16)


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The node that each turn leads to, from turns sorted by conversation."""
    conversation, depth, node, waiting = None, 0, ROOT, None
    for batch in batches:
        rows = []
        for conv_id, content, size in zip(batch.conv_id, batch.content, batch["size"]):
            if conv_id != conversation:
                if waiting:
                    rows.append((*waiting, True))
                conversation, depth, node, waiting = conv_id, 0, ROOT, (conv_id, 0, ROOT, None, 0)
            if content is not None:
                rows.append((*waiting, False))
                parent, depth = node, depth + 1
                node = hashlib.sha256(parent + content).digest()[:16]
                waiting = (conv_id, depth, node, parent, size)
        yield _frame(rows)
    if waiting:
        yield _frame([(*waiting, True)])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "size", "ends"])


class Messages:
    """A priority queue of totals sent to nodes; the next node's come first. Beyond
    ``limit`` messages they are sorted into a temporary file that only this task reads."""

    def __init__(self, limit: int = QUEUE_MESSAGES) -> None:
        self.limit, self.heap, self.sent, self.held = limit, [], 0, 0

    def _push(self, message: tuple, run=None) -> None:
        self.sent += 1  # equal messages are told apart by their number
        heapq.heappush(self.heap, (message[:2], self.sent, message, run))

    def send(self, depth: int, node: bytes, totals: tuple) -> None:
        self._push((-depth, node, totals))
        self.held += 1
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        in_memory = [m for m in self.heap if m[3] is None]
        run = tempfile.TemporaryFile()
        for _, _, message, _ in sorted(in_memory, key=lambda m: m[:2]):
            pickle.dump(message, run)
        run.seek(0)
        self.heap = [m for m in self.heap if m[3] is not None]
        heapq.heapify(self.heap)
        self.held = 0
        self._next(run)

    def _next(self, run) -> None:
        try:
            self._push(pickle.load(run), run)
        except EOFError:
            run.close()

    def take(self, depth: int, node: bytes) -> Iterator[tuple]:
        """The totals sent to a node."""
        while self.heap and self.heap[0][0] == (-depth, node):
            _, _, message, run = heapq.heappop(self.heap)
            if run is None:
                self.held -= 1
            else:
                self._next(run)
            yield message[2]


def _pass_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of subtrees, from nodes sorted by falling depth. Nodes start with what
    they already know of their subtree."""
    queue = Messages()
    for batch in batches:
        children, leaves, saved = [], [], []
        for depth, node, parent, topmost, n, l, s in zip(
            batch.depth, batch.node, batch.parent, batch.topmost, batch.n_children, batch.n_leaves, batch.saved_tokens
        ):
            for more_leaves, more_saved in queue.take(depth, node):
                n, l, s = n + 1, l + more_leaves, s + more_saved
            l = l if n else 1
            if not topmost:
                queue.send(depth - 1, parent, (l, s))
            children.append(n)
            leaves.append(l)
            saved.append(s)
        yield batch.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of ascending ids of one node as text."""
    for batch in batches:
        run = (batch.node != batch.node.shift()).cumsum() * len(batch) + pd.RangeIndex(len(batch)) // IDS_AT_ONCE
        yield batch.groupby(run).agg(
            node=("node", "first"), first=("conv_id", "first"), ids=("conv_id", lambda ids: ",".join(map(str, ids)))
        )


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.node, batch.ids):
            if node != last:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if last is not None:
        yield pd.DataFrame([(last, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order. Ids
    are joined in ranges first, so that one task reads few rows of a very common node."""
    ends = paths.where("ends").select("node", "conv_id")
    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        _joined_ids, "node binary, first long, ids string"
    )
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(
        _hashed_ids, "node binary, ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further conversations, by ``conv_id``, that have no turn.
    Returns per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, the
    parent's ``conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    childless nodes of its subtree; ``saved_tokens``, for all nodes of its subtree the bytes
    of the last text times the members beyond the first; ``ends_sha256``, a digest of the ids
    of the members that end there, ascending and joined by commas.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.substring(F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)), 1, 16).alias("content"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    told.where(F.col("conv_id").isNotNull()).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "content"
    ).select("conv_id", "content", F.coalesce("size", F.lit(0)).alias("size")).mapInPandas(
        _paths, "conv_id long, depth long, node binary, parent binary, size long, ends boolean"
    ).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.min("size").alias("size"),
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes").withColumns({
        "n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
    }).drop("size")

    above = nodes.where((F.col("n_convs") > SHARD_MEMBERS) | (F.col("depth") == 0))
    tops = sent(above.select("node"))
    # Where each conversation enters a shard; a node belongs to that of its smallest member.
    entries = paths.join(tops, "node", "left_anti").join(
        tops.withColumnRenamed("node", "parent"), "parent", "left_semi"
    ).select("conv_id", F.col("node").alias("shard"))
    inner = nodes.join(tops, "node", "left_anti").join(entries, "conv_id").withColumn(
        "topmost", F.col("node") == F.col("shard")
    )
    kind = "node binary, conv_id long, n_convs long, depth long, parent binary, topmost boolean, " \
           "n_children long, n_leaves long, saved_tokens long"
    columns = [c.split()[0] for c in kind.split(", ")]
    order = [F.desc("depth"), "node"]
    inner.repartition("shard").select(*columns).sortWithinPartitions(*order).mapInPandas(
        _pass_up, kind
    ).write.parquet(f"{folder}/inner")
    inner = spark.read.parquet(f"{folder}/inner")
    arrived = inner.where("topmost").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    # At most one node for each SHARD_MEMBERS turns: one task passes them through.
    above.join(arrived, "node", "left").withColumns({
        "topmost": F.col("depth") == 0, "n_children": F.coalesce("children", F.lit(0)),
        "n_leaves": F.coalesce("leaves", F.lit(0)), "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
    }).select(*columns).repartition(1).sortWithinPartitions(*order).mapInPandas(_pass_up, kind).write.parquet(
        f"{folder}/above"
    )
    above = spark.read.parquet(f"{folder}/above")

    def parents(of: DataFrame) -> DataFrame:
        return of.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    below_tops = above.unionByName(inner.where("topmost")).join(sent(parents(above)), "parent", "left")
    deeper = inner.where(~F.col("topmost")).join(parents(inner), "parent", "left")
    return below_tops.unionByName(deeper).join(end_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
