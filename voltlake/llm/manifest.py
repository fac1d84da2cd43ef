"""A Merkle manifest of a dataset: one digest that changes with any row, and a short
proof for each document that it belongs to the dataset.

Leaves are digests of whole rows. Per source they ascend by ``doc_id``, and every
``FANOUT`` neighbours are hashed into a parent until one node, the subroot, remains;
the subroots, ordered by source, lead to the root in the same way.

The tree is stored as records from a digest to its children, keyed by their own
content, in pages of ``PAGE_LEVELS`` levels. To prove a document, a request goes down
from the root: each digit of the leaf's rank picks one child, and the others are noted
as siblings. Requests below one page travel as one, so no page is asked for more than
``PAGE`` times and a path is only spelled out where its leaves are.

Digests are lowercase hex SHA-256. Null values count as ``-``, so null and empty texts
differ. Sources may be null. Rows with equal ``doc_id`` and source are ordered by their
digest; repeated rows are leaves of their own. An empty table has no rows in its proof.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.rows import numbered, sent
from voltlake.sources.tables import fresh_dir

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FANOUT = 3
PAGE_LEVELS = 6
PAGE = FANOUT ** PAGE_LEVELS
#: The tree above the subroots; those of sources count from 0.
TOP = -1

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PAGES = "tree long, rank long, nodes long, digest string, records array<struct<node: string, children: array<string>>>"
STEPS = "lefts array<string>, rights array<string>"


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's length in UTF-8 bytes, a colon and the value."""
    told = [c.cast("string") for c in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in told
    ]), 256)


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def _page(nodes: pd.DataFrame) -> pd.DataFrame:
    """One page: the records above up to ``PAGE`` neighbouring nodes of a tree."""
    nodes = nodes.sort_values("rank")
    level, count, records = list(nodes.digest), int(nodes.nodes.iloc[0]), {}
    for _ in range(PAGE_LEVELS):
        if count == 1:
            break
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [_hash("".join(run)) for run in runs]
        records.update(zip(level, runs))
        count = -(-count // FANOUT)
    return pd.DataFrame({
        "tree": [nodes.tree.iloc[0]], "rank": [nodes["rank"].iloc[0] // PAGE], "nodes": [count], "digest": level,
        "records": [[{"node": node, "children": run} for node, run in records.items()]],
    })


def store_pages(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The pages over ``nodes`` (``tree, rank, nodes, digest``; ``nodes`` is how many a
    tree has), lowest first. The last ones hold one root for each tree."""
    spark, tiers = nodes.sparkSession, []
    while True:
        path = f"{folder}/{len(tiers)}"
        nodes.select("tree", "rank", "nodes", "digest").groupBy("tree", F.floor(F.col("rank") / PAGE)).applyInPandas(
            _page, PAGES
        ).write.parquet(path)
        nodes = spark.read.parquet(path)
        tiers.append(nodes)
        if (nodes.agg(F.max("nodes")).first()[0] or 1) == 1:
            return tiers


def _digits(rank: int, records: dict[str, list[str]], node: str) -> Iterator[int]:
    """The digits that lead from a page's top to its node number ``rank``."""
    levels = 0
    while node in records:
        node, levels = records[node][0], levels + 1
    for level in reversed(range(levels)):
        yield rank // FANOUT ** level % FANOUT


def _descend(requests: pd.DataFrame, page: pd.DataFrame) -> Iterator[tuple[str, list[str], list[str]]]:
    """For each request the node it reaches, and the siblings left and right of its
    path, from the bottom up."""
    if not len(requests):
        return
    top = page.iloc[0]
    records = {r["node"]: list(r["children"]) for r in top.records}
    for rank in requests["rank"]:
        node, lefts, rights = top.digest, [], []
        for digit in _digits(rank % PAGE, records, node):
            children = records[node]
            lefts.append("".join(children[:digit]))
            rights.append("".join(children[digit + 1:]))
            node = children[digit]
        yield node, lefts[::-1] + list(top.lefts), rights[::-1] + list(top.rights)


def _reach(requests: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
    found = list(_descend(requests, page))
    return pd.DataFrame({
        "tree": requests.tree, "rank": requests["rank"], "subroot": page.subroot.iloc[0] if len(page) else None,
        "digest": [f[0] for f in found], "lefts": [f[1] for f in found], "rights": [f[2] for f in found],
    })


def _prove(requests: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
    """Leaf requests: digests of the siblings, and the root that the copy leads to."""
    proofs, folded, leaves = [], [], []
    for copy, (leaf, lefts, rights) in zip(requests["copy"], _descend(requests, page)):
        for left, right in zip(lefts, rights):
            copy = _hash(left + copy + right)
        leaves.append(leaf)
        folded.append(copy)
        proofs.append(_hash("".join(left + right for left, right in zip(lefts, rights))))
    return pd.DataFrame({
        "doc_id": requests.doc_id, "leaf": leaves, "subroot": page.subroot.iloc[0] if len(page) else None,
        "proof_sha256": proofs, "folded_root": folded,
    })


def _opened(reached: DataFrame, pages: DataFrame) -> DataFrame:
    """Reached pages with their records, looked up by digest."""
    stored = pages.groupBy("digest").agg(F.first("records").alias("records"))
    return reached.join(stored, "digest")


def _in_pages(requests: DataFrame, pages: DataFrame, step, schema: str) -> DataFrame:
    page = F.floor(F.col("rank") / PAGE)
    return requests.groupBy("tree", page.alias("page")).cogroup(
        pages.groupBy("tree", F.col("rank").alias("page"))
    ).applyInPandas(step, schema)


def audit(docs: DataFrame, copy: str = "text") -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy of each document against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` and the column named ``copy``,
    the text that a copy of the row holds. Returns per row ``doc_id, leaf, subroot,
    root, proof_sha256`` (of all siblings on its path, from the leaf up), ``folded_root``
    (where the copy leads with those siblings) and ``verified``, whether that is the
    root. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "manifest")
    own = [F.col(c) for c in FIELDS]
    leaves = numbered(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", row_digest(*own).alias("digest"),
        row_digest(*own[:-1], F.col(copy)).alias("copy"),
    ), ["source", "doc_id", "digest"], f"{folder}/leaves")
    numbered(leaves.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("nodes")),
             ["source"], f"{folder}/ordered").withColumnRenamed("position", "tree").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    own_source = sources.select(F.col("source").alias("its_source"), "tree", "first", "nodes")
    leaves = leaves.join(sent(own_source), F.col("source").eqNullSafe(F.col("its_source"))).select(
        "tree", (F.col("position") - F.col("first")).alias("rank"), "nodes", "digest", "doc_id", "copy"
    )
    lower = store_pages(leaves, f"{folder}/lower")
    upper = store_pages(
        lower[-1].select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("rank"),
                         F.lit(sources.count()).alias("nodes"), "digest"),
        f"{folder}/upper",
    )
    top = upper[-1].select("digest").first()
    root = top["digest"] if top else None
    none = F.array().cast("array<string>")
    reached = upper[-1].select("tree", "rank", F.lit(None).cast("string").alias("subroot"), "digest",
                               none.alias("lefts"), none.alias("rights"))
    address = f"tree long, rank long, subroot string, digest string, {STEPS}"
    for pages, below in zip(reversed(upper), [*reversed(upper[:-1]), None]):
        requests = below.select("tree", "rank") if below is not None else sources.select(
            F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("rank"))
        reached = _in_pages(requests, _opened(reached, pages), _reach, address)
    reached = reached.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"),
                             F.col("digest").alias("subroot"), "digest", "lefts", "rights")
    for pages, below in zip(reversed(lower[1:]), reversed(lower[:-1])):
        reached = _in_pages(below.select("tree", "rank"), _opened(reached, pages), _reach, address)
    return _in_pages(leaves.select("tree", "rank", "doc_id", "copy"), _opened(reached, lower[0]), _prove,
                     "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string").select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
