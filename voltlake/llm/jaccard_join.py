"""Near duplicates: all documents linked by a Jaccard similarity of 0.8 or more.

Texts are sets of five-word shingles. Two sets can only be that similar if they
share a shingle among the first few of each, in any order common to all. Rare
shingles come first in that order, so those few seldom meet by chance. Pairs that
meet pass a length filter, a positional filter and one on short bitmaps of their
sets and, once the sets are fetched, a suffix filter that compares how many shingles
fall in each part of the order; then the exact similarity is computed once.

Groups of copies need not be paired in full. Equal sets are one class from the
start. Of the classes that share a shingle, each is first compared with one hub,
the class that shares most with others. Those not in its component then meet a few
more hubs, and only what is still apart afterwards is compared in full. So no link
between components is lost, and a large group costs a few comparisons per member.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.rows import one_of_each, row_key, sent
from voltlake.llm.text import spare_name
from voltlake.llm.wordhash import chunks, hash_words, mix, shingles
from voltlake.operators.graph import connected_components
from voltlake.sources.tables import read_input, shared_dir

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
#: Similarity as a fraction of whole numbers, so that borders are exact.
SIMILAR, OF = 80, 100
#: Shingles are counted in so many cells; their counts only set the order.
CELL_BITS = 24
SLICES = 16
FAN_IN = 128
SUFFIX_PARTS = 64
#: Bytes of a shingle's hash that are stored and compared.
HASH_BYTES = 6
#: How many hubs a class meets per shingle in the second step.
HUBS = 32
#: Parities of the shingles in 512 cells, by which sets that differ much are told.
BITMAP = tuple(f"bits{i}" for i in range(8))
FIELDS = ("n", "first", *BITMAP)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in chunks(batch.column("text")):
        yield from shingles(hash_words(data, offsets), SHINGLE)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.uint32)
    for batch in batches:
        for found in _sets(batch):
            np.add.at(counts, found >> np.uint64(64 - CELL_BITS), 1)
    yield _slices(np.split(counts, SLICES), TaskContext.get().partitionId())


def _slices(parts: list[np.ndarray], part: int) -> pa.RecordBatch:
    packed = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts]
    return pa.record_batch({
        "slice": pa.array(range(len(parts)), pa.int32()), "part": pa.array([part] * len(parts), pa.int64()),
        "counts": pa.array(packed, pa.binary()),
    })


def _unpack(counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, (4 << CELL_BITS) // SLICES, "zstd", asbytes=True), np.uint32)


def _add_cells(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros((1 << CELL_BITS) // SLICES, np.uint64)
    for counts in rows.counts:
        total += _unpack(counts)
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pd.DataFrame({
        "slice": rows.slice[:1], "part": rows.part[:1] // FAN_IN,
        "counts": [pa.compress(total.tobytes(), "zstd", asbytes=True)],
    })


def _level(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(_unpack(counts).astype(np.float64) for counts in rows.counts)
    level = np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)
    return pd.DataFrame({"slice": rows.slice[:1], "levels": [pa.compress(level.tobytes(), "zstd", asbytes=True)]})


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur, per cell, on a scale of 0 to 255 that grows with
    the logarithm: 16 MB for a corpus of any size. Partitions count by
    themselves; their tables are added in groups of ``FAN_IN``. Only the finished
    scale reaches the driver."""
    schema = "slice int, part long, counts binary"
    cells = docs.select("text").mapInArrow(_count_cells, schema)
    for _ in range(2):  # with the last step enough for two million partitions
        cells = cells.groupBy("slice", F.floor(F.col("part") / FAN_IN)).applyInPandas(_add_cells, schema)
    scaled = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), np.uint8)
    for row in cells.groupBy("slice").applyInPandas(_level, "slice int, levels binary").collect():
        scaled[row["slice"]] = np.frombuffer(pa.decompress(row["levels"], scaled.shape[1], "zstd", asbytes=True), np.uint8)
    return scaled.ravel()


def _ordered(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set's shingles as numbers that sort rare ones first."""
    common = counts[found >> np.uint64(64 - CELL_BITS)].astype(np.uint64)
    return np.sort((common << np.uint64(55)) | (mix(found) >> np.uint64(9)))


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<i8").ravel()


def _bitmap(found: np.ndarray) -> np.ndarray:
    cells = np.bincount((mix(found) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def ordered_sets(docs: DataFrame, counts: Broadcast[np.ndarray], part: str) -> DataFrame:
    """Per row of ``docs`` (``row_key, doc_id, text``): ``n`` (size of its set), ``class``
    (equal for equal sets), its bitmap and ``shingles``, packed hashes. ``part`` says
    which: ``all`` in ascending order, ``none``, or those that can ``decide`` about a link,
    the rare ones first."""
    low = np.uint64((1 << 8 * HASH_BYTES) - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, kept, bits = [], [], [], []
            for found in _sets(batch):
                s = _ordered(found, counts.value)
                deciding = len(s) - -(-len(s) * SIMILAR // OF) + (len(s) > 0)
                names.append(mix(np.sum(mix(s), keepdims=True) + np.uint64(len(s)))[0])
                sizes.append(len(s))
                if part == "all":
                    kept.append(_packed(np.sort(s & low)))
                else:
                    kept.append(_packed(s[:deciding] & low) if part == "decide" else b"")
                bits.append(_bitmap(s))
            cells = np.array(bits, np.int64).reshape(-1, len(BITMAP))
            yield pa.record_batch({
                "row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int32()),
                "class": pa.array(np.array(names, np.uint64).view(np.int64), pa.int64()),
                "shingles": pa.array(kept, pa.binary()),
            } | {c: pa.array(cells[:, i]) for i, c in enumerate(BITMAP)})

    return docs.select("row_key", F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "row_key long, doc_id long, n int, class long, shingles binary, " + ", ".join(f"{c} long" for c in BITMAP)
    )


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            part = batch.slice(row, 1000)
            sets = [_unpacked(s) for s in part.column("shingles").to_pylist()]
            sizes = [len(s) for s in sets]
            # In this order, what neighbouring rows have in common is in one piece, which
            # compresses best when they are shuffled.
            yield pa.record_batch({
                "class": np.repeat(part.column("class").to_numpy(), sizes),
                "place": np.concatenate([np.arange(k, dtype=np.int32) for k in sizes]),
                "shingle": np.concatenate(sets),
            })


def _may_link(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Length, positional and bitmap filter. The first common shingle of a linked
    pair is among the deciding ones of both, so nothing before a set's ``first``
    shared one can be common. Each shingle in only one of two sets changes one bit,
    so bitmaps differ in no more bits than sets in shingles."""
    small, large = F.least(a["n"], b["n"]), F.greatest(a["n"], b["n"])
    common = F.least(a["n"] - a["first"], b["n"] - b["first"]).cast("long")
    differ = reduce(add, [F.bit_count(a[c].bitwiseXOR(b[c])) for c in BITMAP])
    return (
        (small * OF >= large * SIMILAR)
        & (common * (OF + SIMILAR) >= (a["n"] + b["n"]) * SIMILAR)
        & (differ * (OF + SIMILAR) <= (a["n"] + b["n"]) * (OF - SIMILAR))
    )


def _linked(a: bytes, b: bytes) -> bool:
    x, y = _unpacked(a), _unpacked(b)
    need = (len(x) + len(y)) * SIMILAR
    # Suffix filter: no more can be common than the smaller number in each part.
    cuts = x[np.linspace(0, len(x) - 1, SUFFIX_PARTS).astype(int)]
    inside = [np.diff(np.searchsorted(s, cuts, "right"), prepend=0, append=len(s)) for s in (x, y)]
    if np.minimum(*inside).sum() * (OF + SIMILAR) < need:
        return False
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int((y[at] == x).sum()) * (OF + SIMILAR) >= need


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yes = [_linked(a, b) for a, b in zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist())]
        yield batch.select(["src", "dst"]).filter(pa.array(yes, pa.bool_()))


def _links(
    docs: DataFrame, repeated: DataFrame, counts: Broadcast[np.ndarray], classes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """The ``pairs`` (``src, dst``) that are similar enough. Only the texts of
    classes in a pair are read as sets again, rows with ``repeated`` keys once."""
    wanted = pairs.select(F.col("src").alias("class")).unionByName(pairs.select(F.col("dst").alias("class"))).distinct()
    keys = sent(classes.select("class", "row_key").join(wanted, "class", "left_semi").checkpoint())
    texts = one_of_each(docs.join(keys.select("row_key"), "row_key", "left_semi"), repeated)
    sets = ordered_sets(texts, counts, "all").join(keys, ["row_key", "class"], "left_semi").select(
        "class", "shingles"
    ).checkpoint()
    left = sets.select(F.col("class").alias("src"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("class").alias("dst"), F.col("shingles").alias("b_set"))
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "a_set", "b_set").mapInArrow(
        _verify, "src long, dst long"
    ).checkpoint()


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row_key, doc_id, n, component, component_id`` for every row of ``docs``
    (``row_key, doc_id, text``). Rows with the same key must be equal.
    ``component`` tells groups apart also when ids repeat or are missing; it is null
    for texts without words. Second, the keys that several rows with words share."""
    shared_dir(docs.sparkSession)
    # Sent once for all the plans below, not with each of them.
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))
    first = ordered_sets(docs, counts, "none").drop("shingles").checkpoint()
    classes = first.where("n > 0").groupBy("class").agg(
        *[F.min(c).alias(c) for c in ("row_key", "doc_id", "n", *BITMAP)]
    ).checkpoint()
    repeated = first.where("n > 0").groupBy("row_key").count().where("count > 1").select("row_key").checkpoint()

    # One text of each class.
    one = ordered_sets(one_of_each(docs, repeated), counts, "decide").select("row_key", "class", "shingles").join(
        classes.select("class", "row_key"), ["class", "row_key"], "left_semi"
    )
    records = one.select("class", "shingles").mapInArrow(_explode, "class long, place int, shingle long")
    same = Window.partitionBy("shingle")
    shared = records.withColumn("members", F.count(F.lit(1)).over(same)).where("members > 1").checkpoint()
    central = shared.groupBy("class").agg(F.sum("members").alias("shares"), F.min("place").alias("first")).checkpoint()
    facts = central.drop("shares").join(classes.select("class", "n", *BITMAP), "class").checkpoint()
    # Little-edited copies share most; they make the best hubs.
    ranked = shared.select("class", "shingle").join(central.select("class", "shares"), "class").withColumn(
        "rank", F.row_number().over(same.orderBy(F.col("shares").desc(), "class"))
    ).select("class", "rank", "shingle").checkpoint()

    def may_link(pairs: DataFrame) -> DataFrame:
        a, b = (facts.select(F.col("class").alias(key), *[F.col(c).alias(f"{key}_{c}") for c in FIELDS]) for key in ("src", "dst"))
        return pairs.join(a, "src").join(b, "dst").where(
            _may_link({c: F.col(f"src_{c}") for c in FIELDS}, {c: F.col(f"dst_{c}") for c in FIELDS})
        ).select("src", "dst")

    hub = ranked.where("rank = 1").select("shingle", F.col("class").alias("hub"))
    with_hub = may_link(ranked.join(hub, "shingle").where(F.col("class") != F.col("hub")).select(
        *_pair(F.col("class"), F.col("hub"))
    ).distinct()).checkpoint()
    links = _links(docs, repeated, counts, classes, with_hub)
    nodes = facts.select(F.col("class").alias("node"))
    groups = connected_components(nodes, links)

    def placed(records: DataFrame) -> DataFrame:
        return records.join(groups.withColumnRenamed("node", "class"), "class")

    def apart(records: DataFrame) -> DataFrame:
        """Those of ``records`` outside their hub's component."""
        main = records.where("rank = 1").select("shingle", "class").join(
            groups.withColumnRenamed("node", "class"), "class"
        ).select("shingle", F.col("component").alias("main"))
        return placed(records).join(main, "shingle").where(F.col("component") != F.col("main")).drop("main")

    # Outsiders meet more hubs; what a class shares with one is listed once.
    outside = apart(ranked).checkpoint()
    # Components only grow, so no other shingle can have outsiders later.
    ranked = ranked.join(outside.select("shingle").distinct(), "shingle", "left_semi").checkpoint()
    hubs = ranked.where(F.col("rank") <= HUBS).groupBy("shingle").agg(F.sort_array(F.collect_list("class")).alias("hubs"))
    near = outside.join(hubs, "shingle").groupBy("class").agg(
        F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("others")
    )
    with_more = may_link(near.select("class", F.explode("others").alias("other")).where("class <> other").select(
        *_pair(F.col("class"), F.col("other"))
    ).distinct().join(with_hub, ["src", "dst"], "left_anti")).checkpoint()
    if not with_more.isEmpty() and not (more := _links(docs, repeated, counts, classes, with_more)).isEmpty():
        links = links.unionByName(more)
        groups = connected_components(nodes, links)
        outside = apart(ranked).checkpoint()

    # Whatever is still apart from its hub meets all others of its shingle.
    a = outside.join(facts, "class").alias("a")
    b = placed(ranked).join(outside.select("shingle").distinct(), "shingle", "left_semi").join(facts, "class").alias("b")
    rest = a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.component") != F.col("b.component"))
        & _may_link({c: F.col(f"a.{c}") for c in FIELDS}, {c: F.col(f"b.{c}") for c in FIELDS})
    ).select(*_pair(F.col("a.class"), F.col("b.class"))).distinct().join(
        with_hub.unionByName(with_more), ["src", "dst"], "left_anti"
    ).checkpoint()
    if not rest.isEmpty() and not (more := _links(docs, repeated, counts, classes, rest)).isEmpty():
        groups = connected_components(nodes, links.unionByName(more))

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("component")
    )
    # All that is made of texts is stored by now.
    counts.destroy()
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = named.join(names, "component").select("class", "component", "component_id")
    return first.select("row_key", "doc_id", "n", F.when(F.col("n") > 0, F.col("class")).alias("class")).join(
        of_class, "class", "left"
    ).select(
        "row_key", "doc_id", "n", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    ), repeated


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Texts of fewer than five words are one shingle; texts without
    words, and nulls, link with nothing. Repeated rows are equal texts; rows
    with a null id take part, and their component is named by the others.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found, _ = _groups(docs.select(row_key(docs).alias("row_key"), "doc_id", "text"))
    return found.select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id"
    )


def with_group(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` plus ``name``, a number that near duplicates have in common and others
    don't. Texts without words are groups of their own."""
    found, _ = _groups(docs.select(row_key(docs).alias("row_key"), "doc_id", "text"))
    found = found.where(F.col("component").isNotNull()).select("row_key", "component").checkpoint()
    large = found.groupBy("component").agg(F.min("row_key").alias("a"), F.max("row_key").alias("b")).where("a <> b")
    key = spare_name([*docs.columns, name], "row_key")
    grouped = found.join(sent(large.select("component").checkpoint()), "component", "left_semi").distinct().select(
        F.col("row_key").alias(key), F.col("component").alias(name)
    ).checkpoint()
    return docs.withColumn(key, row_key(docs)).join(sent(grouped), key, "left").withColumn(
        name, F.coalesce(name, key)
    ).drop(key)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the
    smallest id, or with none if no row of the group has an id. Rows without words
    are in no group and stay."""
    found, repeated = _groups(docs.select(row_key(docs).alias("row_key"), "doc_id", "text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))
    key = spare_name(docs.columns, "row_key")
    kept = found.groupBy(F.col("component").isNull(), F.coalesce("component", "row_key")).agg(
        best.alias("best")
    ).select(F.col("best.row_key").alias(key)).checkpoint()
    rows = docs.withColumn(key, row_key(docs)).join(sent(kept), key, "left_semi")
    return one_of_each(rows, repeated.withColumnRenamed("row_key", key), key).select(*[F.col(f"`{c}`") for c in docs.columns])


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the size of its shingle set and its group of near
    duplicates."""
    return near_duplicates(read_input(spark, root, "documents").select("doc_id", "text"))
