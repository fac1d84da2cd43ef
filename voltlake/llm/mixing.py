"""Mixing sources to target weights by repeating and dropping whole documents.

Every document of a source should appear ``target / source size`` times. The
whole part is taken at once; the fractions are rounded by the pivotal method,
which keeps a source's number of words where plain coin tosses would not: two
documents exchange expected words, in a random direction, until one of them
is certainly in or certainly out. The other goes on to meet the next one.
Small groups do this side by side and pass on one open document each, so a
source of any size is settled in a few levels.

The few documents that are long for their source go first, each against all
shorter ones together: it is settled by a draw, and the others take over the
words it gave or took. So the last open document is always a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.rows import one_of_each, row_key, sent
from voltlake.llm.text import spare_name, word_count
from voltlake.sources.tables import read_input, shared_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
GROUP = 32
#: A document with more than this part of its source's words is long; no
#: source has more than the inverse of it.
LONG = 1 / 64


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source, size``.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them. A source gets at most ``max_repeats`` times its own
    size; what it can't use goes to the others by weight. Sources are summed
    first, so the ordered steps see one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    # The source that fills up soonest comes first.
    by_need = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(0, Window.unboundedFollowing)
    full = F.col("full")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("full", F.col("most") * F.sum("weight").over(later)
                    <= F.col("weight") * (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))))
        .withColumn("left", F.col("total") - F.coalesce(F.sum(F.when(full, F.col("most"))).over(everything), F.lit(0.0)))
        .withColumn("sharing", F.sum(F.when(~full, F.col("weight"))).over(everything))
        .select("source", "documents", "source_size",
                F.when(full, F.col("most")).otherwise(F.col("left") * F.col("weight") / F.col("sharing")).alias("target"))
    )


def _meet(state: Column, other: Column) -> Column:
    """One exchange between the open document and the next: the one that is
    settled joins ``done``, the other stays open."""
    a = state["open"]
    up = F.least((1 - a["share"]) * a["size"], other["share"] * other["size"])
    down = F.least(a["share"] * a["size"], (1 - other["share"]) * other["size"])
    # A draw from the two documents' own order numbers: reruns agree.
    draw = F.pmod(F.xxhash64(a["order"], other["order"], F.lit(17)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rises = draw * (up + down) < down
    a_share = F.when(
        rises, F.when((1 - a["share"]) * a["size"] <= other["share"] * other["size"], 1.0)
        .otherwise(a["share"] + up / a["size"])
    ).otherwise(
        F.when(a["share"] * a["size"] <= (1 - other["share"]) * other["size"], 0.0)
        .otherwise(a["share"] - down / a["size"])
    )
    b_share = F.when(
        rises, F.when((1 - a["share"]) * a["size"] >= other["share"] * other["size"], 0.0)
        .otherwise(other["share"] - up / other["size"])
    ).otherwise(
        F.when(a["share"] * a["size"] >= (1 - other["share"]) * other["size"], 1.0)
        .otherwise(other["share"] + down / other["size"])
    )

    def moved(x: Column, share: Column) -> Column:
        return F.struct(
            x["small_last"].alias("small_last"), x["order"].alias("order"), x["row"].alias("row"),
            x["size"].alias("size"), share.alias("share"),
        )

    pair = F.struct(moved(a, a_share).alias("a"), moved(other, b_share).alias("b"))
    settled = F.transform(F.array(pair), lambda p: F.when(
        (p["a"]["share"] == 0.0) | (p["a"]["share"] == 1.0), F.struct(p["a"].alias("out"), p["b"].alias("stay"))
    ).otherwise(F.struct(p["b"].alias("out"), p["a"].alias("stay"))))
    return F.transform(settled, lambda s: F.struct(
        F.concat(state["done"], F.array(s["out"])).alias("done"), s["stay"].alias("open")
    ))[0]


def round_shares(rows: DataFrame, group: int = GROUP) -> DataFrame:
    """``rows`` (``source, row, order, size, share``) with every ``share``
    rounded to 0 or 1 so that each source keeps its sum of share times size to
    within about one small document.

    ``row`` is returned as given; ``order`` is a number that decides groups and
    draws, so equal inputs give equal results. ``size`` must be positive and
    ``share`` between 0 and 1. Each level leaves one open document per group of
    about ``group``, whatever the source; the last one is tossed.
    """
    shared_dir(rows.sparkSession)
    fields = ("small_last", "order", "row", "size", "share")
    level = rows.select(
        "source", (-F.col("size")).alias("small_last"), "order", "row",
        F.col("size").cast("double").alias("size"), F.col("share").cast("double").alias("share"),
    ).checkpoint()
    done: list[DataFrame] = []
    depth = 0
    while True:
        counts = level.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        most = counts.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            break
        depth += 1
        sized = level.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        bucket = F.pmod(F.xxhash64("order", F.lit(depth)), F.ceil(F.col("n") / F.lit(group)))
        lists = sized.groupBy("source", bucket.alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct(*fields))).alias("docs")
        )
        first = F.element_at("docs", 1)
        start = F.struct(F.slice("docs", 1, 0).alias("done"), first.alias("open"))
        folded = lists.select("source", F.aggregate(
            F.slice("docs", F.lit(2), F.size("docs")), start, _meet
        ).alias("end"))
        level_out = folded.select("source", F.explode(F.concat(
            F.transform("end.done", lambda d: F.struct(F.lit(False).alias("open"), d.alias("doc"))),
            F.array(F.struct(F.lit(True).alias("open"), F.col("end.open").alias("doc"))),
        )).alias("x")).select("source", "x.open", "x.doc.*").checkpoint()
        done.append(level_out.where(~F.col("open")).select("source", "row", "share"))
        level = level_out.where("open").drop("open")
    toss = F.pmod(F.xxhash64("order", F.lit(23)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    out = level.select("source", "row", F.when(toss < F.col("share"), 1.0).otherwise(0.0).alias("share"))
    for part in done:
        out = out.unionByName(part)
    return out


def settle_long(rows: DataFrame) -> DataFrame:
    """The long documents of ``rows`` with ``share`` 0 or 1, and the others with
    the shares that make up for it.

    ``rows`` has ``source, row, order, size, share, long``. Each source folds
    its long documents, fewer than 64, from the longest on.
    """
    shorter = rows.groupBy("source").agg(
        F.sum(F.when(~F.col("long"), F.col("size")).otherwise(0)).cast("double").alias("rest"),
        F.sum("size").cast("double").alias("all"),
        F.array_sort(F.collect_list(F.when(F.col("long"), F.struct(
            (-F.col("size")).alias("small_last"), "order", "row", "size", "share"
        )))).alias("docs"),
    )

    def settle(state: Column, doc: Column) -> Column:
        share = doc["share"] + state["owed"] / state["pool"]
        draw = F.pmod(F.xxhash64(doc["order"], F.lit(29)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        taken = F.when(draw < share, 1.0).otherwise(0.0)
        return F.struct(
            (state["owed"] + (doc["share"] - taken) * doc["size"]).alias("owed"),
            (state["pool"] - doc["size"]).alias("pool"),
            F.concat(state["done"], F.array(taken)).alias("done"),
        )

    start = F.struct(
        F.lit(0.0).alias("owed"), F.col("all").alias("pool"), F.array().cast("array<double>").alias("done")
    )
    ends = shorter.select("source", "rest", "docs", F.aggregate("docs", start, settle).alias("end")).checkpoint()
    long = ends.select("source", F.explode(F.arrays_zip("docs", F.col("end.done").alias("taken"))).alias("x")).select(
        "source", "x.docs.row", "x.docs.order", "x.docs.size", F.col("x.taken").alias("share")
    )
    shift = ends.select(F.col("source").alias("of"), F.try_divide("end.owed", "rest").alias("shift"))
    others = rows.where(~F.col("long")).join(shift, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "row", "order", "size",
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("share") + F.col("shift"))).alias("share"),
    )
    return long.unionByName(others)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often to repeat each document so that sources meet their targets.

    Returns one row per input row: ``doc_id, source, size`` (words),
    ``source_size, target`` (words of its source) and ``copies``, between 0 and
    ``max_repeats``. Null and empty texts have size 0 and zero copies; a null
    source is a source of its own. Repeated ids are separate documents.
    """
    return _copies(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("order"),
    ), weights, max_repeats).drop("order")


def _copies(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What ``mix_sources`` returns, and ``order``, for rows of ``doc_id, source,
    size, order``."""
    shared_dir(sized.sparkSession)
    sized = sized.checkpoint()
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "of")
    wanted = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "order",
        F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
        .otherwise(0.0).alias("rate"),
    ).withColumn("whole", F.floor("rate").cast("int")).withColumn("share", F.col("rate") - F.col("whole")).checkpoint()
    columns = ("doc_id", "size", "source_size", "target", "whole", "order")
    open_rows = settle_long(wanted.where("share > 0").select(
        "source", F.struct(*columns).alias("row"), "order", "size", "share",
        (F.col("size") > F.col("source_size") * LONG).alias("long"),
    )).checkpoint()
    fractional = (F.col("share") > 0) & (F.col("share") < 1)
    rounded = round_shares(open_rows.where(fractional)).unionByName(
        open_rows.where(~fractional).select("source", "row", "share")
    ).select("source", "row.*", "share")
    settled = wanted.where("share = 0").select("source", *columns, "share")
    return rounded.unionByName(settled).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("share").cast("int")).alias("copies"), "order",
    )


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the default weights: each row as often as the mix
    takes it, in its own columns."""
    copies = spare_name(docs.columns, "copies")
    key = spare_name(docs.columns, "row_key")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(docs).alias("order"))
    # Equal rows can't be told apart: one of them takes the copies of all.
    taken = _copies(sized).groupBy(F.col("order").alias(key)).agg(
        F.sum("copies").alias(copies), F.count(F.lit(1)).alias("times")
    ).where(F.col(copies) > 0).checkpoint()
    rows = one_of_each(docs.withColumn(key, row_key(docs)), taken.where("times > 1"), key)
    return rows.join(sent(taken.select(key, copies)), key).withColumn(
        copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))
    ).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words a mix of all sources takes from it."""
    docs = read_input(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
