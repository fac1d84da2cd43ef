"""Formatting conversations, and the best branches of reply trees, as chat text.

Turns are marked by control strings. Where a text itself holds something that
looks like one, a backslash is put between its ``<`` and ``|``; texts that already
have backslashes there get one more, so reading the output back gives the
original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.sources.tables import shared_dir

START, END = "<|im_start|>", "<|im_end|>\n"
SPEAKER = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles end at the line; a line feed in one is written as ``%0A``."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best paths from root to leaf of each tree.

    ``messages`` has ``tree, node, parent, score``, one row per node; a parent that
    is not there makes a root. A branch's score is the mean over its messages, null
    counting as 0; ties go to the longer, then the smaller leaf. Returns ``tree,
    leaf, branch`` (rank), ``node`` and ``place`` (0 at the root). Messages that
    reply to themselves in a circle have no root and are on no path.

    Every join doubles the distance looked back, so a thread of a thousand replies
    takes ten; text takes no part.
    """
    shared_dir(messages.sparkSession)
    rows = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = rows.select(F.col("tree").alias("t"), F.col("node").alias("up"))
    link = F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("up"))
    step = rows.join(known, link, "left").select("tree", "node", "up", "total", F.lit(1).cast("long").alias("depth")).checkpoint()
    parents = step.where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    n = step.count()
    jumps: list[DataFrame] = []
    # After so many doublings only circles are open.
    while (1 << len(jumps)) <= n and not step.where("up is not null").isEmpty():
        jumps.append(step)
        above = step.select(*[F.col(c).alias(f"above_{c}") for c in step.columns])
        step = step.join(
            above, F.col("tree").eqNullSafe(F.col("above_tree")) & (F.col("up") == F.col("above_node")), "left"
        ).select(
            "tree", "node", F.col("above_up").alias("up"),
            (F.col("total") + F.coalesce("above_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("above_depth", F.lit(0))).alias("depth"),
        ).checkpoint()

    leaves = step.where("up is null").join(
        parents.select(F.col("tree").alias("t"), F.col("node").alias("p")),
        F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("p")), "left_anti",
    ).withColumn("score", F.col("total") / F.col("depth"))
    best_first = [F.col("score").desc(), F.col("depth").desc(), F.col("node")]
    # A tree with very many leaves is ranked in parts first.
    part = F.pmod(F.xxhash64("node"), F.lit(64))
    leaves = leaves.withColumn("part", part).withColumn(
        "branch", F.row_number().over(Window.partitionBy("tree", "part").orderBy(*best_first))
    ).where(F.col("branch") <= branches).withColumn(
        "branch", F.row_number().over(Window.partitionBy("tree").orderBy(*best_first))
    ).where(F.col("branch") <= branches)

    path = leaves.select("tree", F.col("node").alias("leaf"), "branch", "depth", "node", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(jumps))):
        up = jumps[k].where("up is not null").select(F.col("tree").alias("t"), F.col("node").alias("from"), "up")
        path = path.unionByName(path.join(
            up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("from"))
        ).select("tree", "leaf", "branch", "depth", F.col("up").alias("node"), (F.col("back") + (1 << k)).alias("back"))).checkpoint()
    return path.select("tree", "leaf", "branch", "node", (F.col("depth") - 1 - F.col("back")).alias("place"))


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen path as one conversation: ``tree, branch, n_turns, text`` and
    ``loss``, the spans (``start, length`` in characters, from 0) of what the
    assistant says.

    ``messages`` also has ``role`` and ``text``; null counts as empty. Of rows with
    the same tree and node the smallest counts.
    """
    once = messages.groupBy("tree", "node").agg(
        F.min(F.struct("parent", "role", "text", "score")).alias("m")
    ).select("tree", "node", "m.*")
    paths = best_paths(once, branches).select(*[F.col(c).alias(f"p_{c}") for c in ("tree", "node", "branch", "place")])
    role, said = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    turns = once.join(
        paths, F.col("tree").eqNullSafe(F.col("p_tree")) & (F.col("node") == F.col("p_node"))
    ).select(
        "tree", F.col("p_branch").alias("branch"), F.col("p_place").alias("place"), role.alias("role"),
        head.alias("head"), escape(said).alias("body"),
    )
    so_far = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + len(END)
    placed = turns.withColumn("start", F.coalesce(F.sum(length).over(so_far), F.lit(0)) + F.char_length("head"))
    listed = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct(
        "place", "role", F.concat("head", "body", F.lit(END)).alias("turn"), "start", F.char_length("body").alias("length")
    ))).alias("turns"))
    return listed.select(
        "tree", "branch", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.turn", "").alias("text"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == SPEAKER), lambda t: F.struct(t["start"], t["length"])
        ).alias("loss"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conversations`` (``conv_id, turn, role, text``) as chat text: ``conv_id,
    n_turns, text, loss``. A conversation is a reply tree with one branch. Rows are
    ordered by turn, null last, then role and text; repeated rows all stay."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order)
    return format_paths(conversations.select(
        F.col("conv_id").alias("tree"), place.alias("node"), (place - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"),
    )).select(F.col("tree").alias("conv_id"), "n_turns", "text", "loss")


def read_turns(text: Column) -> Column:
    """The turns (``role, text``) of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def read_loss(text: Column, spans: Column) -> Column:
    """The texts that bear loss, in order."""
    return F.transform(spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
