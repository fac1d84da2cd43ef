"""Removing lines that many documents share, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.text import WHITE_SPACE, ascii_lower, spare_name
from voltlake.sources.tables import read_input

#: In how many places the rows of one line meet the list of shared lines.
SPREAD = 16

#: What ``repeated_lines_removed`` returns, for one table ``documents``.
REPEATED_LINES_REMOVED_SQL = r"""
WITH cut AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lined AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos FROM cut
), keyed AS (
    SELECT *, translate(
        regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lined
), frequent AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent f USING (key)
GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: their characters
    without surrounding white space and without regard to ASCII case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_shared_lines(
    docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1, group: str | None = None
) -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` rows.

    A line counts once per row however often the row repeats it. With ``group``, a
    column, it counts once for all rows of equal value there, so that a text isn't
    emptied because there are many copies of it. Lines whose
    key is shorter than ``min_chars`` always stay. The remaining lines keep
    their order and text. Adds ``n_lines`` (before) and ``n_dropped``, which
    replace input columns of those names. Null and empty texts are one empty
    line; a text that loses all lines, or was null, becomes empty. Every input
    row comes back once, equal rows included.

    Lines travel as 64-bit hashes: one shuffle counts them, one brings each
    row the few that it must drop. Rows are found again by a hash of their
    text, so equal texts share an entry and a null id does no harm.
    """
    row_key = spare_name(docs.columns, "row_key")
    bad = spare_name(docs.columns, "shared_lines")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    marked = docs.withColumn(row_key, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    own = F.array_distinct(F.array_compact(F.transform(lines, hashed)))
    found = marked.select(row_key, F.explode(own).alias("line"))
    counted = found if group is None else marked.select(
        F.col(f"`{group}`").alias("group"), F.explode(own).alias("line")
    ).distinct()
    shared = counted.groupBy("line").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_documents)
    # A very common line meets its entry in many places, not in one task.
    entries = shared.select("line", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    to_drop = (
        found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(SPREAD)))
        .join(entries, ["line", "part"], "left_semi")
        .groupBy(row_key).agg(F.collect_set("line").alias(bad))
    )
    kept = F.filter(
        lines, lambda line: ~F.coalesce(F.array_contains(F.col(bad), hashed(line)), F.lit(False))
    )
    before = spare_name(docs.columns, "lines_before")
    after = spare_name(docs.columns, "lines_after")
    joined = marked.join(to_drop, row_key, "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias(before),
        F.when(F.col(bad).isNull(), lines).otherwise(kept).alias(after),
    )
    return joined.select(
        *[
            F.array_join(after, "\n").alias(c) if c == text else F.col(f"`{c}`")
            for c in docs.columns if c not in ("n_lines", "n_dropped")
        ],
        F.col(before).alias("n_lines"),
        (F.col(before) - F.size(after)).alias("n_dropped"),
    )


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left once lines shared by ten documents are gone."""
    docs = read_input(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
