"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, in
the same columns; the last returns the packed pieces. ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.jaccard_join import with_group, without_near_duplicates
from voltlake.llm.line_dedup import drop_shared_lines
from voltlake.llm.mixing import repeat_by_mix
from voltlake.llm.packing import packed_pieces
from voltlake.llm.toxicity import THRESHOLD, fit, held_out, score
from voltlake.sources.tables import fresh_dir, read_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = read_input(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs.select(*COLUMNS), model).where(F.col("score") < THRESHOLD).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more unlike texts share. Near duplicates
    count as one text, or they would lose all that they have in common; the next stage
    keeps one of them."""
    grouped = with_group(docs.select(*COLUMNS), "group")
    return drop_shared_lines(grouped, group="group").withColumn(
        "n_chars", F.char_length("text").cast("long")
    ).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs.select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs.select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of ``sf_dir``'s documents after all stages."""
    folder = fresh_dir(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
