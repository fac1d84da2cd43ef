"""Toxicity scores from a sparse linear model of word n-grams.

Features are hashed single words, their stems, neighbouring pairs and pairs with
one word between them; what counts is whether a text has them. The model is a
logistic regression fitted by FTRL-proximal: every weight has a learning rate of
its own, and an L1 penalty keeps all but a few thousand weights at zero, so that
they can be sent to every task.
"""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.text import spare_name
from voltlake.llm.wordhash import Words, chunks, hash_words, mix
from voltlake.sources.tables import read_input

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 22
STEM_LETTERS = 5
#: The model is fitted on at most about so many labelled documents.
MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.3
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.5


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers below ``2**BITS`` of all texts, and the text of each."""
    h = words.hashes
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    found, owner = [h, words.stems], [text, text]
    for gap in (1, 2):
        if len(h) > gap:
            same = text[gap:] == text[:-gap]
            found.append(mix(h[:-gap] * np.uint64(3 + gap) + h[gap:])[same])
            owner.append(text[gap:][same])
    return np.concatenate(found) >> np.uint64(64 - BITS), np.concatenate(owner)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            numbers, owner = features(hash_words(data, offsets, STEM_LETTERS))
            keys = np.unique((owner.astype(np.uint64) << np.uint64(BITS)) | numbers)
            cuts = np.searchsorted(keys >> np.uint64(BITS), np.arange(end - row + 1))
            flat = (keys & np.uint64((1 << BITS) - 1)).astype(np.uint32)
            yield pa.record_batch({
                "toxic": batch.column("toxic").slice(row, end - row).cast(pa.int32()),
                "draw": batch.column("draw").slice(row, end - row).cast(pa.int64()),
                "features": pa.array([flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            })


class Ftrl:
    """FTRL-proximal for binary features; feature ``2**BITS`` is the constant."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1, np.float32)
        self.n = np.zeros((1 << BITS) + 1, np.float32)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        rate = (BETA + np.sqrt(self.n[at])) / ALPHA + L2
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step for a text with features ``at``, ending with the constant."""
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        more = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
        self.n[at] = more

    def learn_all(self, rows: pa.RecordBatch) -> None:
        """One step for each row (``toxic, features``)."""
        constant = np.array([1 << BITS], np.uint32)
        for label, features in zip(rows.column("toxic").to_pylist(), rows.column("features")):
            self.learn(np.append(np.frombuffer(features.as_buffer(), np.uint32), constant), label)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learns from rows in the order in which they come. For later epochs they are kept in
    a temporary file that only this task reads, so memory doesn't grow with them."""
    model = Ftrl()
    with tempfile.TemporaryFile() as file:
        writer = None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(file, batch.schema)
            writer.write_batch(batch)
            model.learn_all(batch)
        if writer:
            writer.close()
            for _ in range(EPOCHS - 1):
                file.seek(0)
                for batch in pa.ipc.open_stream(file):
                    model.learn_all(batch)
    for start in range(0, (1 << BITS) + 1, 1 << 18):
        w = model.weights(np.arange(start, min(start + (1 << 18), (1 << BITS) + 1)))
        kept = np.flatnonzero(w)
        yield pa.record_batch({"feature": kept.astype(np.int64) + start, "weight": w[kept].astype(np.float64)})


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> dict[int, float]:
    """Weights learnt from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id,
    toxic``, 0 or 1; others are ignored).

    At most ``max_rows`` labelled documents, drawn by a hash of their id, are
    used: their feature numbers pass through one task, because each step builds on
    the last. All else is spread. Without labels the model is empty.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = usable.count()
    draw = F.xxhash64(F.col("doc_id"), F.lit(5))
    part = F.pmod(draw, F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_rows / max(1, total)))
    # About max_rows pairs of numbers, whatever the input.
    chosen = F.broadcast(usable.where(part).withColumn("draw", draw))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", "draw").mapInArrow(
        _feature_rows, "toxic int, draw long, features binary"
    )
    weights = rows.repartition(1).sortWithinPartitions("draw", "toxic", "features").mapInArrow(
        _fit, "feature long, weight double"
    ).collect()
    return {r["feature"]: r["weight"] for r in weights}


def score(docs: DataFrame, model: dict[int, float], text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus ``name``, the chance that a text is toxic, 0 to 1.

    Null and empty texts get the constant's chance. An input column called
    ``name`` stays; the new one then has an underscore more.
    """
    numbers = np.array(sorted(model), np.int64)
    values = np.array([model[n] for n in sorted(model)], np.float64)
    constant = model.get(1 << BITS, 0.0)

    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << BITS, np.float32)
        inner = numbers < (1 << BITS)
        table[numbers[inner]] = values[inner]
        for texts in batches:
            sums = np.full(len(texts), constant)
            for row, end, data, offsets in chunks(texts):
                found, owner = features(hash_words(data, offsets, STEM_LETTERS))
                hit = table[found] != 0
                keys = np.unique((owner[hit].astype(np.uint64) << np.uint64(BITS)) | found[hit])
                sums[row:end] += np.bincount(
                    (keys >> np.uint64(BITS)).astype(np.int64),
                    table[(keys & np.uint64((1 << BITS) - 1)).astype(np.int64)], end - row,
                )
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn(spare_name(docs.columns, name), F.arrow_udf(chance, "double")(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its toxicity by a model fitted on three quarters of the
    labels."""
    docs = read_input(spark, root, "documents").select("doc_id", "text")
    labels = read_input(spark, root, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
