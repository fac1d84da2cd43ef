"""Packing tokenised examples into training sequences of a fixed length.

A sequence has room for so many tokens, so many segments and so many tokens that
bear loss. Each example that may go next is compared with what is left: the one
whose demands have the largest dot product with the room left is placed, so an
example that needs much of what is plentiful goes first. When none fits whole,
one is cut to fill the sequence and its rest waits for the next.

Every partition packs its own rows as they stream by, holding no more than one
batch and the few pieces that don't fill a sequence yet; nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.tables import read_input

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
ROWS_AT_ONCE = 500


class Limits(NamedTuple):
    """What a sequence has room for."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens of one example from ``start`` on; the first ``quiet`` of them, a
    prompt's, bear no loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    quiet: int
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(ids=self.ids[:length], quiet=min(self.quiet, length))
        rest = self._replace(
            start=self.start + length, ids=self.ids[length:], quiet=max(0, self.quiet - length)
        )
        return head, rest


def read_vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level BPE vocabulary file: those of byte sequences, which it
    writes with a printable character for each byte, and those of added tokens, which
    are found in a text before it is split."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    contents = json.loads(tokenizer_json)
    added = {t["content"]: t["id"] for t in contents.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in contents["model"]["vocab"].items() if t not in added}
    return ranks, added


class Packer:
    """Packs pieces as they come; ``add`` and ``close`` yield finished
    sequences."""

    def __init__(self, limits: Limits) -> None:
        self.limits = np.array(limits, np.float64)
        self.waiting: list[Piece] = []

    def add(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        self.waiting += pieces
        yield from self._pack(self.limits[0])

    def close(self) -> Iterator[list[Piece]]:
        yield from self._pack(1)

    def _pack(self, least: float) -> Iterator[list[Piece]]:
        """Sequences while at least ``least`` tokens wait."""
        pieces = self.waiting
        needs = np.array([[len(p.ids), 1, len(p.ids) - p.quiet] for p in pieces], np.float64).reshape(-1, 3)
        total = needs[:, 0].sum()
        while total >= least and total > 0:
            room, sequence = self.limits.copy(), []
            while room[0] > 0 and room[1] > 0 and total > 0:
                fits = (needs <= room).all(axis=1) & (needs[:, 0] > 0)
                value = np.where(fits, (needs / self.limits) @ (room / self.limits), -1.0)
                at = int(value.argmax())
                if not fits[at]:
                    at = int(needs[:, 0].argmax())
                    piece = pieces[at]
                    length = int(min(room[0], piece.quiet + room[2], len(piece.ids)))
                    if length == 0:
                        break
                    piece, pieces[at] = piece.cut(length)
                else:
                    piece = pieces[at]
                    pieces[at] = piece.cut(len(piece.ids))[1]
                left = pieces[at]
                needs[at] = len(left.ids), 1, len(left.ids) - left.quiet
                used = np.array([len(piece.ids), 1, len(piece.ids) - piece.quiet])
                room -= used
                total -= used[0]
                sequence.append(piece)
            yield sequence
        self.waiting = [p for p in pieces if len(p.ids)]


SCHEMA = "doc_id long, start long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The pieces of all packed sequences.

    ``tokenizer`` is a byte-level BPE vocabulary file, read here. Each row's
    ``text``, after its ``prompt`` if such a column is named, is tokenised and
    ends with the end token. The file's added tokens, such as ``<|endoftext|>``, get
    their own ids wherever a text holds them. Prompts bear no loss. Null counts as empty, so every row has at least one token, and
    repeated rows are separate examples.

    Returns ``doc_id, start`` (tokens of the example before the piece), ``ids``
    (little-endian unsigned 32-bit numbers), ``loss_tokens, doc_tokens,
    sequence_id, offset`` (in the sequence). Only the last sequence of a
    partition is short, unless a limit other than tokens fills one.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = read_vocabulary(vocabulary)
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        end = np.array([END_ID], np.uint32)
        packer = Packer(limits)
        number = TaskContext.get().partitionId() << 32

        @cache
        def slower() -> tokenizers.Tokenizer:
            return tokenizers.Tokenizer.from_str(vocabulary)

        def encode(words: str | None) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(words or "", allowed_special="all")
            except ValueError:  # hundreds of thousands of white space characters in a row
                return np.array(slower().encode(words, add_special_tokens=False).ids, np.uint32)

        def example(row_id: int | None, body: str | None, before: str | None) -> Piece:
            quiet = encode(before)
            ids = np.concatenate([quiet, encode(body), end]).astype("<u4")
            return Piece(row_id, 0, ids, len(quiet), len(ids))

        def table(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, p.ids.tobytes(), len(p.ids) - p.quiet, p.doc_tokens, number, offset))
                    offset += len(p.ids)
                number += 1
            if rows:
                types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in SCHEMA.split(", ")]
                )

        for whole in batches:
            for row in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(row, ROWS_AT_ONCE)
                yield from table(packer.add([example(*r) for r in zip(*[c.to_pylist() for c in batch.columns])]))
        yield from table(packer.close())

    before = F.col(prompt) if prompt else F.lit(None)
    return docs.select(F.col(doc_id).cast("long"), F.col(text), before.cast("string")).toDF("doc_id", "text", "prompt").mapInArrow(
        pack, SCHEMA
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with a checksum
    of its ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, TOKENIZER_FILE)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens",
    )


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_input(spark, root, "documents"))
