"""Hashes of words for whole Arrow batches of texts at once.

The work on every byte is done by numpy; nothing loops over words. Words and
letter case are as in ``voltlake.llm.text``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text worked on at once; arrays take about 40 times as much.
CHUNK_BYTES = 1 << 18


class Words(NamedTuple):
    """Words of some texts: ``hashes`` and ``stems`` (of the first letters) in
    order; text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``."""

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing step in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random number per byte; A-Z as a-z, white space 0."""
    byte = np.arange(256)
    byte[65:91] += 32
    values = mix((byte.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    values[_blanks()] = 0
    return values


def _blanks() -> np.ndarray:
    byte = np.arange(256)
    return ((byte >= 9) & (byte <= 13)) | (byte == 32)


def hash_words(data: np.ndarray, offsets: np.ndarray, stem_letters: int = 0) -> Words:
    """Words of the UTF-8 texts ``data[offsets[i]:offsets[i + 1]]``.

    A word's hash is a polynomial of its bytes' random values, mixed. Stems
    cover the first ``stem_letters`` characters (0: no stems).
    """
    base = np.uint64(0x5851F42D4C957F2D)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    word = ~_blanks()[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = word[begins]
    at = np.flatnonzero(first)
    if not len(at):
        return Words(np.empty(0, np.uint64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    powers = np.multiply.accumulate(np.full(len(data), base))
    back = np.multiply.accumulate(np.full(len(data), inverse))[at]
    values = _byte_values()[data] * powers
    hashes = mix(np.add.reduceat(values, at) * back)
    stems = np.empty(0, np.uint64)
    if stem_letters:
        letters = np.cumsum((data & 0xC0) != 0x80)
        lengths = np.diff(np.append(at, len(data)))
        in_word = letters[at[0]:] - np.repeat(letters[at] - 1, lengths)
        values[at[0]:][in_word > stem_letters] = 0
        stems = mix(np.add.reduceat(values, at) * back + np.uint64(1))
    return Words(hashes, stems, np.searchsorted(at, offsets))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``texts`` in runs of about ``limit`` bytes: first row, end row, bytes and
    offsets. A longer text is a run of its own. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words; a
    shorter text is one run, a text without words has none."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs += words.hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(words.starts[:-1], words.starts[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield mix(np.sum(words.hashes[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
