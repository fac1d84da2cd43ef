"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The high bits of the hash choose one of
256 bins and each bin keeps its smallest hash. An empty bin copies a filled one:
it looks at bins in an order of its own that is the same for all documents and
takes the first filled one, so equal bins stay equal (optimal densification).
Each bin stores the lowest four bits of its hash, mixed with its own number so that
copies in other bins agree independently: 128 bytes in all. Two unrelated bins
agree in one of sixteen cases; ``likeness`` corrects for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import ascii_lower, spare_name, words

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
PROBES = 6
KEPT_BITS = 4
_EMPTY = "array<bigint>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column) -> Column:
    """Hashes of the five-word shingles; a shorter text is one shingle."""
    hashed = F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        size = F.size(h)
        return F.when(size >= SHINGLE, F.transform(
            F.slice(h, F.lit(1), size - (SHINGLE - 1)),
            lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, SHINGLE)]),
        )).when(size > 0, F.array(F.xxhash64(h, size))).otherwise(F.array().cast(_EMPTY))

    return _let(hashed, windows)


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def _smallest(hashes: Column) -> Column:
    """One hash for each filled bin, in signed order."""
    return _let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))
    ))


def _spread(filled: Column) -> Column:
    """``BINS`` values: each bin's hash at its place, null where it is empty.

    Signed order starts with the upper half of the bins; so does the result.
    """
    def place(h: Column) -> Column:
        return F.pmod(_bin(h) + BINS // 2, F.lit(BINS)).cast("int")

    return F.flatten(F.concat(
        F.array(F.array_repeat(F.lit(None).cast("bigint"), place(F.get(filled, F.lit(0))))),
        F.transform(filled, lambda h, i: F.concat(F.array(h), F.array_repeat(
            F.lit(None).cast("bigint"),
            F.coalesce(place(F.get(filled, i + 1)), F.lit(BINS)) - place(h) - 1,
        ))),
    ))


def _densified(filled: Column) -> Column:
    """The bins' stored bits, with empty bins filled from others."""
    low = (1 << 32) - 1

    def fill(bins: Column) -> Column:
        def copied(i: Column) -> Column:
            tries = [F.get(bins, F.pmod(F.hash(i, F.lit(t)), F.lit(BINS))) for t in range(PROBES)]
            # After the first few places, the filled bin that comes first.
            by_order = F.array_min(F.transform(filled, lambda h: F.shiftleft(
                F.hash(i, _bin(h)).cast("long"), 32
            ).bitwiseOR(h.bitwiseAND(F.lit(low)))))
            return F.coalesce(*tries, by_order)

        return F.transform(bins, lambda h, i: F.hash(
            F.coalesce(h, copied(i)).bitwiseAND(F.lit(low)), i
        ).bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))

    return _let(_spread(filled), fill)


def fingerprint(text: Column) -> Column:
    """``text``'s fingerprint: 256 hexadecimal digits, one for each bin.

    Equal word sequences have equal fingerprints, whatever their white space or
    ASCII case. Null and texts without a word have an empty one.
    """
    digits = F.array(*[F.lit(d) for d in "0123456789abcdef"])
    return _let(_smallest(_shingles(text)), lambda filled: F.when(F.size(filled) == 0, F.lit("")).otherwise(
        F.array_join(F.transform(_densified(filled), lambda v: F.get(digits, v)), "")
    ))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, of two fingerprints.

    Two empty fingerprints are alike (1), an empty and another one are not (0).
    """
    chance = 1 / (1 << KEPT_BITS)
    agree = F.size(F.filter(
        F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))
    ))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (agree / BINS - chance) / (1 - chance))
    )


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` plus a column ``name``; an input column of that name is kept
    under its own name, and the new one gets an underscore more."""
    return docs.withColumn(spare_name(docs.columns, name), fingerprint(F.col(text)))
