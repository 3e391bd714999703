"""Winnowing fingerprints of texts, built from Spark's own functions.

Every run of ``K`` words gets a hash; of each ``WINDOW`` neighbouring hashes the smallest is kept,
the rightmost one when several are equal.  Any passage of at least ``K + WINDOW - 1`` words that two
texts share therefore leaves a common mark in both, and each mark keeps its position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 4
WINDOW = 8

# A mark is one long: the hash in the high 36 bits and, below it, how far the position is from the
# largest possible one, so that the smallest long is the smallest hash at its rightmost position.
POSITION_BITS = 27
LAST = (1 << POSITION_BITS) - 1


def marks(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """The selected marks of a text in text order; a text of fewer than ``k`` words has one mark.

    Null, empty and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        mark = lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.slice(h, i, k)), POSITION_BITS + 1),
                                     POSITION_BITS).bitwiseOR(F.lit(LAST) - i)
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - k + 1, F.lit(1))), mark))

    def smallest(g: Column) -> Column:
        return F.when(F.size(g) == 0, g).otherwise(F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(g) - window + 1, F.lit(1))),
                        lambda i: F.array_min(F.slice(g, i, window)))))

    return _let(_let(hashes, grams), smallest)


def _let(value: Column, body) -> Column:
    """Bind ``value`` once for ``body``, so that Spark does not compute it at every mention."""
    return F.element_at(F.transform(F.array(value), body), 1)


def mark_hashes(found: Column) -> Column:
    """The distinct hashes of marks, without positions."""
    return F.array_distinct(F.transform(found, lambda m: F.shiftright(m, POSITION_BITS)))


def mark_positions(found: Column) -> Column:
    """The word position, from 0, at which each mark's run of words starts."""
    return F.transform(found, lambda m: F.lit(LAST - 1) - m.bitwiseAND(F.lit(LAST)))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in text order."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), "-")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        shared / (F.size(a) + F.size(b) - shared))
