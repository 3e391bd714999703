"""Sets of values from a small fixed list, held as bits of a few long columns.

Sets of a group are joined with ``bit_or`` in a hash aggregate, without a row per value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 63


class BitSet:
    """Columns ``<name>_0``, ``<name>_1``, ... that hold which of ``values`` are present."""

    def __init__(self, name: str, values: Sequence):
        self.place = {value: divmod(i, WORD_BITS) for i, value in enumerate(values)}
        self.columns = [f"{name}_{i}" for i in range(-(-len(values) // WORD_BITS) or 1)]

    @classmethod
    def of_column(cls, name: str, lookup: DataFrame, column: str) -> BitSet:
        """A set over the distinct values of a lookup table's column."""
        return cls(name, sorted(r[0] for r in lookup.select(column).where(F.col(column).isNotNull()).distinct().collect()))

    def masks(self, values: Sequence) -> list[int]:
        """The words that hold exactly ``values``."""
        words = [0] * len(self.columns)
        for value in set(values) & set(self.place):
            word, bit = self.place[value]
            words[word] |= 1 << bit
        return words

    def from_value(self, value: Column) -> list[Column]:
        """Words that hold the one ``value`` of a row."""
        return [
            reduce(lambda otherwise, v: F.when(value == F.lit(v[0]), F.lit(1 << v[1][1])).otherwise(otherwise),
                   [p for p in self.place.items() if p[1][0] == word], F.lit(0)).cast("bigint").alias(name)
            for word, name in enumerate(self.columns)]

    def union(self) -> list[Column]:
        """Aggregates that join the sets of a group; a null set is empty."""
        return [F.coalesce(F.bit_or(c), F.lit(0)).cast("bigint").alias(c) for c in self.columns]

    def has(self, value) -> Column:
        word, bit = self.place[value]
        return F.getbit(self.columns[word], F.lit(bit)) == 1

    def count(self) -> Column:
        return reduce(add, (F.bit_count(c).cast("bigint") for c in self.columns))

    def sum(self, weight: Callable[[object], float]) -> Column:
        """Sum of ``weight(value)`` over the values present."""
        terms = [F.when(self.has(value), F.lit(weight(value))).otherwise(F.lit(type(weight(value))(0))) for value in self.place if weight(value)]
        return reduce(add, terms) if terms else F.lit(0)

    def values(self) -> Column:
        """An array of the values present."""
        if not self.place:
            return F.array()
        return F.array_compact(F.array(*(F.when(self.has(value), F.lit(value)) for value in self.place)))

    def without_outranked(self, lower: dict) -> list[Column]:
        """The words without the values that another value present outranks; ``lower`` maps a value to those below it."""
        ranked = {value: self.masks(below) for value, below in lower.items() if value in self.place}
        out = []
        for i, name in enumerate(self.columns):
            gone = [F.when(self.has(value), F.lit(masks[i])).otherwise(F.lit(0)) for value, masks in ranked.items() if masks[i]]
            out.append((F.col(name).bitwiseAND(F.bitwise_not(reduce(lambda a, b: a.bitwiseOR(b), gone).cast("bigint"))) if gone else F.col(name)).alias(name))
        return out
