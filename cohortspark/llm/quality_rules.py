"""Rule ledger: every quality rule is evaluated once per document and stored as one failure bit.

The ledger keeps the measurements beside the bits, so a policy (a named, versioned choice of rules)
is a bit mask applied later, and the effect of leaving a rule out is counted from the bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_arrays import Texts, covered, per_text, repeats, run_hashes, slices, window_hashes
from cohortspark.llm.text_arrays import _BYTE_CODES as BYTE_CODES

REPEAT_WINDOW = 3

#: Rules in the order of their bits.  A condition holds when a document fails the rule.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document passes when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
WEB_TEXT = Policy("web_text", 1, tuple(RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts(column)
    words = texts.word_hashes()
    data, n = texts.data, len(texts)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, texts.starts, 1)
    np.subtract.at(inside, texts.ends, 1)
    inside = np.cumsum(inside)[:-1] > 0

    windows, at = window_hashes(words, texts.first, REPEAT_WINDOW)
    several, _ = repeats(windows, np.searchsorted(texts.first[1:], at, side="right"))
    repeated = covered(len(words), at[several], REPEAT_WINDOW)

    # A line ends at a newline or at the end of its text; only lines with a word count.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 10))
    used = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[used], ends[used]
    owner = np.searchsorted(texts.offsets[1:], starts, side="right")
    _, later = repeats(run_hashes(BYTE_CODES[data], starts, ends), owner)

    return {
        "n_words": np.diff(texts.first),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), texts.offsets),
        "n_lines": np.bincount(owner, minlength=n),
        "n_dup_lines": np.bincount(owner[later], minlength=n),
        "n_repeat_words": per_text(repeated, texts.first),
        "n_capitals": per_text((data >= 65) & (data <= 90), texts.offsets),
    }


def _measured(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts():
            for batch in batches:
                row = batch.column(0)
                yield pa.RecordBatch.from_arrays([row, row.field(text_col)], ["row", "text"])

        for batch in slices(texts(), "text"):
            measures = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(measures[m].astype(np.int64)) for m in MEASURES)], ["row", *MEASURES]
            )

    return run


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: its columns in the struct ``row``, the measurements, and ``failures``.

    ``failures`` has one bit per rule.  A null text measures like an empty one: no words, so it
    fails ``few_words``.  The input's own columns stay inside ``row`` and so cannot clash with the
    measurements.  Repeated rows are judged one by one; an empty table gives an empty ledger.
    """
    rows = docs.select(F.struct("*").alias("row"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    measured = rows.mapInArrow(_measured(text_col), schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: Policy):
    """Column that is true where a ledger row fails no rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def apply_policy(docs: DataFrame, policy: Policy = WEB_TEXT, text_col: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with their own columns only."""
    return rule_ledger(docs, text_col).filter(passes(policy)).select("row.*")


def rule_ablation(ledger: DataFrame, policy: Policy = WEB_TEXT) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule removes."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, r in enumerate(RULES) if r in policy.rules))).alias("r")
    return (
        counts.select("failed", "count", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_only_this"),
        )
    )
