"""Join helpers: null-safe keys and broadcasts guarded by a row-count check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped to every executor instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Larger tables are returned as they are, so the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Join where a null key matches a null key, keeping the left key columns only.

    ``keys`` is a list of shared names or a mapping from left name to right name.
    """
    pairs = list(keys.items()) if isinstance(keys, dict) else [(k, k) for k in keys]
    renamed = right
    cond = None
    for i, (lk, rk) in enumerate(pairs):
        tmp = f"__key{i}"
        renamed = renamed.withColumnRenamed(rk, tmp)
        term = left[lk].eqNullSafe(renamed[tmp])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        for i, (lk, _) in enumerate(pairs):
            joined = joined.withColumn(lk, F.coalesce(left[lk], F.col(f"__key{i}")))
    return joined.drop(*[f"__key{i}" for i in range(len(pairs))])
