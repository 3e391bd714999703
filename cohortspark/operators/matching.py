"""Coarsened exact matching of treated (prov_gdr 1) and control (prov_gdr 0) providers.

Numeric covariates are cut into equal-width bins whose count follows Sturges' rule; categorical
covariates match exactly.  A stratum is a tuple of bins and categories; strata holding both
groups are kept whole (no pairing) and control rows get weights that rebalance them.  Strata
counts are one grouped aggregation joined back, so no stratum is gathered into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_null_safe

NUMERIC_COVARIATES = ["yrs_prac", "encounters"]
EXACT_COVARIATES = ["spec", "practiceid"]


def sturges_bins(n: int) -> int:
    """Number of bins by Sturges' rule, ceil(log2(n) + 1)."""
    return int(math.ceil(math.log2(n) + 1)) if n > 0 else 1


def coarsen(df: DataFrame, columns: Sequence[str], n_bins: int | None = None) -> DataFrame:
    """Add ``<column>_bin``: left-closed equal-width bins from 1 to k, the maximum in bin k."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
        *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns],
    ).first()
    k = n_bins or sturges_bins(stats["n"])
    out = df
    for c in columns:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            b = F.when(x.isNotNull(), F.lit(1))
        else:
            width = (hi - lo) / k
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(k))
        out = out.withColumn(f"{c}_bin", b.cast("int"))
    return out


def cem_match(
    coarsened: DataFrame,
    group: str = "prov_gdr",
    numeric: Sequence[str] = NUMERIC_COVARIATES,
    exact: Sequence[str] = EXACT_COVARIATES,
) -> DataFrame:
    """Keep rows of strata holding both groups; add ``stratum`` and matching ``weight``.

    Treated rows weigh 1; a control row weighs (treated / controls in its stratum) times
    (matched controls / matched treated), so control weights sum to the matched control count.
    """
    keys = [f"{c}_bin" for c in numeric] + list(exact)
    g = F.col(group)
    strata = coarsened.groupBy(*keys).agg(
        F.count_if(g == 1).alias("__t"), F.count_if(g == 0).alias("__c")
    ).where((F.col("__t") > 0) & (F.col("__c") > 0))
    totals = strata.agg(F.sum("__t").alias("t"), F.sum("__c").alias("c")).first()
    big_t = totals["t"] or 0
    big_c = totals["c"] or 0
    strata = strata.withColumn("stratum", F.xxhash64(*keys, *(F.col(k).isNull() for k in keys)))
    kept = join_null_safe(coarsened.where(g.isin(0, 1)), strata, keys, "inner")
    ratio = float(big_c) / float(big_t) if big_t else None
    weight = F.when(g == 1, F.lit(1.0)).otherwise(
        (F.col("__t").cast("double") / F.col("__c").cast("double")) * F.lit(ratio)
    )
    return kept.withColumn("weight", weight.cast("double")).drop("__t", "__c")


def usable_rows(df: DataFrame, group: str = "prov_gdr", exact: Sequence[str] = EXACT_COVARIATES) -> DataFrame:
    """Rows that can enter matching: group and exact covariates all present."""
    cond = F.col(group).isNotNull()
    for c in exact:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def match_rows(df: DataFrame, group: str = "prov_gdr") -> DataFrame:
    """Coarsen the usable rows and return the matched ones with stratum and weight."""
    return cem_match(coarsen(usable_rows(df, group), NUMERIC_COVARIATES), group)


def match_counts(coarsened: DataFrame, matched: DataFrame, group: str = "prov_gdr") -> DataFrame:
    """Per group: rows available, matched, unmatched and the effective matched sample size."""
    all_rows = coarsened.groupBy(group).agg(F.count(F.lit(1)).alias("all_rows"))
    m = matched.groupBy(group).agg(
        F.count(F.lit(1)).alias("matched"),
        F.sum("weight").alias("sw"),
        F.sum(F.col("weight") * F.col("weight")).alias("sw2"),
    )
    groups = coarsened.sparkSession.range(2).select(F.col("id").cast("int").alias(group))
    j = groups.join(all_rows, group, "left").join(m, group, "left")
    matched_n = F.coalesce(F.col("matched"), F.lit(0))
    return j.select(
        F.col(group).cast("int").alias(group),
        F.coalesce(F.col("all_rows"), F.lit(0)).cast("bigint").alias("all_rows"),
        matched_n.cast("bigint").alias("matched"),
        (F.coalesce(F.col("all_rows"), F.lit(0)) - matched_n).cast("bigint").alias("unmatched"),
        F.try_divide(F.col("sw") * F.col("sw"), F.col("sw2")).cast("double").alias("ess"),
    )
