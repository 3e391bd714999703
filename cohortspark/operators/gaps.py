"""Median gender gaps within subgroups: by specialty, by calendar year and across hybrid blends.

Each is one set of quantiles over a long table whose grouping keys carry the subgroup, so the same
pass serves every subgroup, outcome and blend share, and a large subgroup is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.operators.quantiles import exact_quantiles, group_quantile_gaps, long_outcomes

# Hybrid blends of the sweep: each pairs fee-for-service pay with one risk-adjusted capitation.
HYBRID_BASES = [("charl", "cap_salary_ra_charl"), ("hcc", "cap_salary_ra_hcc")]


def _fill_counts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "slope": F.when(F.col("n0").isNotNull() & F.col("n1").isNotNull(), F.col("slope")),
            "n0": F.coalesce(F.col("n0"), F.lit(0)).cast("bigint"),
            "n1": F.coalesce(F.col("n1"), F.lit(0)).cast("bigint"),
        }
    )


def pay_gap_by_specialty(pay: DataFrame, outcomes: Sequence[str] = DEFAULT.pay_outcomes) -> DataFrame:
    """Per specialty and pay model: group 0 median (intercept), group 1 minus group 0 (slope), n0, n1."""
    rows = pay.where(F.col("spec").isNotNull())
    gaps = group_quantile_gaps(long_outcomes(rows, outcomes, keep=["spec"]), ["spec", "outcome"], [0.5])
    names = F.array(*[F.lit(o) for o in outcomes])
    skeleton = rows.select("spec").distinct().select("spec", F.explode(names).alias("outcome"))
    j = skeleton.join(gaps.drop("tau"), ["spec", "outcome"], "left")
    return _fill_counts(j).select(
        "spec", "outcome", F.col("intercept").cast("double"), F.col("slope").cast("double"), "n0", "n1"
    )


def revenue_gap_by_year(annual: DataFrame, limit: int = DEFAULT.volume_limit) -> DataFrame:
    """Per year: median gross revenue of group 0 (male) and group 1 (female) provider-years, and the gap."""
    rows = annual.where(
        F.col("enc_year").isNotNull()
        & (F.col("encounters") > limit)
        & F.col("gross_rev").isNotNull()
        & F.col("prov_gdr").isNotNull()
    )
    per = rows.select("enc_year", F.col("prov_gdr").cast("int").alias("g"), F.col("gross_rev").cast("double").alias("value"))
    agg = per.groupBy("enc_year").agg(
        F.count_if(F.col("g") == 0).cast("bigint").alias("n0"),
        F.count_if(F.col("g") == 1).cast("bigint").alias("n1"),
    )
    m = exact_quantiles(per, ["enc_year", "g"], [0.5]).groupBy("enc_year").agg(
        F.max(F.when(F.col("g") == 0, F.col("q0"))).alias("median_m"),
        F.max(F.when(F.col("g") == 1, F.col("q0"))).alias("median_f"),
    )
    j = agg.join(m, "enc_year", "left")
    return j.select(
        F.col("enc_year").cast("int"), "median_m", "median_f",
        (F.col("median_f") - F.col("median_m")).alias("gap"), "n0", "n1",
    )


def hybrid_share_sweep(pay: DataFrame, steps: int = 10, config: StudyConfig = DEFAULT) -> DataFrame:
    """Median gap of each hybrid blend for fee-for-service shares 0, 1/steps, ..., 1."""
    shares = [i / steps for i in range(steps + 1)]
    blends = F.array(
        *[
            F.struct(
                F.lit(s).alias("ffs_share"),
                F.lit(model).alias("model"),
                (F.lit(s) * F.col("ffs_salary") + F.lit(round(1 - s, 12)) * F.col(base)).cast("double").alias("value"),
            )
            for s in shares
            for model, base in HYBRID_BASES
        ]
    )
    long = pay.select(F.col("prov_gdr").cast("int").alias("g"), F.explode(blends).alias("b")).select(
        "g", "b.ffs_share", "b.model", "b.value"
    ).where(F.col("g").isNotNull() & F.col("value").isNotNull())
    gaps = group_quantile_gaps(long, ["ffs_share", "model"], [0.5])
    skeleton = pay.sparkSession.createDataFrame(
        [(s, m) for s in shares for m, _ in HYBRID_BASES], "ffs_share double, model string"
    )
    j = skeleton.join(gaps.drop("tau"), ["ffs_share", "model"], "left")
    return _fill_counts(j).select(
        "ffs_share", "model", F.col("intercept").cast("double"), F.col("slope").cast("double"), "n0", "n1"
    )
