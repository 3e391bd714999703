"""Quantile gaps between provider groups.

A quantile regression of an outcome on one 0/1 regressor splits by group: the intercept is the
tau-quantile of group 0 and the slope the difference of the groups' tau-quantiles.  The
tau-quantile of n values is the ceil(n * tau)-th smallest (the lower end where the minimiser is
not unique).  All outcomes are unpivoted into one long table, reduced to one row per distinct value,
and running counts (or weights) over the sorted values find every wanted rank.  A group of any size
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT
from cohortspark.functions.running import running_totals
from cohortspark.functions.stats import nan_to_null, norm_pdf, norm_ppf, t_quantile_udf, t_two_sided_udf


def long_outcomes(
    df: DataFrame,
    outcomes: Sequence[str],
    group: str = "prov_gdr",
    keep: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot outcome columns to (outcome, g, value), dropping null values and groups."""
    w = [F.col(weight).cast("double").alias("w")] if weight else []
    melted = df.select(
        *[F.col(k) for k in keep],
        F.col(group).cast("int").alias("g"),
        *w,
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in outcomes])
        ).alias("o"),
    )
    return melted.select(*keep, "g", *(["w"] if weight else []), "o.outcome", "o.value").where(
        F.col("value").isNotNull() & F.col("g").isNotNull()
    )


def exact_quantiles(long: DataFrame, keys: Sequence[str], taus: Sequence[float]) -> DataFrame:
    """Per ``keys`` the row count ``n`` and ``q0``, ``q1``, ...: the ceil(n * tau)-th smallest ``value`` for each tau."""
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, keys, "value", ["n"])
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.min(F.when(F.col("n_upto") >= F.ceil(F.col("n_all") * F.lit(float(t))), F.col("value"))).alias(f"q{i}") for i, t in enumerate(taus)))


def approx_quantiles(long: DataFrame, keys: Sequence[str], taus: Sequence[float], accuracy: int) -> DataFrame:
    """As ``exact_quantiles``, from sketches whose rank error is at most n / ``accuracy``."""
    return long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile_approx("value", t, accuracy).alias(f"q{i}") for i, t in enumerate(taus)))


def _skeleton(spark: SparkSession, outcomes: Sequence[str], taus: Sequence[float]) -> DataFrame:
    pairs = [(o, float(t)) for o in outcomes for t in taus]
    return spark.createDataFrame(pairs, "outcome string, tau double")


def group_quantile_gaps(
    long: DataFrame,
    keys: Sequence[str],
    taus: Sequence[float],
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per ``keys`` and tau: intercept (group 0 quantile), slope (group 1 minus group 0), n0, n1."""
    by = [*keys, "g"]
    per_group = approx_quantiles(long, by, taus, approx_accuracy) if approx_accuracy else exact_quantiles(long, by, taus)
    g0 = per_group.where(F.col("g") == 0).drop("g")
    g1 = per_group.where(F.col("g") == 1).drop("g")
    g0 = g0.select(*keys, F.col("n").alias("n0"), *[F.col(f"q{i}").alias(f"a{i}") for i in range(len(taus))])
    g1 = g1.select(*keys, F.col("n").alias("n1"), *[F.col(f"q{i}").alias(f"b{i}") for i in range(len(taus))])
    both = g0.join(g1, list(keys), "full")
    rows = both.select(
        *keys,
        "n0",
        "n1",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(t)).alias("tau"),
                        F.col(f"a{i}").cast("double").alias("intercept"),
                        (F.col(f"b{i}") - F.col(f"a{i}")).cast("double").alias("slope"),
                    )
                    for i, t in enumerate(taus)
                ]
            )
        ).alias("r"),
    )
    return rows.select(*keys, "r.tau", "r.intercept", "r.slope", "n0", "n1")


def quantile_gap_grid(
    df: DataFrame,
    outcomes: Sequence[str] = DEFAULT.pay_outcomes,
    taus: Sequence[float] = DEFAULT.taus,
    group: str = "prov_gdr",
    approx_accuracy: int | None = None,
) -> DataFrame:
    """One row per outcome and tau, including outcomes without any usable row."""
    gaps = group_quantile_gaps(long_outcomes(df, outcomes, group), ["outcome"], taus, approx_accuracy)
    skel = _skeleton(df.sparkSession, outcomes, taus)
    j = skel.join(gaps, ["outcome", "tau"], "left")
    return j.select(
        "outcome",
        "tau",
        "intercept",
        F.when(F.col("n0").isNotNull() & F.col("n1").isNotNull(), F.col("slope")).alias("slope"),
        F.coalesce(F.col("n0"), F.lit(0)).cast("bigint").alias("n0"),
        F.coalesce(F.col("n1"), F.lit(0)).cast("bigint").alias("n1"),
    )


def weighted_quantile_gap_grid(
    df: DataFrame,
    weight: str = "weight",
    outcomes: Sequence[str] = DEFAULT.pay_outcomes,
    taus: Sequence[float] = DEFAULT.taus,
    group: str = "prov_gdr",
) -> DataFrame:
    """Weighted quantiles: the smallest value whose cumulative group weight reaches tau of the total."""
    long = long_outcomes(df, outcomes, group, weight=weight)
    per_value = long.groupBy("outcome", "g", "value").agg(F.sum("w").alias("wv"))
    per_group = running_totals(per_value, ["outcome", "g"], "value", ["wv"]).groupBy("outcome", "g").agg(
        F.first("wv_all").alias("tw"),
        *[
            F.min(F.when(F.col("wv_upto") >= F.lit(float(t)) * F.col("wv_all") * F.lit(1 - 1e-12), F.col("value"))).alias(f"q{i}")
            for i, t in enumerate(taus)
        ],
    )
    g0 = per_group.where("g = 0").select("outcome", F.col("tw").alias("w0"), *[F.col(f"q{i}").alias(f"a{i}") for i in range(len(taus))])
    g1 = per_group.where("g = 1").select("outcome", F.col("tw").alias("w1"), *[F.col(f"q{i}").alias(f"b{i}") for i in range(len(taus))])
    both = _skeleton(df.sparkSession, outcomes, [0.0]).select("outcome").join(g0, "outcome", "left").join(g1, "outcome", "left")
    rows = both.select(
        "outcome",
        "w0",
        "w1",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(t)).alias("tau"),
                        F.col(f"a{i}").alias("intercept"),
                        (F.col(f"b{i}") - F.col(f"a{i}")).alias("slope"),
                    )
                    for i, t in enumerate(taus)
                ]
            )
        ).alias("r"),
    )
    return rows.select(
        "outcome", "r.tau", F.col("r.intercept").cast("double").alias("intercept"),
        F.col("r.slope").cast("double").alias("slope"),
        F.coalesce(F.col("w0"), F.lit(0.0)).cast("double").alias("w0"),
        F.coalesce(F.col("w1"), F.lit(0.0)).cast("double").alias("w1"),
    )


def hall_sheather_bandwidth(n: Column, tau: float, level: float = 0.95) -> Column:
    """Hall-Sheather bandwidth for the sparsity estimate at ``tau``, halved until tau +/- h fits."""
    z = norm_ppf(tau)
    za = norm_ppf(1 - (1 - level) / 2)
    c = za ** (2.0 / 3.0) * (1.5 * norm_pdf(z) ** 2 / (2 * z * z + 1)) ** (1.0 / 3.0)
    h0 = F.pow(n.cast("double"), F.lit(-1.0 / 3.0)) * F.lit(c)
    limit = min(tau, 1 - tau)
    # Smallest number of halvings m with h0 / 2^m strictly below the distance to 0 and 1.
    m = F.greatest(F.lit(0.0), F.floor(F.log2(h0 / F.lit(limit))) + 1)
    return h0 / F.pow(F.lit(2.0), m)


def quantile_gap_inference(
    df: DataFrame,
    outcomes: Sequence[str] = DEFAULT.pay_outcomes,
    taus: Sequence[float] = DEFAULT.taus,
    group: str = "prov_gdr",
    level: float = 0.95,
) -> DataFrame:
    """Estimates, sandwich standard errors, t tests and intervals for intercept and slope."""
    long = long_outcomes(df, outcomes, group)
    counts = long.groupBy("outcome", "g").agg(F.count(F.lit(1)).alias("ng"))
    n0 = counts.where("g = 0").select("outcome", F.col("ng").alias("n0"))
    n1 = counts.where("g = 1").select("outcome", F.col("ng").alias("n1"))
    sizes = n0.join(n1, "outcome", "full").fillna(0, ["n0", "n1"])
    per_tau = None
    for t in taus:
        part = sizes.withColumn("tau", F.lit(float(t))).withColumn(
            "h", hall_sheather_bandwidth(F.col("n0") + F.col("n1"), t, level)
        )
        per_tau = part if per_tau is None else per_tau.unionByName(part)
    # Ranks requested per group: tau, tau - h and tau + h.
    req = per_tau.select(
        "outcome", "tau", "h",
        F.explode(F.array(F.struct(F.lit(0).alias("g"), F.col("n0").alias("ng")), F.struct(F.lit(1).alias("g"), F.col("n1").alias("ng")))).alias("s"),
    ).select("outcome", "tau", "h", "s.g", "s.ng")
    req = req.where(F.col("ng") > 0).select(
        "outcome", "tau", "g", "ng", "h",
        F.greatest(F.lit(1), F.ceil(F.col("ng") * F.col("tau"))).alias("r_mid"),
        F.greatest(F.lit(1), F.ceil(F.col("ng") * (F.col("tau") - F.col("h")))).alias("r_lo"),
        F.greatest(F.lit(1), F.ceil(F.col("ng") * (F.col("tau") + F.col("h")))).alias("r_hi"),
    )
    ranks = req.select("outcome", "tau", "g", F.explode(F.array("r_mid", "r_lo", "r_hi")).alias("rank")).distinct()
    counts = long.groupBy("outcome", "g", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["outcome", "g"], "value", ["n"]).withColumnsRenamed({"outcome": "of", "g": "of_g"})
    # Three ranks per outcome, tau and group, whatever the number of rows.
    asked = (F.col("of") == F.col("outcome")) & (F.col("of_g") == F.col("g")) & F.col("rank").between(F.col("n_upto") - F.col("n") + 1, F.col("n_upto"))
    at = ranked.join(F.broadcast(ranks), asked).groupBy("outcome", "tau", "g").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    vals = req.join(at, ["outcome", "tau", "g"]).withColumns({q: F.col("at")[F.col(r)] for q, r in (("q", "r_mid"), ("q_lo", "r_lo"), ("q_hi", "r_hi"))})
    vals = vals.withColumn(
        "v", F.col("tau") * (1 - F.col("tau")) / F.col("ng") * F.pow((F.col("q_hi") - F.col("q_lo")) / (2 * F.col("h")), 2)
    )
    a = vals.where("g = 0").select("outcome", "tau", F.col("q").alias("q0"), F.col("v").alias("v0"))
    b = vals.where("g = 1").select("outcome", "tau", F.col("q").alias("q1"), F.col("v").alias("v1"))
    skel = per_tau.select("outcome", "tau", (F.col("n0") + F.col("n1")).alias("n"))
    full = _skeleton(df.sparkSession, outcomes, taus).join(skel, ["outcome", "tau"], "left")
    full = full.join(a, ["outcome", "tau"], "left").join(b, ["outcome", "tau"], "left")
    terms = full.select(
        "outcome", "tau", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), F.col("q0").alias("estimate"), F.sqrt("v0").alias("se")),
                F.struct(F.lit("slope").alias("term"), (F.col("q1") - F.col("q0")).alias("estimate"), F.sqrt(F.col("v0") + F.col("v1")).alias("se")),
            )
        ).alias("x"),
    ).select("outcome", "tau", "n", "x.term", F.col("x.estimate").cast("double").alias("estimate"), F.col("x.se").cast("double").alias("se"))
    df2 = (F.col("n") - 2).cast("double")
    t = F.when(F.col("se") != 0, F.col("estimate") / F.col("se"))
    crit = nan_to_null(t_quantile_udf(F.lit(1 - (1 - level) / 2), df2))
    out = terms.withColumn("t", t).withColumn("crit", crit)
    return out.select(
        "outcome", "tau", "term", "estimate", "se",
        F.col("t").cast("double").alias("t"),
        nan_to_null(t_two_sided_udf(F.col("t"), df2)).cast("double").alias("p"),
        (F.col("estimate") - F.col("crit") * F.col("se")).cast("double").alias("ci_low"),
        (F.col("estimate") + F.col("crit") * F.col("se")).cast("double").alias("ci_high"),
        F.col("n").cast("bigint").alias("n"),
    )
