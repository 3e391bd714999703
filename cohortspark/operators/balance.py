"""Covariate balance of a matched sample and the before/after cohort table.

Balance compares treated (group 1) and control (group 0) providers on each matching covariate:
weighted means, the standardised mean difference, the variance ratio and the distance between
the groups' weighted empirical CDFs.  Categorical covariates become one 0/1 indicator per level;
their statistics follow from per-level weight sums, so no indicator matrix is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.running import running_totals
from cohortspark.operators.describe import FEATURE_VARIABLES, chi_square_test, describe_categorical, stratified_report
from cohortspark.operators.matching import EXACT_COVARIATES, NUMERIC_COVARIATES

BALANCE_COLUMNS = ["sample", "covariate", "mean_t", "mean_c", "smd", "var_ratio", "ecdf_mean", "ecdf_max"]
COHORT_COLUMNS = ["sample", "variable", "level", "n_0", "mean_0", "sd_0", "n_1", "mean_1", "sd_1", "p"]


def _sample_rows(df: DataFrame, sample: str, group: str, weight: str | None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return df.where(F.col(group).isin(0, 1)).select(
        F.lit(sample).alias("sample"), F.col(group).cast("int").alias("g"), w.alias("w"),
        *NUMERIC_COVARIATES, *EXACT_COVARIATES,
    )


def _numeric_balance(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    long = rows.select(
        "sample", "g", "w",
        F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("x")) for c in numeric])).alias("v"),
    ).select("sample", "g", "w", "v.covariate", "v.x").where(F.col("x").isNotNull())
    # Weighted moments per sample, covariate and group.
    mom = long.groupBy("sample", "covariate", "g").agg(
        F.sum("w").alias("W"), F.sum(F.col("w") * F.col("w")).alias("W2"),
        F.sum(F.col("w") * F.col("x")).alias("WX"), F.sum(F.col("w") * F.col("x") * F.col("x")).alias("WXX"),
    )
    mean = F.col("WX") / F.col("W")
    var = F.try_divide(F.col("WXX") - F.col("WX") * F.col("WX") / F.col("W"), F.col("W") - F.col("W2") / F.col("W"))
    stats = mom.select("sample", "covariate", "g", mean.alias("m"), var.alias("v"))
    pivot = stats.groupBy("sample", "covariate").agg(
        F.max(F.when(F.col("g") == 1, F.col("m"))).alias("mean_t"), F.max(F.when(F.col("g") == 0, F.col("m"))).alias("mean_c"),
        F.max(F.when(F.col("g") == 1, F.col("v"))).alias("var_t"), F.max(F.when(F.col("g") == 0, F.col("v"))).alias("var_c"),
    )
    # ECDF distance: weight per distinct value and group, then running shares over the sorted values.
    per_x = long.groupBy("sample", "covariate", "x").agg(
        F.sum(F.when(F.col("g") == 1, F.col("w")).otherwise(0.0)).alias("wt"),
        F.sum(F.when(F.col("g") == 0, F.col("w")).otherwise(0.0)).alias("wc"),
    )
    shares = running_totals(per_x, ["sample", "covariate"], "x", ["wt", "wc"])
    diff = F.abs(F.try_divide("wt_upto", "wt_all") - F.try_divide("wc_upto", "wc_all"))
    ecdf = shares.groupBy("sample", "covariate").agg(F.avg(diff).alias("ecdf_mean"), F.max(diff).alias("ecdf_max"))
    return pivot.join(ecdf, ["sample", "covariate"], "left").select(
        "sample", "covariate", "mean_t", "mean_c", F.try_divide(F.col("var_t"), F.col("var_c")).alias("var_ratio"),
        "ecdf_mean", "ecdf_max",
    )


def _level_balance(rows: DataFrame, exact: Sequence[str], levels_from: str) -> DataFrame:
    long = rows.select(
        "sample", "g", "w",
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level")) for c in exact])).alias("v"),
    ).select("sample", "g", "w", "v.name", "v.level")
    per_level = long.where(F.col("level").isNotNull()).groupBy("sample", "name", "level").agg(
        F.sum(F.when(F.col("g") == 1, F.col("w")).otherwise(0.0)).alias("wt"),
        F.sum(F.when(F.col("g") == 0, F.col("w")).otherwise(0.0)).alias("wc"),
        F.count(F.lit(1)).alias("rows"),
    )
    size = rows.groupBy("sample").agg(
        F.sum(F.when(F.col("g") == 1, F.col("w")).otherwise(0.0)).alias("total_t"),
        F.sum(F.when(F.col("g") == 0, F.col("w")).otherwise(0.0)).alias("total_c"),
        F.count(F.lit(1)).alias("n"),
    )
    levels = long.where((F.col("sample") == levels_from) & F.col("level").isNotNull()).select("name", "level").distinct()
    grid = levels.crossJoin(size.select("sample", "total_t", "total_c", "n"))  # levels x samples: a handful of sample rows
    j = grid.join(per_level, ["sample", "name", "level"], "left").fillna(0.0, ["wt", "wc"]).fillna(0, ["rows"])
    p_t = F.try_divide(F.col("wt"), F.col("total_t"))
    p_c = F.try_divide(F.col("wc"), F.col("total_c"))
    # Distinct indicator values present in the sample: 1 when any row has the level, 0 when any lacks it.
    n_values = F.when(F.col("rows") > 0, 1).otherwise(0) + F.when(F.col("rows") < F.col("n"), 1).otherwise(0)
    d0 = F.abs(p_t - p_c)
    return j.select(
        "sample", F.concat(F.col("name"), F.lit("="), F.col("level")).alias("covariate"),
        p_t.alias("mean_t"), p_c.alias("mean_c"), F.lit(None).cast("double").alias("var_ratio"),
        F.when(F.col("rows") < F.col("n"), d0 / n_values).otherwise(F.lit(0.0)).alias("ecdf_mean"),
        F.when(F.col("rows") < F.col("n"), d0).otherwise(F.lit(0.0)).alias("ecdf_max"),
    )


def indicator_names(coarsened: DataFrame) -> DataFrame:
    """Names of the indicator covariates: one per level of every exact covariate."""
    levels = F.array(*(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in EXACT_COVARIATES))
    return coarsened.select(F.explode(levels).alias("covariate")).where("covariate IS NOT NULL").distinct()


def treated_sd(coarsened: DataFrame, group: str = "prov_gdr") -> DataFrame:
    """Sample SD ``s`` of every covariate among the treated rows; an indicator's follows from its level's share."""
    treated = coarsened.where(F.col(group) == 1)
    sd_num = treated.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("x")) for c in NUMERIC_COVARIATES])).alias("v")
    ).groupBy("v.covariate").agg(F.stddev_samp("v.x").alias("s"))
    n_t = treated.select(F.count(F.lit(1)).alias("n_t"))
    lv = treated.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level")) for c in EXACT_COVARIATES])).alias("v")
    ).where(F.col("v.level").isNotNull()).groupBy("v.name", "v.level").agg(F.count(F.lit(1)).alias("k"))
    p = F.col("k") / F.col("n_t")
    sd_lv = lv.crossJoin(n_t).select(  # n_t is a single row
        F.concat(F.col("name"), F.lit("="), F.col("level")).alias("covariate"),
        F.when(F.col("n_t") > 1, F.sqrt(p * (1 - p) * F.col("n_t") / (F.col("n_t") - 1))).alias("s"),
    )
    return sd_num.unionByName(sd_lv)


def match_balance(coarsened: DataFrame, matched: DataFrame, group: str = "prov_gdr") -> DataFrame:
    """Balance rows for sample 'all' (every coarsened row, weight 1) and 'matched' (matching weights).

    The standardised difference divides by the treated rows' sample SD in 'all', for both samples.
    """
    rows = _sample_rows(coarsened, "all", group, None).unionByName(_sample_rows(matched, "matched", group, "weight"))
    numeric = _numeric_balance(rows, NUMERIC_COVARIATES)
    levels = _level_balance(rows, EXACT_COVARIATES, "all")
    out = numeric.unionByName(levels)
    sd = treated_sd(coarsened, group)
    # Each covariate has its row in both samples, also where a sample is empty.
    named = coarsened.sparkSession.createDataFrame([(c,) for c in NUMERIC_COVARIATES], "covariate string")
    found = out.unionByName(named, allowMissingColumns=True).groupBy("covariate").agg(F.collect_list(F.struct(*out.columns)).alias("found"))
    found = found.select("covariate", "found", F.explode(F.array(F.lit("all"), F.lit("matched"))).alias("sample"))
    found = found.withColumn("row", F.get(F.filter("found", lambda r: r["sample"] == F.col("sample")), F.lit(0)))
    out = found.select("sample", "covariate", *(f"row.{c}" for c in out.columns if c not in ("sample", "covariate")))
    j = out.join(sd, "covariate", "left")
    smd = F.when(F.col("s") > 0, (F.col("mean_t") - F.col("mean_c")) / F.col("s"))
    return j.select(
        "sample", "covariate", F.col("mean_t").cast("double"), F.col("mean_c").cast("double"), smd.cast("double").alias("smd"),
        F.col("var_ratio").cast("double"), F.col("ecdf_mean").cast("double"), F.col("ecdf_max").cast("double"),
    )


def match_pair_distance(coarsened: DataFrame, matched: DataFrame, group: str = "prov_gdr") -> DataFrame:
    """Mean absolute difference of every covariate over all treated-control pairs of a stratum.

    The pairs are never built: over the sorted values of a stratum, running counts and sums of each
    group give every value's distance to the lower values of the other group.  ``std_pair_dist``
    divides by the treated rows' SD before matching.  Exact covariates agree within every pair.
    """
    t, c = F.count_if(F.col(group) == 1), F.count_if(F.col(group) == 0)
    cells = F.array(*(F.struct(F.lit(name).alias("covariate"), F.col(name).cast("double").alias("x")) for name in NUMERIC_COVARIATES))
    per_x = matched.select("stratum", group, F.explode(cells).alias("v")).where("v.x IS NOT NULL")
    per_x = per_x.groupBy("stratum", "v.covariate", "v.x").agg(t.cast("double").alias("nt"), c.cast("double").alias("nc"))
    per_x = per_x.withColumns({"st": F.col("nt") * F.col("x"), "sc": F.col("nc") * F.col("x")})
    runs = running_totals(per_x, ["stratum", "covariate"], "x", ["nt", "nc", "st", "sc"])

    def to_lower(own: str, other: str) -> Column:
        return F.col(f"n{own}") * (F.col("x") * F.col(f"n{other}_upto") - F.col(f"s{other}_upto"))

    strata = runs.groupBy("stratum", "covariate").agg(
        (F.first("nt_all") * F.first("nc_all")).alias("pairs"), F.sum(to_lower("t", "c") + to_lower("c", "t")).alias("distance"))
    numeric = strata.groupBy("covariate").agg(F.sum("pairs").cast("bigint").alias("pairs"), F.sum("distance").alias("distance"))
    every = matched.groupBy("stratum").agg((t * c).alias("pairs")).agg(F.sum("pairs").alias("every")).first()["every"] or 0
    exact = ~F.col("covariate").isin(NUMERIC_COVARIATES)
    named = coarsened.sparkSession.createDataFrame([(name,) for name in NUMERIC_COVARIATES], "covariate string")
    rows = indicator_names(coarsened).unionByName(named).join(treated_sd(coarsened, group), "covariate", "left").join(numeric, "covariate", "left")
    pairs = F.when(exact, F.lit(every)).otherwise(F.coalesce("pairs", F.lit(0))).cast("bigint")
    distance = F.when(pairs > 0, F.when(exact, F.lit(0.0)).otherwise(F.col("distance") / pairs))
    return rows.select(
        "covariate", pairs.alias("pairs"), distance.alias("pair_dist"), F.when(F.col("s") > 0, distance / F.col("s")).alias("std_pair_dist"))


def cohort_report(df: DataFrame, sample: str, strata: str = "prov_gdr", variables: Sequence[str] = FEATURE_VARIABLES) -> DataFrame:
    """One sample of the cohort table: 'n', numeric variables, then specialty levels with the chi-square p."""
    kept = df.where(F.col(strata).isNotNull())
    num = stratified_report(kept, variables, strata, null_p_below_two=False).select(
        "pos", F.lit(0).alias("sub"), "variable", F.lit(None).cast("string").alias("level"),
        "n_0", "mean_0", "sd_0", "n_1", "mean_1", "sd_1", "p",
    )
    counts = describe_categorical(kept, "spec", strata)
    chi = chi_square_test(counts, strata).select("p")

    def side(g: int, what: str):
        return F.max(F.when(F.col(strata) == g, F.col(what)))

    lv = counts.groupBy("level").agg(
        side(0, "n").alias("n_0"), side(0, "percent").alias("mean_0"),
        side(1, "n").alias("n_1"), side(1, "percent").alias("mean_1"),
    ).crossJoin(chi)  # chi holds one row
    spec = lv.select(
        F.lit(len(variables)).alias("pos"), F.lit(1).alias("sub"), F.lit("spec").alias("variable"), "level",
        F.coalesce("n_0", F.lit(0)).cast("bigint").alias("n_0"), F.col("mean_0").cast("double"),
        F.lit(None).cast("double").alias("sd_0"),
        F.coalesce("n_1", F.lit(0)).cast("bigint").alias("n_1"), F.col("mean_1").cast("double"),
        F.lit(None).cast("double").alias("sd_1"), F.col("p").cast("double"),
    )
    return num.unionByName(spec).select(F.lit(sample).alias("sample"), *COHORT_COLUMNS[1:])


def matched_cohort_report(filled: DataFrame, matched_features: DataFrame) -> DataFrame:
    """The cohort table for every provider row ('all') and the rows kept by matching ('matched')."""
    return cohort_report(filled, "all").unionByName(cohort_report(matched_features, "matched"))
