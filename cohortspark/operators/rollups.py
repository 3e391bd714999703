"""Provider, provider-year and practice rollups of visit rows.

Provider profiles are built from additive partial aggregates (sums, null counts, extremes) at a
fine grain and combined at the provider level.  That keeps one shuffle of the visit table with
map-side combining, so a provider holding a large share of the rows does not crowd one task,
and lets registry multiplicity and risk-category fan-out enter as weights instead of extra rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.functions.joins import join_null_safe
from cohortspark.functions.nulls import distinct_with_null, strict_max, strict_sum
from cohortspark.functions.recode import (
    established_patient_visit,
    female_patient,
    level_flag,
    medicaid_share_term,
    new_patient_visit,
)
from cohortspark.operators.registry import provider_registry_terms, registry_multiplicity, visits_per_provider

# Visit-level terms whose provider means are reported, as (output name, expression builder).
MEAN_TERMS: list[tuple[str, callable]] = [
    ("gdr", lambda: female_patient("gender")),
    ("new_pts", lambda: new_patient_visit("encountertypecode")),
    ("est_pts", lambda: established_patient_visit("encountertypecode")),
    ("insmcaid", lambda: medicaid_share_term("insmcaid", "insmcare")),
    ("insmcare", lambda: F.col("insmcare")),
    ("insself", lambda: F.col("insself")),
    ("inspriv", lambda: F.col("inspriv")),
    ("birthyear", lambda: F.col("birthyear")),
]


def profile_partials(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Additive partial aggregates of the profile terms, grouped by ``keys``."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("p_n")]
    for name, build in MEAN_TERMS:
        x = build()
        aggs += [F.sum(x).alias(f"p_{name}_sum"), F.count_if(x.isNull()).alias(f"p_{name}_nulls")]
    by = F.col("birthyear")
    gflag = level_flag("Provider_Gender_Code", "F")
    aggs += [
        F.min(by).alias("p_birth_min"),
        F.max(by).alias("p_birth_max"),
        F.max(gflag).alias("p_gf_max"),
        F.count_if(gflag.isNull()).alias("p_gf_nulls"),
    ]
    return df.groupBy(*keys).agg(*aggs)


def combine_partials(
    partials: DataFrame, over: Window, weight: Column | None = None, ref_year: int = DEFAULT.ref_year
) -> list[Column]:
    """Window expressions that finish the profile over ``over`` from weighted partials.

    Returns columns n_w (weighted row count), prov_gdr, ages and the mean terms, each null when
    any contributing visit had a null input.
    """
    w = weight if weight is not None else F.lit(1)
    n_w = F.sum(F.col("p_n") * w).over(over)
    out = [n_w.alias("n_w")]
    means = {}
    for name, _ in MEAN_TERMS:
        nulls = F.sum(F.col(f"p_{name}_nulls")).over(over)
        total = F.sum(F.col(f"p_{name}_sum") * w).over(over)
        means[name] = F.when(nulls == 0, total / n_w)
    for name, _ in MEAN_TERMS:
        if name != "birthyear":
            out.append(means[name].cast("double").alias(name))
    birth_nulls = F.sum(F.col("p_birthyear_nulls")).over(over)
    out.append(F.when(birth_nulls == 0, F.lit(ref_year) - means["birthyear"]).cast("double").alias("mean_age"))
    out.append(
        F.when(birth_nulls == 0, F.lit(ref_year) - F.min("p_birth_min").over(over)).cast("double").alias("max_age")
    )
    out.append(
        F.when(birth_nulls == 0, F.lit(ref_year) - F.max("p_birth_max").over(over)).cast("double").alias("min_age")
    )
    gf_nulls = F.sum(F.col("p_gf_nulls")).over(over)
    out.append(F.when(gf_nulls == 0, F.max("p_gf_max").over(over)).cast("int").alias("prov_gdr"))
    return out


def provider_profile(encounters: DataFrame, registry: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per provider over the visit-by-registry rows, one output row per distinct specialty.

    encounters counts joined rows; the means, shares and ages are over the provider's visits
    (registry multiplicity scales every visit of a provider alike, so it cancels in them).
    """
    ref = config.ref_year
    spec = "Healthcare_Provider_Taxonomy_Code_1"
    parts = profile_partials(encounters, ["npi", spec])
    over = Window.partitionBy("npi")
    finished = parts.select("npi", F.col(spec).alias("spec"), *combine_partials(parts, over, ref_year=ref))
    terms = provider_registry_terms(visits_per_provider(encounters), registry)
    j = join_null_safe(finished, terms, ["npi"], "left")
    enc = (F.col("n_w") * F.col("k")).cast("bigint")
    return j.select(
        "npi",
        "spec",
        enc.alias("encounters"),
        (enc / F.lit(config.visits_per_patient)).alias("panel"),
        "prov_gdr",
        "max_age",
        "min_age",
        "mean_age",
        "gdr",
        "new_pts",
        "est_pts",
        "insmcaid",
        "insmcare",
        "insself",
        "inspriv",
        (F.lit(ref) - F.col("grd_max")).cast("double").alias("yrs_prac"),
    )


def yearly_revenue(priced: DataFrame) -> DataFrame:
    """Per provider and calendar year over the visits themselves: their number ``n``, distinct patients, gender flag and revenue ``rev``."""
    year = F.year("encounterdate").alias("enc_year")
    return priced.groupBy("npi", year).agg(
        F.count(F.lit(1)).alias("n"),
        distinct_with_null("patientuid").alias("patients"),
        strict_max(level_flag("Provider_Gender_Code", "F")).alias("prov_gdr"),
        strict_sum("payment").alias("rev"),
    )


def times_registry_rows(per_year: DataFrame, registry: DataFrame) -> DataFrame:
    """``encounters`` and ``gross_rev`` of the visit-by-registry join, from ``n`` and ``rev`` and the provider's registry multiplicity."""
    j = join_null_safe(per_year, registry_multiplicity(registry), {"npi": "NPI"}, "left").withColumn("k", F.coalesce("k", F.lit(1)))
    return j.withColumns({
        "encounters": (F.col("n") * F.col("k")).cast("bigint"),
        "gross_rev": (F.col("rev") * F.col("k").cast("decimal(20,0)")).cast("decimal(24,2)"),
    }).drop("n", "rev", "k")


def annual_provider_revenue(priced: DataFrame, registry: DataFrame) -> DataFrame:
    """Per provider and calendar year: visits, distinct patients, gender flag and gross revenue.

    Rows of the visit-by-registry join are counted through the provider's registry multiplicity.
    """
    return times_registry_rows(yearly_revenue(priced), registry).select(
        "npi",
        F.col("enc_year").cast("int"),
        "encounters",
        F.col("patients").cast("bigint"),
        F.col("prov_gdr").cast("int"),
        "gross_rev",
    )


def mean_annual_revenue(annual: DataFrame, limit: int = DEFAULT.volume_limit) -> DataFrame:
    """Per provider, unweighted means of yearly visits and revenue over years above ``limit``."""
    kept = annual.where(F.col("encounters") > F.lit(limit))
    return kept.groupBy("npi").agg(
        F.avg("encounters").cast("double").alias("encounters"),
        F.avg(F.col("gross_rev").cast("double")).alias("gross_rev"),
        strict_max("prov_gdr").cast("int").alias("prov_gdr"),
    )


def practice_size(encounters: DataFrame) -> DataFrame:
    """Distinct providers per practice; a null practice and a null provider each count as one."""
    pairs = encounters.select("practiceid", "npi").distinct()
    return pairs.groupBy("practiceid").agg(F.count(F.lit(1)).cast("bigint").alias("grp_size"))


def cohort_counts(encounters: DataFrame) -> DataFrame:
    """Distinct female providers, male providers and practices."""
    g = F.col("Provider_Gender_Code")
    return encounters.agg(
        F.count_distinct(F.when(g == "F", F.col("npi"))).cast("bigint").alias("female_providers"),
        F.count_distinct(F.when(g == "M", F.col("npi"))).cast("bigint").alias("male_providers"),
        F.count_distinct("practiceid").cast("bigint").alias("practices"),
    )
