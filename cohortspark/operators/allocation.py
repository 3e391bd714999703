"""Revenue allocation: practice pools and pay under ten payment models.

Fee-for-service pays each provider its own revenue after overhead.  Capitation splits the
practice pool by panel share, optionally scaled by the provider's patient age, female share and
risk relative to the practice means.  Hybrids blend the two.  Every ratio is a null-safe
division, so a practice whose mean risk is zero yields null pay instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.functions.joins import join_null_safe
from cohortspark.functions.nulls import strict_avg, strict_sum

POOL_INPUTS = ["practiceid", "npi", "gross_rev", "panel", "charl", "hcc", "mean_age", "gdr"]
PAY_INPUTS = [
    "practiceid", "npi", "panel", "mean_age", "gdr", "charl", "hcc", "gross_rev", "prov_gdr",
    "yrs_prac", "spec", "grp_size", "encounters",
]
PAY_COLUMNS = [
    "practiceid", "prov_gdr", "spec", "yrs_prac", "grp_size", "encounters", "ffs_salary",
    "cap_salary", "cap_salary_ra_age", "cap_salary_ra_age_sex", "cap_salary_ra_charl",
    "cap_salary_ra_hcc", "cap_salary_ra_charl_o", "cap_salary_ra_hcc_o", "hybrid_charl", "hybrid_hcc",
]


def practice_pool(features: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per practice: pool after overhead, total panel and plain provider means of the adjusters."""
    tuples = features.select(*POOL_INPUTS).distinct()
    return tuples.groupBy("practiceid").agg(
        (strict_sum("gross_rev") * F.lit(1 - config.overhead)).cast("double").alias("pool"),
        strict_sum("panel").cast("double").alias("prac_panel"),
        strict_avg("mean_age").cast("double").alias("prac_age"),
        strict_avg("gdr").cast("double").alias("prac_gdr"),
        strict_avg("charl").cast("double").alias("prac_charl"),
        strict_avg("hcc").cast("double").alias("prac_hcc"),
    )


def allocate(share: Column, adjusters: Sequence[tuple[str, str]] = ()) -> Column:
    """``share`` scaled by each provider-over-practice ratio; division by zero gives null."""
    out = share
    for own, practice in adjusters:
        out = out * F.try_divide(F.col(own), F.col(practice))
    return out


def blend(weights: Sequence[tuple[float, Column]]) -> Column:
    """Weighted sum of pay columns."""
    out = None
    for w, c in weights:
        term = F.lit(w) * c
        out = term if out is None else out + term
    return out


AGE = ("mean_age", "prac_age")
SEX = ("gdr", "prac_gdr")
CHARL = ("charl", "prac_charl")
HCC = ("hcc", "prac_hcc")
# Capitation models as their adjuster lists, in the study's order.
CAPITATION_MODELS: list[tuple[str, tuple]] = [
    ("cap_salary", ()),
    ("cap_salary_ra_age", (AGE,)),
    ("cap_salary_ra_age_sex", (AGE, SEX)),
    ("cap_salary_ra_charl", (AGE, SEX, CHARL)),
    ("cap_salary_ra_hcc_o", (HCC,)),
    ("cap_salary_ra_charl_o", (CHARL,)),
    ("cap_salary_ra_hcc", (AGE, SEX, HCC)),
]


def with_pay(rows: DataFrame, pools: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Add the ten pay columns to provider rows, from their practice's pool."""
    rows = join_null_safe(rows, pools, ["practiceid"], "left")
    cap = F.try_divide(F.col("pool") * F.col("panel"), F.col("prac_panel"))
    models = {"ffs_salary": F.col("gross_rev") * F.lit(1 - config.overhead)}
    for name, adjusters in CAPITATION_MODELS:
        models[name] = allocate(cap, adjusters)
    rest = round(1 - config.ffs_share, 12)
    rows = rows.select(*rows.columns, *[c.cast("double").alias(n) for n, c in models.items()])
    return rows.withColumns(
        {
            "hybrid_charl": blend([(config.ffs_share, F.col("ffs_salary")), (rest, F.col("cap_salary_ra_charl"))]),
            "hybrid_hcc": blend([(config.ffs_share, F.col("ffs_salary")), (rest, F.col("cap_salary_ra_hcc"))]),
        }
    )


def pay_models(features: DataFrame, pools: DataFrame, config: StudyConfig = DEFAULT, providers_apart: bool = False) -> DataFrame:
    """Pay of each provider row under the ten models; npi is dropped and identical rows merge.

    With ``providers_apart`` only rows of the same provider merge.
    """
    key = ["npi"] if providers_apart else []
    return with_pay(features.select(*PAY_INPUTS).distinct(), pools, config).select(*key, *PAY_COLUMNS).distinct().select(*PAY_COLUMNS)


def provider_pay_impact(features: DataFrame, pools: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each provider's pay in each of its practices, one row per model, and its ratio to fee-for-service pay.

    A provider's features don't depend on the specialty, so a second specialty adds no row.
    """
    providers = features.select([c for c in PAY_INPUTS if c != "spec"]).dropDuplicates(["npi", "practiceid"])
    models = F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("pay")) for m in config.pay_outcomes))
    paid = with_pay(providers, pools, config).select("npi", "practiceid", "prov_gdr", "ffs_salary", F.explode(models).alias("m"))
    return paid.select(
        "npi", "practiceid", "m.model", "prov_gdr", "m.pay", F.try_divide("m.pay", "ffs_salary").alias("ratio"))


def practice_pool_balance(impact: DataFrame, pools: DataFrame) -> DataFrame:
    """What each model pays out in a practice, against the practice's pool."""
    paid = impact.groupBy("practiceid", "model").agg(F.count(F.lit(1)).alias("providers"), strict_sum("pay").alias("total_pay"))
    return join_null_safe(paid, pools.select("practiceid", "pool"), ["practiceid"], "left").select(
        "practiceid", "model", "providers", "pool", "total_pay", F.try_divide("total_pay", "pool").alias("ratio"))
