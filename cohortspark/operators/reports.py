"""Descriptive reports over visits: visit mix, payer mix, revenue by year and panel checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT
from cohortspark.functions.recode import established_patient_visit, new_patient_visit
from cohortspark.operators.risk import charlson_conditions
from cohortspark.session import materialize

MONEY = "decimal(24,2)"


def visit_mix_by_gender_year(encounters: DataFrame) -> DataFrame:
    """Per year and provider gender code: visits and the new- and established-patient shares."""
    per = encounters.groupBy(F.year("encounterdate").alias("year"), "Provider_Gender_Code").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(new_patient_visit() == 1).alias("new"),
        F.count_if(established_patient_visit() == 1).alias("est"),
    )
    return per.select(
        F.col("year").cast("int"), "Provider_Gender_Code", F.col("visits").cast("bigint"),
        (F.col("new") / F.col("visits")).cast("double").alias("new_share"),
        (F.col("est") / F.col("visits")).cast("double").alias("est_share"),
    )


def practice_payer_mix(encounters: DataFrame) -> DataFrame:
    """Per practice: visits and the share of visits with each payer flag equal to 1."""
    def share(flag: str):
        return F.try_divide(F.count_if(F.col(flag) == 1), F.count(flag)).cast("double")

    both = F.col("insmcare").isNotNull() & F.col("insmcaid").isNotNull()
    dual = (F.col("insmcare") == 1) & (F.col("insmcaid") == 1)
    return encounters.groupBy("practiceid").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        share("insmcare").alias("share_medicare"),
        share("insmcaid").alias("share_medicaid"),
        share("insself").alias("share_self"),
        share("inspriv").alias("share_private"),
        F.try_divide(F.count_if(dual), F.count_if(both)).cast("double").alias("share_dual"),
    )


def payer_class() -> F.Column:
    flags = [F.col(c) for c in ("insmcare", "insmcaid", "insself", "inspriv")]
    any_null = flags[0].isNull() | flags[1].isNull() | flags[2].isNull() | flags[3].isNull()
    ones = sum((f == 1).cast("int") for f in flags)
    return (
        F.when(any_null, F.lit("unknown"))
        .when(ones == 0, F.lit("none"))
        .when(ones > 1, F.lit("multiple"))
        .when(flags[0] == 1, F.lit("medicare"))
        .when(flags[1] == 1, F.lit("medicaid"))
        .when(flags[2] == 1, F.lit("self"))
        .otherwise(F.lit("private"))
    )


def revenue_by_payer_year(priced: DataFrame) -> DataFrame:
    """Visits, priced revenue and unpriced visits per calendar year and payer class."""
    return priced.groupBy(F.year("encounterdate").cast("int").alias("year"), payer_class().alias("payer_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.coalesce(F.sum("payment"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if(F.col("payment").isNull()).cast("bigint").alias("unpriced"),
    )


def practice_revenue_by_year(priced: DataFrame) -> DataFrame:
    """Per practice and year: visits, distinct providers and patients, revenue and unpriced visits."""
    return priced.groupBy("practiceid", F.year("encounterdate").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.count_distinct("npi").cast("bigint").alias("providers"),
        F.count_distinct("patientuid").cast("bigint").alias("patients"),
        F.coalesce(F.sum("payment"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if(F.col("payment").isNull()).cast("bigint").alias("unpriced"),
    )


def provider_panel_patients(encounters: DataFrame, visits_per_patient: float = DEFAULT.visits_per_patient) -> DataFrame:
    """Estimated panel (visits / 3.19) against the distinct patients each provider saw."""
    per = encounters.where(F.col("npi").isNotNull()).groupBy("npi").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patientuid").alias("patients")
    )
    est = F.col("visits") / F.lit(visits_per_patient)
    return per.select(
        "npi", F.col("visits").cast("bigint"), est.cast("double").alias("panel_est"), F.col("patients").cast("bigint"),
        F.try_divide(F.col("visits").cast("double"), F.col("patients").cast("double")).alias("visits_per_patient"),
        F.try_divide(est, F.col("patients").cast("double")).alias("ratio"),
    )


def provider_panel_risk(encounters: DataFrame, scores: DataFrame) -> DataFrame:
    """Per provider: distinct patients and the mean and maximum Charlson score over them."""
    providers = encounters.where(F.col("npi").isNotNull()).select("npi").distinct()
    pairs = encounters.where(F.col("npi").isNotNull() & F.col("patientuid").isNotNull()).select("npi", "patientuid").distinct()
    per = pairs.join(scores, "patientuid", "left").groupBy("npi").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("charl").alias("mean_charl"), F.max("charl").alias("max_charl")
    )
    return providers.join(per, "npi", "left").select(
        "npi", F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients"),
        F.col("mean_charl").cast("double"), F.col("max_charl").cast("int"),
    )


def comorbidity_prevalence(encounters: DataFrame, charlson_map: DataFrame, charlson_weights: DataFrame) -> DataFrame:
    """Per Charlson condition and provider gender stratum: patients with it and their share."""
    strata = (
        encounters.where(F.col("patientuid").isNotNull() & F.col("Provider_Gender_Code").isin("F", "M"))
        .select("patientuid", F.col("Provider_Gender_Code").alias("stratum"))
        .distinct()
    )
    patients, conditions = charlson_conditions(encounters, charlson_map, charlson_weights)
    conds = patients.select("patientuid", F.explode(conditions.values()).alias("condition"))
    counts = conds.join(strata, "patientuid").groupBy("condition", "stratum").agg(F.count(F.lit(1)).alias("patients"))
    totals = strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("total"))
    cells = charlson_weights.select("condition").distinct().select(
        "condition", F.explode(F.array(F.lit("F"), F.lit("M"))).alias("stratum")
    )
    j = cells.join(counts, ["condition", "stratum"], "left").join(totals, "stratum", "left")
    n = F.coalesce(F.col("patients"), F.lit(0))
    return j.select(
        "condition", "stratum", n.cast("bigint").alias("patients"),
        F.try_divide(n.cast("double"), F.col("total").cast("double")).alias("share"),
    )


def approx_payment_percentiles(priced: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th payment percentiles per provider (rank error 1/accuracy)."""
    rows = priced.where(F.col("npi").isNotNull() & F.col("payment").isNotNull())
    per = rows.groupBy("npi").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("payment", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return per.select(
        "npi", "n", *[F.col("q")[i].cast("decimal(14,2)").alias(name) for i, name in enumerate(["p10", "p50", "p90"])]
    )


def approx_patients_per_provider_year(encounters: DataFrame, lg_config_k: int = 14, exact_up_to: int = 100) -> DataFrame:
    """Distinct patients per provider-year from HyperLogLog sketches; counts up to ``exact_up_to`` are exact.

    A sketch that comes near that number sends its provider-year to an exact count.  Only those small groups
    are shuffled by patient.
    """
    year = F.year("encounterdate").cast("int").alias("enc_year")
    rows = encounters.where(F.col("npi").isNotNull() & F.col("encounterdate").isNotNull()).select("npi", year, "patientuid")
    sketched = rows.groupBy("npi", "enc_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"), F.hll_sketch_agg("patientuid", lg_config_k).alias("sketch"))
    per = materialize(sketched.select("npi", "enc_year", "encounters", F.hll_sketch_estimate("sketch").cast("bigint").alias("estimate")), "patient_sketches")
    small = per.where(F.col("estimate") <= exact_up_to * 1.1).select("npi", "enc_year")
    exact = rows.join(small, ["npi", "enc_year"]).groupBy("npi", "enc_year").agg(F.count_distinct("patientuid").alias("exact"))
    return per.join(exact, ["npi", "enc_year"], "left").select("npi", "enc_year", "encounters", F.coalesce("exact", "estimate").alias("patients"))
