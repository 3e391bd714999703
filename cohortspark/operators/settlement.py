"""Yearly settlement of practice revenue by the patients attributed to each provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.functions.joins import join_null_safe

PROVIDER = ["year", "practiceid", "npi"]


def attribute_patients(visits: DataFrame) -> DataFrame:
    """The provider and practice that each patient belongs to in each year.

    That is the pair with most of the patient's visits; ties go to the latest visit, then to the smallest
    provider number and practice.  ``visits`` has one row per visit.
    """
    cells = visits.where(F.col("patientuid").isNotNull()).groupBy("patientuid", *PROVIDER).agg(
        F.count(F.lit(1)).alias("n"), F.max("encounterdate").alias("last"))
    rank = F.struct((-F.col("n")).alias("n"), (-F.unix_date("last")).alias("last"), "npi", "practiceid")
    return cells.groupBy("year", "patientuid").agg(F.min(rank).alias("own")).select("year", "patientuid", "own.npi", "own.practiceid")


def settle(visits: DataFrame, attribution: DataFrame, risk: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each provider's fee-for-service pay beside its share of the practice's pool, by patients and by their risk.

    ``visits`` has ``year`` and ``payment``, a null payment counting 0; ``risk`` has the yearly score of
    patients, who weigh 1 more than it.  A practice to which no patient belongs has no shares.
    """
    weighed = attribution.join(risk.select("year", "patientuid", "risk"), ["year", "patientuid"], "left")
    panels = weighed.groupBy(*PROVIDER).agg(F.count(F.lit(1)).alias("patients"), F.sum(1 + F.coalesce("risk", F.lit(0.0))).alias("risk"))
    paid = visits.groupBy(*PROVIDER).agg(
        F.count(F.lit(1)).alias("visits"), (F.sum(F.coalesce("payment", F.lit(0))).cast("double") * (1 - config.overhead)).alias("ffs_pay"))
    rows = join_null_safe(paid, panels, PROVIDER, "left").fillna({"patients": 0, "risk": 0.0})
    practices = rows.groupBy("year", "practiceid").agg(
        F.sum("ffs_pay").alias("pool"), F.sum("patients").alias("all_patients"), F.sum("risk").alias("all_risk"))
    return join_null_safe(rows, practices, ["year", "practiceid"], "left").select(
        *PROVIDER, "visits", "patients", "risk", "ffs_pay", "pool",
        F.try_divide(F.col("pool") * F.col("patients"), "all_patients").alias("cap_pay"),
        F.try_divide(F.col("pool") * F.col("risk"), "all_risk").alias("cap_pay_risk"))
