"""One reconciled row per provider from visits and registry rows that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.features import SPEC

# Output column of each attribute that is chosen by the provider's visits.
CHOSEN = {"practiceid": "practiceid", "spec": SPEC, "gender": "Provider_Gender_Code"}


def provider_directory(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Practice, specialty and gender that most of a provider's visits have, with visit dates and registry facts.

    ``visits`` has one row per visit, ``registry`` the columns ``NPI``, ``gndr`` and ``Grd_yr``.  Ties go to
    the value seen last, then to the smallest.  The registry gives the gender only where no visit has one.
    """
    cells = visits.groupBy("npi", *CHOSEN.values()).agg(
        F.count(F.lit(1)).alias("n"), F.min("encounterdate").alias("first"), F.max("encounterdate").alias("last"))
    named = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for name, c in CHOSEN.items()))
    values = (
        cells.select("npi", "n", "last", F.explode(named).alias("a")).where(F.col("a.value").isNotNull())
        .groupBy("npi", "a.name", "a.value").agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    rank = F.struct((-F.col("n")).alias("n"), (-F.unix_date("last")).alias("last"), "value")
    chosen = values.groupBy("npi").agg(*(F.min(F.when(F.col("name") == name, rank)).alias(name) for name in CHOSEN))
    totals = cells.groupBy("npi").agg(F.sum("n").alias("visits"), F.min("first").alias("first_visit"), F.max("last").alias("last_visit"))

    listed = registry.groupBy(F.col("NPI").alias("npi"), "gndr").agg(F.count(F.lit(1)).alias("n"), F.max("Grd_yr").alias("year"))
    listed = listed.groupBy("npi").agg(
        F.min(F.when(F.col("gndr").isNotNull(), F.struct((-F.col("n")).alias("n"), "gndr"))).alias("listed"), F.max("year").alias("year"), F.lit(True).alias("found"))
    return totals.join(chosen, "npi", "left").join(listed, "npi", "left").select(
        "npi", F.col("practiceid.value").alias("practiceid"), F.col("spec.value").alias("spec"),
        F.coalesce("gender.value", "listed.gndr").alias("gender"), "visits", (-F.col("practiceid.n") / F.col("visits")).alias("practice_share"),
        "first_visit", "last_visit", F.coalesce("found", F.lit(False)).alias("registered"), F.col("year").cast("int").alias("grad_year"))
