"""Graduation years from the provider registry, attached to visits.

The registry is not unique by provider number: a provider listed at k locations pairs each of
its visits with k registry rows.  Because that factor is the same for every visit of a provider,
provider-level rollups use a per-provider summary of the registry instead of the row-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_null_safe


def registry_summary(registry: DataFrame) -> DataFrame:
    """One row per NPI: row count, non-null and null year counts, year sum and maximum."""
    y = F.col("Grd_yr")
    return registry.groupBy("NPI").agg(
        F.count(F.lit(1)).alias("reg_rows"),
        F.count(y).alias("reg_years"),
        F.count_if(y.isNull()).alias("reg_null_years"),
        F.sum(y).alias("reg_year_sum"),
        F.max(y).alias("reg_year_max"),
        F.min(y).alias("reg_year_min"),
        F.count_distinct(y).alias("reg_distinct_years"),
    )


def registry_multiplicity(registry: DataFrame) -> DataFrame:
    """Rows ``k`` of each provider number; a provider without any pairs its visits with one empty row."""
    return registry.groupBy("NPI").agg(F.count(F.lit(1)).alias("k"))


def visits_per_provider(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy("npi").agg(F.count(F.lit(1)).alias("visits"))


def grad_year_fill_value(visits: DataFrame, registry: DataFrame) -> float | None:
    """Mean of the non-null graduation years over the visit-by-registry join, visit weighted.

    Computed from ``visits`` per provider and the registry summary, without materialising the join.
    """
    terms = join_null_safe(visits, registry_summary(registry), {"npi": "NPI"}, "inner")
    row = terms.agg(
        F.sum(F.col("visits") * F.col("reg_year_sum")).alias("s"),
        F.sum(F.col("visits") * F.col("reg_years")).alias("n"),
    ).first()
    if row is None or not row["n"]:
        return None
    return float(row["s"]) / float(row["n"])


def registry_join_grad_year(encounters: DataFrame, registry: DataFrame) -> DataFrame:
    """Every visit paired with every registry row of its provider, null matching null.

    A visit without a registry row is kept once.  Missing years take the visit-weighted mean of
    the observed years over the joined rows.  Adaptive execution splits a provider whose visits
    crowd one shuffle partition.
    """
    fill = grad_year_fill_value(visits_per_provider(encounters), registry)
    reg = registry.select("NPI", "Grd_yr")
    joined = join_null_safe(encounters, reg, {"npi": "NPI"}, "left")
    return joined.withColumn("Grd_yr", F.coalesce(F.col("Grd_yr"), F.lit(fill).cast("double")))


def provider_registry_terms(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Per provider of ``visits`` (``npi`` and its number of ``visits``): the join multiplicity and the filled graduation year terms.

    k is the number of registry rows (1 when none); grd_max and grd_avg are the maximum and mean
    of the provider's graduation years after the mean fill.  A year that stays missing (no
    observed year at all) makes both null.
    """
    fill = grad_year_fill_value(visits, registry)
    fill_col = F.lit(fill).cast("double")
    terms = join_null_safe(visits, registry_summary(registry), {"npi": "NPI"}, "left")
    rows = F.coalesce(F.col("reg_rows"), F.lit(0))
    nulls = F.coalesce(F.col("reg_null_years"), F.lit(0))
    has_gap = (rows == 0) | (nulls > 0)
    blocked = has_gap & fill_col.isNull()
    grd_max = F.when(~blocked, F.greatest(F.col("reg_year_max"), F.when(has_gap, fill_col)))
    grd_avg = F.when(rows == 0, fill_col).when(
        ~blocked, (F.coalesce(F.col("reg_year_sum"), F.lit(0.0)) + nulls * F.coalesce(fill_col, F.lit(0.0))) / rows
    )
    return terms.select(
        "npi",
        F.greatest(rows, F.lit(1)).cast("bigint").alias("k"),
        grd_max.cast("double").alias("grd_max"),
        grd_avg.cast("double").alias("grd_avg"),
    )


def registry_latest_grad_year(registry: DataFrame) -> DataFrame:
    """One row per NPI with its greatest graduation year, row count and distinct year count."""
    s = registry_summary(registry)
    return s.select(
        "NPI",
        F.col("reg_year_max").cast("double").alias("Grd_yr"),
        F.col("reg_rows").alias("n_rows"),
        F.col("reg_distinct_years").alias("n_years"),
    )


def registry_coverage_report(encounters: DataFrame, registry: DataFrame) -> DataFrame:
    """Per provider of the visits: registry rows, graduation years and the join multiplicity."""
    visits = encounters.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("visits"))
    s = registry_summary(registry)
    j = join_null_safe(visits, s, {"npi": "NPI"}, "left")
    rows = F.coalesce(F.col("reg_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "npi",
        "visits",
        rows.alias("registry_rows"),
        F.coalesce(F.col("reg_distinct_years"), F.lit(0)).cast("bigint").alias("distinct_years"),
        F.col("reg_year_min").cast("int").alias("min_year"),
        F.col("reg_year_max").cast("int").alias("max_year"),
        (F.col("visits") * F.greatest(rows, F.lit(1))).cast("bigint").alias("joined_rows"),
    )
