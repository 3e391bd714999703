"""The provider feature table that feeds imputation, matching and pay allocation.

Each visit row is joined, in the study's definition, to its patient's Charlson score, repeated
once per condition-category row of its patient, and given the provider's revenue and practice
size.  Instead of materialising that fan-out, visits are first reduced to cells of (provider,
specialty, practice, patient) with additive partial aggregates; the patient's category count
enters as a weight and its category sum as a weighted term.  The cells are written once, with their patient's
risk; visit counts and practice sizes roll up from them.  The visit table itself is scanned three times: for the
cells, for patient risk and for revenue.  Feature tables that differ in other inputs share these results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.functions.joins import join_null_safe
from cohortspark.operators.pricing import price_encounters
from cohortspark.operators.registry import provider_registry_terms
from cohortspark.operators.risk import patient_risk
from cohortspark.operators.rollups import (
    MEAN_TERMS,
    combine_partials,
    mean_annual_revenue,
    practice_size,
    profile_partials,
    times_registry_rows,
    yearly_revenue,
)
from cohortspark.session import materialize
from cohortspark.sources.tables import StudyTables

SPEC = "Healthcare_Provider_Taxonomy_Code_1"
FEATURE_COLUMNS = [
    "npi", "spec", "practiceid", "prov_gdr", "encounters", "panel", "charl", "hcc", "gross_rev",
    "Grd_yr", "grp_size", "mean_age", "min_age", "max_age", "gdr", "new_pts", "est_pts",
    "insmcaid", "insmcare", "insself", "inspriv", "yrs_prac",
]
# Numeric feature columns, in table order, that imputation and mean filling work on.
DOUBLE_FEATURES = FEATURE_COLUMNS[5:]


def _sum_cols() -> list[str]:
    return ["p_n"] + [f"p_{name}_sum" for name, _ in MEAN_TERMS]


def _null_cols() -> list[str]:
    return [f"p_{name}_nulls" for name, _ in MEAN_TERMS] + ["p_gf_nulls"]


def _weighted_extra(value: Column, weight: Column) -> tuple[Column, Column]:
    """(weighted sum, null count) partials of a per-cell value, counted per visit."""
    return (F.col("p_n") * weight * value, F.when(value.isNull(), F.col("p_n")).otherwise(F.lit(0)))


@dataclass(frozen=True)
class VisitTerms:
    """All that a feature table takes from the visits: ``cells`` with their patient's risk, and ``revenue`` per provider and year."""

    cells: DataFrame
    revenue: DataFrame


def visit_terms(tables: StudyTables, hcc_coefficients: bool = False) -> VisitTerms:
    """Sum up the visits once, for any number of feature tables; with ``hcc_coefficients`` also for those that use them."""
    enc = tables.encounters
    patients = patient_risk(enc, tables.charlson_map, tables.charlson_weights, tables.hcc_map, tables.hcc_hierarchy,
                            hcc_weights=tables.hcc_weights if hcc_coefficients else None, both_sums=True)
    cells = profile_partials(enc, ["npi", SPEC, "practiceid", "patientuid"]).join(patients, "patientuid", "left")
    revenue = yearly_revenue(price_encounters(enc, tables.fee_schedule)).drop("patients")
    return VisitTerms(materialize(cells, "visit_cells"), materialize(revenue, "yearly_revenue"))


def provider_features(
    tables: StudyTables,
    limit: int = DEFAULT.volume_limit,
    hcc_fanout: bool = True,
    config: StudyConfig = DEFAULT,
    hcc_coefficients: bool = False,
    visits: VisitTerms | None = None,
) -> DataFrame:
    """Provider features, one row per provider and distinct (specialty, practice) pair.

    With ``hcc_fanout`` each visit weighs as many rows as its patient has category rows, as in
    the study; without it each visit counts once and carries its patient's mean category value.
    With ``hcc_coefficients`` a category's value is its risk coefficient, not its number.
    ``visits`` are the terms of the visit table where they are at hand.
    """
    visits = visits or visit_terms(tables, hcc_coefficients)
    cells = visits.cells
    terms = provider_registry_terms(cells.groupBy("npi").agg(F.sum("p_n").alias("visits")), tables.registry)
    revenue = mean_annual_revenue(times_registry_rows(visits.revenue, tables.registry), limit).select("npi", "gross_rev")
    sizes = practice_size(cells)
    hcc_sum = F.col("hcc_risk_sum" if hcc_coefficients else "hcc_sum")

    if hcc_fanout:
        weight = F.coalesce(F.col("hcc_rows"), F.lit(1)).cast("double")
        hcc_total = F.col("p_n") * hcc_sum
    else:
        weight = F.lit(1.0)
        hcc_total = F.col("p_n") * (hcc_sum / F.col("hcc_rows"))
    charl_sum, charl_nulls = _weighted_extra(F.col("charl").cast("double"), weight)
    hcc_nulls = F.when(hcc_sum.isNull(), F.col("p_n")).otherwise(F.lit(0))

    weighted = cells.select(
        "npi",
        F.col(SPEC).alias("spec"),
        "practiceid",
        F.col("p_n").alias("p_raw_n"),
        *[(F.col(c) * weight).alias(c) for c in _sum_cols()],
        *[F.col(c) for c in _null_cols()],
        "p_birth_min",
        "p_birth_max",
        "p_gf_max",
        charl_sum.alias("x_charl_sum"),
        charl_nulls.alias("x_charl_nulls"),
        hcc_total.alias("x_hcc_sum"),
        hcc_nulls.alias("x_hcc_nulls"),
    )
    additive = ["p_raw_n", *_sum_cols(), *_null_cols()] + [f"x_{n}_{s}" for n in ("charl", "hcc") for s in ("sum", "nulls")]
    merged = weighted.groupBy("npi", "spec", "practiceid").agg(
        *[F.sum(c).alias(c) for c in additive],
        F.min("p_birth_min").alias("p_birth_min"),
        F.max("p_birth_max").alias("p_birth_max"),
        F.max("p_gf_max").alias("p_gf_max"),
    )
    merged = join_null_safe(merged, sizes, ["practiceid"], "left")
    over = Window.partitionBy("npi")
    n_w = F.sum("p_n").over(over)

    def extra_mean(name: str) -> Column:
        nulls = F.sum(f"x_{name}_nulls").over(over)
        return F.when(nulls == 0, F.sum(f"x_{name}_sum").over(over) / n_w).cast("double")

    provider = merged.select(
        "npi",
        "spec",
        "practiceid",
        F.sum("p_raw_n").over(over).alias("raw_n"),
        *combine_partials(merged, over, ref_year=config.ref_year),
        extra_mean("charl").alias("charl"),
        extra_mean("hcc").alias("hcc"),
        (F.sum(F.col("p_n") * F.col("grp_size")).over(over) / n_w).cast("double").alias("grp_size"),
    )
    j = join_null_safe(provider, terms, ["npi"], "left")
    j = join_null_safe(j, revenue, ["npi"], "left")
    return j.select(
        "npi",
        "spec",
        "practiceid",
        "prov_gdr",
        F.round(F.col("n_w") * F.col("k")).cast("bigint").alias("encounters"),
        (F.col("raw_n") * F.col("k") / F.lit(config.visits_per_patient)).cast("double").alias("panel"),
        "charl",
        "hcc",
        F.col("gross_rev").cast("double").alias("gross_rev"),
        F.col("grd_avg").alias("Grd_yr"),
        "grp_size",
        "mean_age",
        "min_age",
        "max_age",
        "gdr",
        "new_pts",
        "est_pts",
        "insmcaid",
        "insmcare",
        "insself",
        "inspriv",
        (F.lit(config.ref_year) - F.col("grd_max")).cast("double").alias("yrs_prac"),
    )


def fill_feature_means(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls of each numeric feature with that column's unrounded mean over all rows."""
    cols = columns or [c for c in DOUBLE_FEATURES if c in features.columns]
    means = features.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return features.select(
        *[
            F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in cols else F.col(c)
            for c in features.columns
        ]
    )
