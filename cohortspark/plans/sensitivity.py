"""The study again with known faults in its data handling corrected, one at a time and together."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT, StudyConfig
from cohortspark.operators.features import visit_terms
from cohortspark.operators.quantiles import group_quantile_gaps, long_outcomes
from cohortspark.operators.registry import registry_latest_grad_year
from cohortspark.plans.study import Study
from cohortspark.session import new_work_dir
from cohortspark.sources.loaders import upsert_encounters
from cohortspark.sources.tables import StudyTables

# Each correction: only the latest version of a visit, one registry row per provider, visits not repeated per
# condition category, risk coefficients in place of category numbers, and identical providers not merged.
CORRECTIONS = ["current_visits", "registry_once", "visits_once", "coefficients", "providers_apart"]
SCENARIOS = {"published": []} | {c: [c] for c in CORRECTIONS} | {"combined": CORRECTIONS}


def corrected_studies(spark: SparkSession, tables: StudyTables, config: StudyConfig = DEFAULT) -> dict[str, Study]:
    """One study per scenario, with mean filling.  Either version of the visits is summed up once, for all scenarios."""
    current = upsert_encounters(spark, tables.encounters, new_work_dir(spark, "current_visits"))
    once = registry_latest_grad_year(tables.registry).select("NPI", "Grd_yr")
    every, latest = (visit_terms(replace(tables, encounters=visits), hcc_coefficients=True) for visits in (tables.encounters, current))
    studies = {}
    for scenario, fixed in SCENARIOS.items():
        inputs = replace(tables, encounters=current if "current_visits" in fixed else tables.encounters,
                         registry=once if "registry_once" in fixed else tables.registry)
        studies[scenario] = Study(spark, inputs, config, hcc_fanout="visits_once" not in fixed,
                                  hcc_coefficients="coefficients" in fixed, providers_apart="providers_apart" in fixed,
                                  visits=latest if "current_visits" in fixed else every)
    # Merging identical providers or not comes after the completed features, so both scenarios share them.
    studies["providers_apart"].filled = studies["published"].filled
    return studies


def pay_gap_sensitivity(spark: SparkSession, tables: StudyTables, config: StudyConfig = DEFAULT) -> DataFrame:
    """Quantile gaps of every scenario, over all pay rows and over the matched ones, from one pass over their pay."""
    samples = []
    for scenario, study in corrected_studies(spark, tables, config).items():
        for sample, pay in (("all", study.pay), ("matched", study.matched_pay)):
            samples.append(pay.select(F.lit(scenario).alias("scenario"), F.lit(sample).alias("sample"), "prov_gdr", *config.pay_outcomes))
    keys = ["scenario", "sample", "outcome"]
    long = long_outcomes(reduce(DataFrame.unionByName, samples), config.pay_outcomes, keep=keys[:2])
    gaps = group_quantile_gaps(long, keys, config.taus)
    grid = [(s, sample, o, float(t)) for s in SCENARIOS for sample in ("all", "matched") for o in config.pay_outcomes for t in config.taus]
    every = spark.createDataFrame(grid, "scenario string, sample string, outcome string, tau double")
    return every.join(F.broadcast(gaps), [*keys, "tau"], "left").select(
        *keys, "tau", "intercept", "slope", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n0", "n1")))
