"""One job per reported table.

Every job reads the study tables from ``tables_dir`` (``<name>.parquet`` files) and returns a
lazy DataFrame; jobs that must persist results write them under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT as _CFG
from cohortspark.operators import allocation, arrivals, balance, describe, directory, gaps, impute, matching, quality, quantiles, reports, settlement
from cohortspark.operators import features as feat
from cohortspark.operators import pricing, registry, risk, rollups
from cohortspark.operators.keys import dense_index
from cohortspark.plans import sensitivity
from cohortspark.plans.study import Study, coarsen_output
from cohortspark.session import materialize, new_work_dir
from cohortspark.sources import loaders
from cohortspark.sources.tables import StudyTables, table_path
from cohortspark.streaming import ingest, views


def _tables(spark: SparkSession, tables_dir: str) -> StudyTables:
    return StudyTables.from_dir(spark, tables_dir)


def price_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with its payment from the fee schedule and the payer flags, defaults applied to zero prices."""
    t = _tables(spark, tables_dir)
    return pricing.price_encounters(t.encounters, t.fee_schedule).select(
        "encounterid", "received_at", "encountertypecode", "payment"
    )


def registry_join_grad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit joined to its provider's registry rows, graduation year filled with the visit-weighted mean."""
    t = _tables(spark, tables_dir)
    return registry.registry_join_grad_year(t.encounters, t.registry).select(
        "encounterid", "received_at", "npi", "Grd_yr"
    )


def registry_latest_grad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry reduced to one row per provider number with its latest graduation year."""
    return registry.registry_latest_grad_year(_tables(spark, tables_dir).registry)


def registry_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider in the visits: registry rows, graduation years and how much the join multiplies visits."""
    t = _tables(spark, tables_dir)
    return registry.registry_coverage_report(t.encounters, t.registry)


def provider_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: visit volume, estimated panel, patient ages, female share, visit types, payer shares, tenure."""
    t = _tables(spark, tables_dir)
    return rollups.provider_profile(t.encounters, t.registry)


def annual_provider_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and calendar year: visits, distinct patients, gender flag and priced gross revenue."""
    t = _tables(spark, tables_dir)
    return rollups.annual_provider_revenue(pricing.price_encounters(t.encounters, t.fee_schedule), t.registry)


def mean_annual_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: mean yearly visits and revenue over the years above the volume limit."""
    return rollups.mean_annual_revenue(annual_provider_revenue(spark, tables_dir))


def practice_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct providers per practice."""
    return rollups.practice_size(_tables(spark, tables_dir).encounters)


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct female providers, male providers and practices in the visits."""
    return rollups.cohort_counts(_tables(spark, tables_dir).encounters)


def charlson_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charlson comorbidity score per patient over all their diagnosis codes."""
    t = _tables(spark, tables_dir)
    return risk.charlson_scores(t.encounters, t.charlson_map, t.charlson_weights)


def hcc_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition categories per patient and visit date after the category hierarchy."""
    t = _tables(spark, tables_dir)
    return risk.hcc_categories(t.encounters, t.hcc_map, t.hcc_hierarchy)


def patient_hcc_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition categories per patient and date, with patients lacking any category given the value 1."""
    t = _tables(spark, tables_dir)
    return risk.patient_hcc_filled(t.encounters, t.hcc_map, t.hcc_hierarchy)


def hcc_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly risk score per patient: the sum of the coefficients of the categories left that year."""
    t = _tables(spark, tables_dir)
    return risk.hcc_risk_score(t.encounters, t.hcc_map, t.hcc_hierarchy, t.hcc_weights)


def provider_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature table that feeds imputation, matching and pay allocation."""
    return feat.provider_features(_tables(spark, tables_dir))


def provider_features_deduped_hcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature table with each visit counted once rather than once per patient category."""
    return feat.provider_features(_tables(spark, tables_dir), hcc_fanout=False)


def fill_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature table with missing numeric values filled by column means."""
    return feat.fill_feature_means(provider_features(spark, tables_dir))


# ---- allocation, matching, gaps and tables over the study stages ----



def impute_provider_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature table completed by chained-equation imputation with regression trees."""
    return Study.from_dir(spark, tables_dir, imputation="cart").filled


def imputation_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per imputed feature and sweep, mean and SD of the imputed cells, to judge whether the trees have converged."""
    return impute.imputation_diagnostics(Study.from_dir(spark, tables_dir, imputation="cart").imputation_states)


def imputation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric feature: missing count, imputation method and predictors."""
    return impute.imputation_summary(provider_features(spark, tables_dir))


def gender_pay_gap_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study with tree imputation: 30 quantile gaps in pay between provider genders after matching."""
    return quantiles.quantile_gap_grid(Study.from_dir(spark, tables_dir, imputation="cart").matched_pay)


def practice_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per practice: pay pool after overhead, total panel and provider means used to risk-adjust pay."""
    return Study.from_dir(spark, tables_dir).pools


def pay_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's pay under the ten payment models."""
    return Study.from_dir(spark, tables_dir).pay


def provider_pay_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each provider would earn under each payment model, against fee-for-service pay."""
    s = Study.from_dir(spark, tables_dir)
    return allocation.provider_pay_impact(s.filled, s.pools)


def practice_pool_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per practice and payment model: total pay against the pool, to show models that over- or underspend it."""
    s = Study.from_dir(spark, tables_dir)
    return allocation.practice_pool_balance(allocation.provider_pay_impact(s.filled, s.pools), s.pools)


def cem_coarsen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with their numeric matching covariates cut into equal-width bins."""
    return coarsen_output(Study.from_dir(spark, tables_dir).coarsened)


def cem_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers kept by coarsened exact matching, with stratum ids and matching weights."""
    m = Study.from_dir(spark, tables_dir).matched
    return m.select("npi", "spec", "practiceid", F.col("prov_gdr").cast("int"), "stratum", "weight")


def matched_pay_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay-model rows kept by matching again on the pay table, as the study does before fitting gaps."""
    return Study.from_dir(spark, tables_dir).matched_pay


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider gender: providers available, matched, unmatched and the effective sample size."""
    s = Study.from_dir(spark, tables_dir)
    return matching.match_counts(s.coarsened, s.matched)


def quantile_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fee-for-service pay of male providers and the female-minus-male gap."""
    return quantiles.quantile_gap_grid(Study.from_dir(spark, tables_dir).pay, ["ffs_salary"], [0.5])


def quantile_gap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender gaps at the three quartiles for all ten pay models over all providers."""
    return quantiles.quantile_gap_grid(Study.from_dir(spark, tables_dir).pay)


def approx_quantile_gap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 pay gaps from approximate quantiles with bounded rank error, for very large tables."""
    return quantiles.quantile_gap_grid(Study.from_dir(spark, tables_dir).pay, approx_accuracy=10000)


def weighted_quantile_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 matched pay gaps using the matching weights."""
    return quantiles.weighted_quantile_gap_grid(Study.from_dir(spark, tables_dir).matched_pay_weighted)


def quantile_gap_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors, intervals and p-values for the 30 matched pay gaps."""
    return quantiles.quantile_gap_inference(Study.from_dir(spark, tables_dir).matched_pay)


def gender_pay_gap_study_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study with mean filling: raw visits to 30 matched quantile gaps in pay.

    The feature, pay and gap tables are written under ``provider_features``, ``pay_models`` and ``pay_gaps``
    in the shared work folder.
    """
    return materialize(quantiles.quantile_gap_grid(Study.from_dir(spark, tables_dir).matched_pay), "pay_gaps")


def pay_gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay gaps again with each known data-handling fault of the study corrected, singly and together."""
    return sensitivity.pay_gap_sensitivity(spark, _tables(spark, tables_dir))


def describe_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and SD of each numeric provider feature per provider gender."""
    d = describe.describe_continuous(Study.from_dir(spark, tables_dir).filled)
    return d.select("variable", "prov_gdr", "n", "mean", "sd")


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and within-gender percent of each provider specialty, zero cells included."""
    return describe.describe_categorical(Study.from_dir(spark, tables_dir).filled)


def anova_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-variance F test of each numeric provider feature between provider genders."""
    return describe.anova_test(Study.from_dir(spark, tables_dir).filled).select("variable", "f", "df1", "df2", "p")


def chi_square_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of specialty by provider gender."""
    counts = describe.describe_categorical(Study.from_dir(spark, tables_dir).filled)
    return describe.chi_square_test(counts)


def unmatched_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider panel characteristics by gender before matching."""
    prof = provider_profile(spark, tables_dir)
    return describe.stratified_report(prof, describe.PROFILE_VARIABLES).select(*describe.REPORT_COLUMNS)


def unmatched_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean annual visits and gross revenue by provider gender before matching."""
    rev = mean_annual_revenue(spark, tables_dir)
    return describe.stratified_report(rev, ["encounters", "gross_rev"]).select(*describe.REPORT_COLUMNS)


def pay_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visits and pay under the ten models by gender among matched providers."""
    variables = ["encounters", *_CFG.pay_outcomes]
    rep = describe.stratified_report(Study.from_dir(spark, tables_dir).matched_pay, variables)
    return rep.select(*describe.REPORT_COLUMNS)


def matched_pay_report_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay table among matched providers with the matching weights, to compare with the unweighted one."""
    variables = ["encounters", *_CFG.pay_outcomes]
    return describe.weighted_report(Study.from_dir(spark, tables_dir).matched_pay_weighted, variables)


def match_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariate balance between the genders before and after matching."""
    s = Study.from_dir(spark, tables_dir)
    return balance.match_balance(s.coarsened, s.matched)


def match_pair_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the female and male providers of a matching stratum still are, per covariate."""
    s = Study.from_dir(spark, tables_dir)
    return balance.match_pair_distance(s.coarsened, s.matched)


def matched_cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider characteristics by gender for all providers and for the matched ones."""
    s = Study.from_dir(spark, tables_dir)
    return balance.matched_cohort_report(s.filled, s.matched_features)


def comparison_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publishable comparison table of provider features by gender, written as one file."""
    table = describe.comparison_table(Study.from_dir(spark, tables_dir).filled)
    return loaders.write_single_file(table, new_work_dir(spark, "comparison_table"))


def pay_gap_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median gender gap in each pay model within each specialty."""
    return gaps.pay_gap_by_specialty(Study.from_dir(spark, tables_dir).pay)


def revenue_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: median annual revenue of male and female providers above the volume limit, and the gap."""
    return gaps.revenue_gap_by_year(annual_provider_revenue(spark, tables_dir))


def hybrid_share_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median gender gap in hybrid pay as the fee-for-service share moves from 0 to 1."""
    return gaps.hybrid_share_sweep(Study.from_dir(spark, tables_dir).pay)


# ---- data quality and descriptive reports ----



def encounter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit column: null counts and values failing the loader's validation rules."""
    return quality.encounter_quality_report(_tables(spark, tables_dir).encounters)


def duplicate_encounter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visit ids arrive more than once, as exact repeats or changed versions."""
    return quality.duplicate_encounter_report(_tables(spark, tables_dir).encounters)


def patient_gender_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose normalised gender disagrees between visits."""
    return quality.patient_gender_conflicts(_tables(spark, tables_dir).encounters)


def provider_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers recorded with more than one practice, specialty or gender code."""
    return quality.provider_attribute_conflicts(_tables(spark, tables_dir).encounters)


def unpriced_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit codes missing from the fee schedule, how often they occur and how they were priced."""
    t = _tables(spark, tables_dir)
    return quality.unpriced_code_report(pricing.price_encounters(t.encounters, t.fee_schedule), t.fee_schedule)


def visit_mix_by_gender_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and provider gender code: shares of new and established patient visits."""
    return reports.visit_mix_by_gender_year(_tables(spark, tables_dir).encounters)


def practice_payer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per practice: visits and the share covered by each payer, plus dual cover."""
    return reports.practice_payer_mix(_tables(spark, tables_dir).encounters)


def revenue_by_payer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and priced revenue per calendar year and payer class."""
    t = _tables(spark, tables_dir)
    return reports.revenue_by_payer_year(pricing.price_encounters(t.encounters, t.fee_schedule))


def practice_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per practice and year: visits, providers, patients and priced revenue."""
    t = _tables(spark, tables_dir)
    return reports.practice_revenue_by_year(pricing.price_encounters(t.encounters, t.fee_schedule))


def provider_panel_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's estimated panel against the distinct patients actually seen."""
    return reports.provider_panel_patients(_tables(spark, tables_dir).encounters)


def provider_panel_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: distinct patients and the mean and maximum Charlson score among them."""
    t = _tables(spark, tables_dir)
    return reports.provider_panel_risk(t.encounters, risk.charlson_scores(t.encounters, t.charlson_map, t.charlson_weights))


def comorbidity_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Charlson condition and provider gender: patients having it and their share."""
    t = _tables(spark, tables_dir)
    return reports.comorbidity_prevalence(t.encounters, t.charlson_map, t.charlson_weights)


def approx_payment_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of visit payment per provider."""
    t = _tables(spark, tables_dir)
    return reports.approx_payment_percentiles(pricing.price_encounters(t.encounters, t.fee_schedule))


def approx_patients_per_provider_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients per provider and year from sketches."""
    return reports.approx_patients_per_provider_year(_tables(spark, tables_dir).encounters)


# ---- visits in their latest version ----


def provider_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per provider, its attributes reconciled from visits and registry rows that disagree."""
    registry_rows = spark.read.parquet(table_path(tables_dir, "registry")).select("NPI", "gndr", "Grd_yr")
    return directory.provider_directory(arrivals.latest_valid(_tables(spark, tables_dir).encounters), registry_rows)


def revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each month's visits and revenue looked as late and corrected records kept arriving."""
    t = _tables(spark, tables_dir)
    return arrivals.revenue_completeness(t.encounters, t.fee_schedule)


def capitation_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each practice's yearly revenue shared out by attributed patients and their risk, beside fee-for-service pay.

    The attribution is written under ``patient_attribution`` in the shared work folder.
    """
    t = _tables(spark, tables_dir)
    latest = materialize(arrivals.latest_valid(t.encounters), "latest_visits")
    visits = pricing.price_encounters(latest, t.fee_schedule).withColumn("year", F.year("encounterdate"))
    attribution = materialize(settlement.attribute_patients(visits), "patient_attribution")
    return settlement.settle(visits, attribution, risk.hcc_risk_score(latest, t.hcc_map, t.hcc_hierarchy, t.hcc_weights))


# ---- loading, keys and current tables ----



def patient_visit_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense 1-based number for every distinct patient in sorted order."""
    return dense_index(_tables(spark, tables_dir).encounters, "patientuid", "visit_name")


def load_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw visit extract, quarantine bad rows and write the encounter table."""
    valid, _ = loaders.load_encounters(spark, table_path(tables_dir, "encounters"), new_work_dir(spark, "load_encounters"))
    return valid


def load_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep provider number and graduation year of the wide registry file and write them."""
    return loaders.load_registry(spark, table_path(tables_dir, "registry"), new_work_dir(spark, "load_registry"))


def upsert_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge visit arrivals into the current table keyed by encounter id, latest arrival winning."""
    t = _tables(spark, tables_dir)
    return loaders.upsert_encounters(spark, t.encounters, new_work_dir(spark, "upsert_encounters"))


def provider_features_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature table built from the current version of each visit."""
    t = _tables(spark, tables_dir)
    current = loaders.upsert_encounters(spark, t.encounters, new_work_dir(spark, "provider_features_current"))
    return feat.provider_features(t.with_encounters(current))


# ---- streaming: each job reads the visit file as a stream of arrivals ----


def stream_encounter_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream visit arrivals into the validated current table, resumable after a stop."""
    store = ingest.stream_encounter_ingest(spark, table_path(tables_dir, "encounters"), new_work_dir(spark, "stream_ingest"))
    return store.current.read()


def stream_annual_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per-provider yearly visits, patients and revenue current from a stream of arrivals."""
    t = _tables(spark, tables_dir)
    return views.stream_annual_revenue(
        spark, table_path(tables_dir, "encounters"), t.fee_schedule, new_work_dir(spark, "stream_annual_revenue")
    )


def stream_practice_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visit counts per practice from a stream, with late arrivals reported apart."""
    return views.stream_practice_monthly_volume(
        spark, table_path(tables_dir, "encounters"), new_work_dir(spark, "stream_practice_monthly_volume")
    )


def stream_patient_first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each patient's first visit and provider from a stream of arrivals."""
    return views.stream_patient_first_visit(
        spark, table_path(tables_dir, "encounters"), new_work_dir(spark, "stream_patient_first_visit")
    )


def stream_charlson_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each patient's Charlson score current as diagnosis codes stream in."""
    t = _tables(spark, tables_dir)
    return views.stream_charlson_scores(
        spark, table_path(tables_dir, "encounters"), t.charlson_map, t.charlson_weights,
        new_work_dir(spark, "stream_charlson_scores"),
    )
