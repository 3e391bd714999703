"""The study with its data-handling faults corrected, against the study itself and plain counts."""

from cohortspark.operators.risk import patient_risk
from cohortspark.plans import jobs
from cohortspark.plans.sensitivity import corrected_studies
from cohortspark.session import checkpoint_root
from cohortspark.sources import fs
from cohortspark.sources.tables import StudyTables
from tests.compare import rows_of_spark

FIGURES = ["outcome", "tau", "intercept", "slope", "n0", "n1"]


def test_scenarios_start_from_the_published_study(spark, sf0001):
    gaps = jobs.pay_gap_sensitivity(spark, sf0001).cache()
    assert gaps.count() == 420 == gaps.select("scenario", "sample", "outcome", "tau").distinct().count()
    part = lambda scenario, sample: rows_of_spark(gaps.where(f"scenario = '{scenario}' and sample = '{sample}'"), FIGURES)
    assert part("published", "matched") == rows_of_spark(jobs.gender_pay_gap_study_mean_fill(spark, sf0001), FIGURES)
    published = part("published", "all")
    assert published == rows_of_spark(jobs.quantile_gap_grid(spark, sf0001), FIGURES)
    assert all(part(scenario, "all") != published for scenario in ("current_visits", "visits_once", "coefficients", "combined"))


def test_scenarios_share_what_they_take_from_the_visits(spark, sf0001):
    summed = lambda: len(fs.list_names(spark, f"{checkpoint_root(spark)}/visit_cells"))
    before = summed()
    for study in corrected_studies(spark, StudyTables.from_dir(spark, sf0001)).values():
        study.filled
    # Once for all arrivals and once for the latest versions.
    assert summed() - before == 2


def test_categories_count_by_coefficient(spark):
    """All rows are made up: two categories on one date, one of them again later, and a patient without any."""
    visits = spark.createDataFrame(
        [("a", "2015-01-01", "X1"), ("a", "2015-01-01", "x.2"), ("a", "2015-03-01", "X1"), ("a", "2015-04-01", "Q"), ("b", "2015-01-01", "Q")],
        "patientuid string, day string, encounterdiagnosiscode string").selectExpr("patientuid", "date(day) encounterdate", "encounterdiagnosiscode")
    codes = spark.createDataFrame([("X1", 2015, 10), ("X2", 2015, 20)], "code string, year int, category int")
    ranks = spark.createDataFrame([], "higher int, lower int")
    weights = spark.createDataFrame([(10, 0.25)], "category int, coefficient double")
    prefixes = spark.createDataFrame([("ZZ", "none")], "prefix string, condition string")
    conditions = spark.createDataFrame([("none", 1, None)], "condition string, weight int, outranks string")
    for table, total in ((weights, 0.5), (None, 40.0)):
        rows = patient_risk(visits, prefixes, conditions, codes, ranks, hcc_weights=table).collect()
        assert {r["patientuid"]: (r["hcc_rows"], r["hcc_sum"]) for r in rows} == {"a": (3, total), "b": (1, 1.0)}
