"""Core operators against reference SQL that performs the literal row-level joins."""

import pytest

from cohortspark.plans import jobs
from tests.compare import assert_same, duck, sql_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


def test_price_encounters(spark, con, tables_dir):
    df = jobs.price_encounters(spark, tables_dir)
    assert_same(df, con, sql_text("price_encounters"), ["encounterid", "received_at", "encountertypecode", "payment"])


def test_registry_join_grad_year(spark, con, tables_dir):
    df = jobs.registry_join_grad_year(spark, tables_dir)
    assert_same(df, con, sql_text("registry_join_grad_year"), ["encounterid", "received_at", "npi", "Grd_yr"])


def test_charlson_scores(spark, con, tables_dir):
    assert_same(jobs.charlson_scores(spark, tables_dir), con, sql_text("charlson_scores"))


def test_hcc_categories(spark, con, tables_dir):
    assert_same(jobs.hcc_categories(spark, tables_dir), con, sql_text("hcc_categories"))


def test_provider_features_equals_literal_join(spark, con, tables_dir):
    assert_same(jobs.provider_features(spark, tables_dir), con, sql_text("provider_features"), rel_tol=1e-9)


def test_practice_size(spark, con, tables_dir):
    assert_same(jobs.practice_size(spark, tables_dir), con, sql_text("practice_size"))


def test_cohort_counts(spark, con, tables_dir):
    assert_same(jobs.cohort_counts(spark, tables_dir), con, sql_text("cohort_counts"))
