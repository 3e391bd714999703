"""Jobs over the latest version of each visit, against reference SQL on ordinary and on odd tables."""

import pytest
from cohortspark.plans import jobs
from tests.compare import assert_same, duck, sql_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(spark, tables_dir):
    con = duck(tables_dir)
    latest = sql_text("latest_visits")
    con.execute(f"CREATE TABLE latest_visits AS {latest}")
    valid = latest.split("QUALIFY")[0]
    for name, rows in (("latest_priced", "SELECT * FROM latest_visits"), ("valid_priced", valid)):
        # The pricing query reads a table named encounters.
        priced = sql_text("price_encounters").replace("FROM encounters e", "FROM picked e")
        con.execute(f"CREATE TABLE {name} AS WITH picked AS ({rows}) SELECT * FROM ({priced})")
    return con


def test_provider_directory(spark, con, tables_dir):
    assert_same(jobs.provider_directory(spark, tables_dir), con, sql_text("provider_directory"))
