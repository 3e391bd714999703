"""Reports keep every row they name where a sample, a stratum or a variable has no values."""

import pytest

from cohortspark.operators.balance import match_balance
from cohortspark.operators.matching import cem_match

SCHEMA = "prov_gdr int, x double, empty double, weight double"


@pytest.fixture(scope="module")
def rows(spark):
    data = [(0, 1.0, None, 2.0), (0, 3.0, None, 2.0), (1, 4.0, None, 2.0), (1, 8.0, None, 2.0), (1, None, None, 2.0), (None, 9.0, None, 2.0)]
    return spark.createDataFrame(data, SCHEMA)


def _report(df):
    return {r["variable"]: r.asDict() for r in df.collect()}


def test_balance_has_both_samples_when_nothing_matches(spark):
    data = [(0, "A", "P", 1.0, 5.0, 0, 0), (1, "B", "P", 2.0, 7.0, 0, 0), (1, "B", "P", 4.0, 9.0, 0, 0)]
    df = spark.createDataFrame(data, "prov_gdr int, spec string, practiceid string, yrs_prac double, encounters double, yrs_prac_bin int, encounters_bin int")
    found = {(r["sample"], r["covariate"]): r for r in match_balance(df, cem_match(df)).collect()}
    names = ["yrs_prac", "encounters", "spec=A", "spec=B", "practiceid=P"]
    assert set(found) == {(s, c) for s in ("all", "matched") for c in names}
    assert found["all", "yrs_prac"]["mean_t"] == 3.0 and found["matched", "yrs_prac"]["mean_t"] is None
