"""Study-level operators checked against brute-force computations over their own inputs."""

import math

import pytest

from cohortspark.operators import balance, gaps, matching, quantiles
from cohortspark.plans.study import Study
from cohortspark.plans import jobs


def _disc(values, tau):
    """The ceil(n * tau)-th smallest value, or None for an empty list."""
    v = sorted(values)
    if not v:
        return None
    return v[max(1, math.ceil(len(v) * tau)) - 1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def study(request, spark, sf001, odd):
    return Study.from_dir(spark, sf001 if request.param == "sf0.01" else odd)


@pytest.fixture(scope="module")
def pay_rows(study):
    return [r.asDict() for r in study.pay.collect()]


def test_pay_gap_by_specialty(study, pay_rows):
    got = {(r["spec"], r["outcome"]): r for r in gaps.pay_gap_by_specialty(study.pay).collect()}
    specs = {r["spec"] for r in pay_rows if r["spec"] is not None}
    assert len(got) == 10 * len(specs)
    for spec in specs:
        for outcome in study.config.pay_outcomes:
            rows = [r for r in pay_rows if r["spec"] == spec and r[outcome] is not None and r["prov_gdr"] is not None]
            g0 = [r[outcome] for r in rows if r["prov_gdr"] == 0]
            g1 = [r[outcome] for r in rows if r["prov_gdr"] == 1]
            want0, want1 = _disc(g0, 0.5), _disc(g1, 0.5)
            row = got[(spec, outcome)]
            assert (row["n0"], row["n1"]) == (len(g0), len(g1))
            assert row["intercept"] == pytest.approx(want0)
            assert row["slope"] == (pytest.approx(want1 - want0) if g0 and g1 else None)


def test_hybrid_share_sweep(study, pay_rows):
    got = {(round(r["ffs_share"], 6), r["model"]): r for r in gaps.hybrid_share_sweep(study.pay).collect()}
    assert len(got) == 22
    for i in range(11):
        s = i / 10
        for model, base in gaps.HYBRID_BASES:
            vals = [
                (r["prov_gdr"], s * r["ffs_salary"] + (1 - s) * r[base])
                for r in pay_rows
                if r["ffs_salary"] is not None and r[base] is not None and r["prov_gdr"] is not None
            ]
            g0 = [v for g, v in vals if g == 0]
            g1 = [v for g, v in vals if g == 1]
            row = got[(round(s, 6), model)]
            assert (row["n0"], row["n1"]) == (len(g0), len(g1))
            if g0:
                assert row["intercept"] == pytest.approx(_disc(g0, 0.5), rel=1e-9)
            if g0 and g1:
                assert row["slope"] == pytest.approx(_disc(g1, 0.5) - _disc(g0, 0.5), rel=1e-9, abs=1e-6)


def test_hybrid_sweep_at_eight_tenths_matches_the_hybrid_models(study):
    sweep = {r["model"]: r for r in gaps.hybrid_share_sweep(study.pay).collect() if abs(r["ffs_share"] - 0.8) < 1e-9}
    grid = {r["outcome"]: r for r in quantiles.quantile_gap_grid(study.pay, ["hybrid_charl", "hybrid_hcc"], [0.5]).collect()}
    for model in ("charl", "hcc"):
        a, b = sweep[model], grid[f"hybrid_{model}"]
        assert (a["n0"], a["n1"]) == (b["n0"], b["n1"])
        if a["intercept"] is not None:
            assert a["intercept"] == pytest.approx(b["intercept"], rel=1e-9)


def test_revenue_gap_by_year(spark, sf001):
    annual = jobs.annual_provider_revenue(spark, sf001)
    rows = [r.asDict() for r in annual.collect()]
    got = {r["enc_year"]: r for r in gaps.revenue_gap_by_year(annual).collect()}
    kept = [r for r in rows if r["enc_year"] is not None and r["encounters"] > 50 and r["gross_rev"] is not None and r["prov_gdr"] is not None]
    years = {r["enc_year"] for r in kept}
    assert set(got) == years
    for y in years:
        g0 = [float(r["gross_rev"]) for r in kept if r["enc_year"] == y and r["prov_gdr"] == 0]
        g1 = [float(r["gross_rev"]) for r in kept if r["enc_year"] == y and r["prov_gdr"] == 1]
        row = got[y]
        assert (row["n0"], row["n1"]) == (len(g0), len(g1))
        assert row["median_m"] == (pytest.approx(_disc(g0, 0.5)) if g0 else None)
        assert row["median_f"] == (pytest.approx(_disc(g1, 0.5)) if g1 else None)


def test_matching_laws(study):
    coarsened = [r.asDict() for r in study.coarsened.collect()]
    matched = [r.asDict() for r in study.matched.collect()]
    strata = {}
    for r in coarsened:
        key = (r["yrs_prac_bin"], r["encounters_bin"], r["spec"], r["practiceid"])
        strata.setdefault(key, []).append(r)
    keep = {k for k, rs in strata.items() if {r["prov_gdr"] for r in rs} >= {0, 1}}
    want = {(r["npi"], r["spec"], r["practiceid"]) for k in keep for r in strata[k]}
    assert {(r["npi"], r["spec"], r["practiceid"]) for r in matched} == want
    controls = [r for r in matched if r["prov_gdr"] == 0]
    assert sum(r["weight"] for r in controls) == pytest.approx(len(controls))
    assert all(r["weight"] == 1.0 for r in matched if r["prov_gdr"] == 1)
    ids = {}
    for r in matched:
        ids.setdefault(r["stratum"], set()).add((r["yrs_prac_bin"], r["encounters_bin"], r["spec"], r["practiceid"]))
    assert all(len(v) == 1 for v in ids.values())


def test_match_counts(study):
    counts = {r["prov_gdr"]: r for r in matching.match_counts(study.coarsened, study.matched).collect()}
    matched = [r.asDict() for r in study.matched.collect()]
    for g, row in counts.items():
        rows = [r for r in matched if r["prov_gdr"] == g]
        assert row["matched"] == len(rows)
        assert row["all_rows"] == row["matched"] + row["unmatched"]


def test_match_balance_numeric_rows(study):
    coarsened = [r.asDict() for r in study.coarsened.collect()]
    got = {(r["sample"], r["covariate"]): r for r in balance.match_balance(study.coarsened, study.matched).collect()}
    t = [r["yrs_prac"] for r in coarsened if r["prov_gdr"] == 1]
    c = [r["yrs_prac"] for r in coarsened if r["prov_gdr"] == 0]
    if not t or not c:
        pytest.skip("this sample lacks one of the groups")
    row = got[("all", "yrs_prac")]
    assert row["mean_t"] == pytest.approx(sum(t) / len(t))
    assert row["mean_c"] == pytest.approx(sum(c) / len(c))
    xs = sorted(set(t + c))
    diffs = [abs(sum(v <= x for v in t) / len(t) - sum(v <= x for v in c) / len(c)) for x in xs]
    assert row["ecdf_max"] == pytest.approx(max(diffs))
    assert row["ecdf_mean"] == pytest.approx(sum(diffs) / len(diffs))
    if len(t) > 1:
        m = sum(t) / len(t)
        s = math.sqrt(sum((v - m) ** 2 for v in t) / (len(t) - 1))
        if s > 0:
            assert row["smd"] == pytest.approx((row["mean_t"] - row["mean_c"]) / s)
