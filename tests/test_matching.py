"""Matching, balance and pay on providers that do match, against plain computations.  All providers are made up."""

import math
import random
from collections import defaultdict
from statistics import NormalDist

import pytest

from cohortspark.functions.running import running_totals
from cohortspark.operators import allocation, balance, matching, quantiles

FIELDS = ["npi", "spec", "practiceid", "prov_gdr", "encounters", "panel", "charl", "hcc", "gross_rev", "grp_size", "mean_age", "gdr", "yrs_prac"]
SCHEMA = ("npi bigint, spec string, practiceid string, prov_gdr int, encounters bigint, panel double, charl double, hcc double, "
          "gross_rev double, grp_size double, mean_age double, gdr double, yrs_prac double")


def providers():
    rng = random.Random(11)
    rows = [(i, rng.choice("XY"), rng.choice(["P1", "P2", "P3"]), rng.choice([0, 0, 1]), rng.choice([60, 300, 2000]) + rng.randrange(100), float(rng.randint(20, 900)),
             rng.random() * 3, rng.random() * 90, float(rng.randint(10**4, 10**6)), 3.0, 40 + 20 * rng.random(), rng.random(), float(rng.choice([2, 3, 20, 38])))
            for i in range(120)]
    rows += [(200, "X", "P4", 1, 100, 50.0, 0.0, 1.0, 5e4, 2.0, 50.0, 0.5, 3.0), (201, "X", "P4", 0, 100, 50.0, 0.0, 1.0, 7e4, 2.0, 50.0, 0.5, 3.0),
             (202, None, "P4", 0, 100, 50.0, 0.0, 1.0, None, 2.0, 50.0, 0.5, 3.0), (None, "Y", None, 1, 90, 10.0, 1.0, 1.0, 9e4, 1.0, 50.0, 0.5, 3.0)]
    return [dict(zip(FIELDS, row)) for row in rows]


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame([tuple(r.values()) for r in providers()], SCHEMA).cache()


@pytest.fixture(scope="module")
def coarsened(features):
    return matching.coarsen(matching.usable_rows(features), matching.NUMERIC_COVARIATES).cache()


@pytest.fixture(scope="module")
def matched(coarsened):
    return matching.cem_match(coarsened).cache()


def usable():
    return [r for r in providers() if r["spec"] and r["practiceid"]]


def strata():
    """Strata holding both groups, from bins worked out here."""
    rows = usable()
    k = math.ceil(math.log2(len(rows)) + 1)
    found = defaultdict(list)
    for r in rows:
        bins = []
        for c in ("yrs_prac", "encounters"):
            low, high = min(x[c] for x in rows), max(x[c] for x in rows)
            bins.append(min(math.floor((r[c] - low) / ((high - low) / k)) + 1, k))
        found[*bins, r["spec"], r["practiceid"]].append(r)
    return {key: rs for key, rs in found.items() if {r["prov_gdr"] for r in rs} == {0, 1}}


def test_bins_weights_and_effective_size(coarsened, matched):
    want = strata()
    n_t, n_c = (sum(r["prov_gdr"] == g for rs in want.values() for r in rs) for g in (1, 0))
    assert n_t > 20 and n_c > 20
    weights = {}
    for rs in want.values():
        t = sum(r["prov_gdr"] for r in rs)
        weights |= {r["npi"]: 1.0 if r["prov_gdr"] else t / (len(rs) - t) * n_c / n_t for r in rs}
    got = {r["npi"]: r for r in matched.collect()}
    assert {npi: r["weight"] for npi, r in got.items()} == pytest.approx(weights)
    for (years, visits, *_), rs in want.items():
        assert len({got[r["npi"]]["stratum"] for r in rs}) == 1
        assert {(got[r["npi"]]["yrs_prac_bin"], got[r["npi"]]["encounters_bin"]) for r in rs} == {(years, visits)}
    assert len({r["stratum"] for r in got.values()}) == len(want)
    counts = {r["prov_gdr"]: r for r in matching.match_counts(coarsened, matched).collect()}
    controls = [w for npi, w in weights.items() if not got[npi]["prov_gdr"]]
    assert counts[0]["ess"] == pytest.approx(sum(controls) ** 2 / sum(w * w for w in controls)) and counts[1]["ess"] == n_t


def test_null_bins_make_strata_of_their_own(spark):
    rows = [(g, *bins, "X", "P") for g in (0, 1) for bins in ((None, 1), (1, None), (None, None))]
    table = spark.createDataFrame(rows, "prov_gdr int, yrs_prac_bin int, encounters_bin int, spec string, practiceid string")
    assert matching.cem_match(table).select("stratum").distinct().count() == 3


def test_balance_of_the_matched_sample(coarsened, matched):
    got = {r["covariate"]: r for r in balance.match_balance(coarsened, matched).where("sample = 'matched'").collect()}
    rows = [r.asDict() for r in matched.collect()]
    for c in ("yrs_prac", "encounters", "spec=X", "practiceid=P2"):
        x = (lambda r: float(r[c])) if "=" not in c else (lambda r: float(r[c.split("=")[0]] == c.split("=")[1]))
        sides = {g: [(x(r), r["weight"]) for r in rows if r["prov_gdr"] == g] for g in (0, 1)}
        total = {g: sum(w for _, w in side) for g, side in sides.items()}
        mean = {g: sum(v * w for v, w in side) / total[g] for g, side in sides.items()}
        share = lambda g, at: sum(w for v, w in sides[g] if v <= at) / total[g]
        gaps = [abs(share(1, at) - share(0, at)) for at in {x(r) for r in rows}]
        assert (got[c]["mean_t"], got[c]["mean_c"]) == pytest.approx((mean[1], mean[0]))
        assert (got[c]["ecdf_mean"], got[c]["ecdf_max"]) == pytest.approx((sum(gaps) / len(gaps), max(gaps)), abs=1e-12)


def test_pair_distance(coarsened, matched):
    pairs = [(a, b) for rs in strata().values() for a in rs if a["prov_gdr"] for b in rs if not b["prov_gdr"]]
    got = {r["covariate"]: r for r in balance.match_pair_distance(coarsened, matched).collect()}
    assert set(got) == {r["covariate"] for r in balance.match_balance(coarsened, matched).collect()}
    for c in ("yrs_prac", "encounters"):
        treated = [r[c] for r in usable() if r["prov_gdr"]]
        mean = sum(treated) / len(treated)
        sd = math.sqrt(sum((v - mean) ** 2 for v in treated) / (len(treated) - 1))
        want = sum(abs(a[c] - b[c]) for a, b in pairs) / len(pairs)
        assert (got[c]["pairs"], got[c]["pair_dist"], got[c]["std_pair_dist"]) == pytest.approx((len(pairs), want, want / sd))
    assert all(r["pairs"] == len(pairs) and r["pair_dist"] == 0 for c, r in got.items() if "=" in c)
    none = {r["covariate"]: tuple(r)[1:] for r in balance.match_pair_distance(coarsened, matched.limit(0)).collect()}
    assert set(none) == set(got) and set(none.values()) == {(0, None, None)}


def divide(a, b):
    return None if a is None or not b else a / b


def pay_of(r, practice):
    """Pay under the ten models by the formulas, None where a term is missing."""
    total = lambda c: None if any(x[c] is None for x in practice) else sum(x[c] for x in practice)
    mean = lambda c: divide(total(c), len(practice))
    pool = None if total("gross_rev") is None else total("gross_rev") * 0.66
    times = lambda *xs: None if None in xs else math.prod(xs)
    cap = divide(times(pool, r["panel"]), total("panel"))
    age, sex, charl, hcc = (divide(r[c], mean(c)) for c in ("mean_age", "gdr", "charl", "hcc"))
    pay = {"ffs_salary": times(r["gross_rev"], 0.66), "cap_salary": cap, "cap_salary_ra_age": times(cap, age),
           "cap_salary_ra_age_sex": times(cap, age, sex), "cap_salary_ra_charl": times(cap, age, sex, charl),
           "cap_salary_ra_hcc": times(cap, age, sex, hcc), "cap_salary_ra_charl_o": times(cap, charl), "cap_salary_ra_hcc_o": times(cap, hcc)}
    for name in ("charl", "hcc"):
        parts = pay["ffs_salary"], pay[f"cap_salary_ra_{name}"]
        pay[f"hybrid_{name}"] = None if None in parts else 0.8 * parts[0] + 0.2 * parts[1]
    return pay


def test_pay_under_every_model_and_practice_totals(features):
    pools = allocation.practice_pool(features)
    rows = providers()
    practices = {p: [r for r in rows if r["practiceid"] == p] for p in {r["practiceid"] for r in rows}}
    want = {(r["npi"], model): pay for r in rows for model, pay in pay_of(r, practices[r["practiceid"]]).items()}
    # A second specialty of a provider adds no row.
    impact = allocation.provider_pay_impact(features.union(features.where("npi = 5").replace({"X": "Z", "Y": "Z"}, subset=["spec"])), pools)
    got = {(r["npi"], r["model"]): r for r in impact.collect()}
    assert impact.count() == len(want) == len(rows) * 10
    for key, pay in want.items():
        assert got[key]["pay"] == (None if pay is None else pytest.approx(pay))
        assert got[key]["ratio"] == (None if divide(pay, want[key[0], "ffs_salary"]) is None else pytest.approx(pay / want[key[0], "ffs_salary"]))
    for r in allocation.practice_pool_balance(impact, pools).collect():
        pays = [want[x["npi"], r["model"]] for x in practices[r["practiceid"]]]
        total = None if None in pays else sum(pays)
        assert r["providers"] == len(pays) and r["total_pay"] == (None if total is None else pytest.approx(total))
        if r["model"] in ("ffs_salary", "cap_salary") and r["ratio"] is not None:
            assert r["ratio"] == pytest.approx(1)
    paid = {tuple(round(v, 4) if isinstance(v, float) else v for v in (r["practiceid"], r["ffs_salary"], r["hybrid_hcc"]))
            for r in allocation.pay_models(features, pools).collect()}
    assert paid == {tuple(round(v, 4) if isinstance(v, float) else v for v in (r["practiceid"], want[r["npi"], "ffs_salary"], want[r["npi"], "hybrid_hcc"])) for r in rows}


def test_running_totals_of_one_large_group(spark):
    rng = random.Random(2)
    rows = [("hot", i, rng.randint(0, 9)) for i in range(3000)] + [("b", 5, 1), ("b", -1, 2), (None, 1, 7)]
    got = running_totals(spark.createDataFrame(rows, "k string, x int, n bigint").repartition(6), ["k"], "x", ["n"]).collect()
    want, so_far = {}, defaultdict(int)
    for k, x, n in sorted(rows, key=lambda r: r[1]):
        so_far[k] += n
        want[k, x] = so_far[k]
    assert {(r["k"], r["x"]): r["n_upto"] for r in got} == want and all(r["n_all"] == so_far[r["k"]] for r in got)


def test_quantiles_of_matched_pay(spark):
    """Plain, weighted and inferred gaps against sorted lists, with ties and an outcome that one group lacks."""
    rng = random.Random(4)
    rows = [(i % 2, float(rng.randint(0, 30)), None if i % 2 else 1.5, rng.choice([0.5, 1.0, 2.0])) for i in range(201)]
    table = spark.createDataFrame(rows, "prov_gdr int, a double, b double, weight double")
    taus = [0.25, 0.5, 0.9]
    side = {g: sorted((a, w) for h, a, _, w in rows if h == g) for g in (0, 1)}
    rank = lambda g, u: side[g][max(1, math.ceil(len(side[g]) * u)) - 1][0]

    def weighted(g, tau):
        total, upto = sum(w for _, w in side[g]), 0
        for a, w in side[g]:
            upto += w
            if upto >= tau * total:
                last = a
                break
        return last

    plain = {(r["outcome"], r["tau"]): r for r in quantiles.quantile_gap_grid(table, ["a", "b"], taus).collect()}
    by_weight = {(r["outcome"], r["tau"]): r for r in quantiles.weighted_quantile_gap_grid(table, outcomes=["a", "b"], taus=taus).collect()}
    inferred = {(r["outcome"], r["tau"], r["term"]): r for r in quantiles.quantile_gap_inference(table, ["a", "b"], taus).collect()}
    assert len(inferred) == 12
    for tau in taus:
        assert (plain["a", tau]["intercept"], plain["a", tau]["slope"]) == (rank(0, tau), rank(1, tau) - rank(0, tau))
        assert (plain["b", tau]["intercept"], plain["b", tau]["slope"], plain["b", tau]["n1"]) == (1.5, None, 0)
        assert (by_weight["a", tau]["intercept"], by_weight["a", tau]["slope"]) == (weighted(0, tau), weighted(1, tau) - weighted(0, tau))
        row = inferred["a", tau, "slope"]
        assert row["estimate"] == rank(1, tau) - rank(0, tau) and row["n"] == 201
        z, z975, phi = NormalDist().inv_cdf(tau), NormalDist().inv_cdf(0.975), NormalDist().pdf
        h = 201 ** (-1 / 3) * z975 ** (2 / 3) * (1.5 * phi(z) ** 2 / (2 * z * z + 1)) ** (1 / 3)
        while tau - h <= 0 or tau + h >= 1:
            h /= 2
        v = sum(tau * (1 - tau) / len(side[g]) * ((rank(g, tau + h) - rank(g, tau - h)) / (2 * h)) ** 2 for g in (0, 1))
        assert row["se"] == pytest.approx(math.sqrt(v), rel=1e-6)
