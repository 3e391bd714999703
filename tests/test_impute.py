"""Chained tree imputation: the laws every completed table must satisfy, and resumption."""

import os
import random
import tempfile

import numpy as np
import pytest

from cohortspark.operators.impute import (
    _start, best_split, completed, draw_from_leaves, imputation_diagnostics, imputation_states, imputation_summary, impute_chained,
)

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    # Made-up provider rows: three numeric columns with holes, a repeated specialty, a null key part.
    rng = random.Random(7)
    rows = []
    for i in range(60):
        a = None if i % 7 == 0 else float(rng.randint(0, 20))
        b = None if i % 5 == 0 else round(rng.random() * 100, 3)
        c = float(i % 4)
        spec = None if i == 3 else ["X", "Y", "Z"][i % 3]
        practice = None if i == 4 else f"P{i % 6}"
        rows.append((1000 + i, spec, practice, i % 2, a, b, c))
    return spark.createDataFrame(rows, "npi bigint, spec string, practiceid string, prov_gdr int, a double, b double, c double")


def _run(table, sweeps, work_dir=None, seed=123):
    work_dir = work_dir or tempfile.mkdtemp(prefix="impute-test-")
    return impute_chained(table, work_dir, columns=COLUMNS, sweeps=sweeps, seed=seed)


def _by_key(df):
    return {(r["npi"], r["spec"], r["practiceid"]): r for r in df.collect()}


def test_imputation_laws(table):
    before = _by_key(table)
    after = _by_key(_run(table, 3))
    assert before.keys() == after.keys()
    for col in COLUMNS:
        observed = {r[col] for r in before.values() if r[col] is not None}
        for k, r in before.items():
            if r[col] is not None:
                assert after[k][col] == r[col]
            else:
                assert after[k][col] in observed
    for k, r in before.items():
        for other in ("npi", "spec", "practiceid", "prov_gdr"):
            assert after[k][other] == r[other]


def test_same_seed_same_table(table):
    assert _by_key(_run(table, 2)) == _by_key(_run(table, 2))


def test_resume_equals_uninterrupted(table):
    work = tempfile.mkdtemp(prefix="impute-resume-")
    _run(table, 1, work)
    resumed = _run(table, 3, work)
    assert _by_key(resumed) == _by_key(_run(table, 3))


def test_column_without_observed_value_stays_null(spark):
    df = spark.createDataFrame(
        [(1, "X", "P", 0, None, 1.0), (2, "X", "P", 1, None, None), (3, "Y", "P", 0, None, 3.0)],
        "npi bigint, spec string, practiceid string, prov_gdr int, a double, b double",
    )
    out = _by_key(impute_chained(df, tempfile.mkdtemp(prefix="impute-null-"), columns=["a", "b"], sweeps=1))
    assert all(r["a"] is None for r in out.values())
    assert out[(2, "X", "P")]["b"] in (1.0, 3.0)


def _gain(y, low):
    """Fall in squared error by a split, computed plainly."""
    error = lambda v: sum((a - sum(v) / len(v)) ** 2 for a in v)
    return error(y) - error([a for a, b in zip(y, low) if b]) - error([a for a, b in zip(y, low) if not b])


def test_best_split_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(20):
        x, y = rng.integers(0, 8, (30, 3)).astype(float), rng.random(30)
        column, value = best_split(x, y, 5)
        ways = [(c, v) for c in range(3) for v in set(x[:, c]) if 5 <= (x[:, c] <= v).sum() <= 25]
        best = max(_gain(y.tolist(), x[:, c] <= v) for c, v in ways)
        assert _gain(y.tolist(), x[:, column] <= value) == pytest.approx(best)


def test_leaves_keep_groups_apart_and_reach_every_donor():
    x = np.repeat([0.0, 1.0, 2.0], 5)[:, None]
    y = np.arange(15) + 100 * x[:, 0]
    drawn = draw_from_leaves(x, y, np.repeat([0.0, 1.0, 2.0], 200)[:, None], np.arange(600), 5)
    assert [set(drawn[i : i + 200]) for i in (0, 200, 400)] == [set(y[i : i + 5]) for i in (0, 5, 10)]


def test_shared_and_single_tasks_grow_the_same_trees(spark):
    """Whole numbers, so that sums don't depend on their order; repeated rows and a leaf that nothing splits."""
    rng = random.Random(9)
    rows = []
    for i in range(240):
        a = rng.randint(0, 12)
        rows.append((i, "XYZ"[a % 3], f"P{i % 5}", i % 2, None if i % 6 == 0 else float(a), None if i % 5 == 1 else float(a * a // 4 + rng.randint(0, 3)),
                     float(rng.randint(0, 4)), 7.0 if i % 3 else None))
    rows += [rows[0], rows[1]] * 2
    table = spark.createDataFrame(rows, "npi bigint, spec string, practiceid string, prov_gdr int, a double, b double, c double, d double")

    def run(node_rows, sweeps=1):
        work = tempfile.mkdtemp(prefix="impute-nodes-")
        return sorted(map(tuple, impute_chained(table, work, ["a", "b", "c", "d"], sweeps, node_rows=node_rows).collect()))

    alone = run(1000)
    assert run(60) == alone
    assert len(alone) == 244 and all(None not in row for row in alone)


def test_columns_with_few_observed_rows_share_a_job(spark):
    """Made-up rows, most of them without a value in either column."""
    rng = random.Random(3)
    rows = [(i, "XYZ"[i % 3], i % 2, float(i % 11) if i % 5 == 0 else None, float(i % 7 * (i % 3)) if i % 6 == 1 else None, float(rng.randint(0, 9)))
            for i in range(250)]
    table = spark.createDataFrame(rows, "npi bigint, spec string, prov_gdr int, a double, b double, c double")

    def run(node_rows):
        work = tempfile.mkdtemp(prefix="impute-few-")
        found = impute_chained(table, work, COLUMNS, 2, node_rows=node_rows).collect()
        return sorted(map(tuple, found)), {name.split("-")[0] for name in os.listdir(work)}

    assert run(60) == run(1000)
    assert run(60)[1] == {"start", "after"}


def test_diagnostics_describe_the_imputed_cells(table):
    states = imputation_states(table, tempfile.mkdtemp(prefix="impute-diagnostics-"), COLUMNS, 3, sweeps_per_write=2)
    found = {(r["column_name"], r["sweep"]): r for r in imputation_diagnostics(states).collect()}
    assert set(found) == {(c, s) for c in "ab" for s in (1, 2, 3)}
    after = _by_key(completed(states, table, 3))
    cells = [after[k]["a"] for k, r in _by_key(table).items() if r["a"] is None]
    assert found["a", 3]["n_imputed"] == len(cells)
    assert found["a", 3]["mean"] == pytest.approx(np.mean(cells)) and found["a", 3]["sd"] == pytest.approx(np.std(cells, ddof=1))


def test_starting_values_take_one_plan_for_any_number_of_columns(spark):
    """Made-up rows with holes in every column."""
    names = [f"c{i}" for i in range(8)]
    rows = [(i, "XY"[i % 2], i % 2, *(None if (i + j) % 3 == 0 else float(10 * j + i % 4) for j in range(8))) for i in range(30)]
    table = spark.createDataFrame(rows, "npi bigint, spec string, prov_gdr int, " + ", ".join(f"{c} double" for c in names))
    joins = [_start(table, names[:n], 5)._jdf.queryExecution().analyzed().toString().count("Join ") for n in (2, 8)]
    assert joins[0] == joins[1]
    before, after = ({r["npi"]: r for r in df.collect()} for df in (table, _start(table, names, 5)))
    for j, c in enumerate(names):
        observed = {r[c] for r in before.values()} - {None}
        assert all(after[k][c] == r[c] if r[c] is not None else after[k][c] in observed for k, r in before.items())


def test_imputation_summary(table):
    rows = imputation_summary(table, COLUMNS).collect()
    assert [r["column_name"] for r in rows] == COLUMNS
    by = {r["column_name"]: r for r in rows}
    assert by["a"]["n_missing"] == 9 and by["a"]["method"] == "cart"
    assert by["a"]["predictors"] == ["b", "c", "prov_gdr", "spec"]
    assert by["c"]["n_missing"] == 0 and by["c"]["method"] == "" and by["c"]["predictors"] == []
