"""Merging arrivals into a keyed table: which version stays, and what is shuffled for it."""

import pytest

from cohortspark.sources import current_table
from cohortspark.sources.current_table import CurrentTable, latest_per_key
from cohortspark.streaming.ingest import rows_for_keys, written_keys


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up arrivals: ids that come once, twice or three times, a null id, an exact repeat and a null time."""
    rows = [(i, i % 5, f"v{i}") for i in range(40)] + [(i, 7, "later") for i in range(0, 40, 4)] + [(8, 9, "last"), (8, 9, "last")]
    return spark.createDataFrame(rows + [(None, 1, "x"), (None, 2, "y"), (50, None, "z")], "id bigint, at int, note string")


@pytest.mark.parametrize("most", [0, 1000])
def test_latest_version_stays(arrivals, monkeypatch, most):
    monkeypatch.setattr(current_table, "REPEATED_KEYS", most)
    expected = {}
    for r in arrivals.collect():
        expected[r["id"]] = max(expected.get(r["id"], (-1, "")), (-1 if r["at"] is None else r["at"], r["note"]))
    found = latest_per_key(arrivals, ["id"], "at").collect()
    assert len(found) == len(expected)
    assert {r["id"]: (-1 if r["at"] is None else r["at"], r["note"]) for r in found} == expected


def test_rows_of_unrepeated_keys_are_not_shuffled(arrivals):
    once = _plan(latest_per_key(arrivals, ["id"], "at")).split("LeftSemi")[0]
    assert "LeftAnti" in once and "BroadcastHashJoin" in once


def test_touched_rows_are_found_without_a_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS provider")
    keys = written_keys(rows.where("provider < 3").select("provider"))
    found = rows_for_keys(rows, keys, ["provider"])
    assert "hashpartitioning" not in _plan(found) and found.count() == 429


def test_merges_keep_the_latest_and_repeat_without_effect(spark, arrivals, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "current"), ["id"], buckets=4)
    rows = lambda: sorted(map(str, table.read().collect()))
    table.upsert_latest(arrivals.where("at < 5 OR at IS NULL"), "at", version=0)
    table.upsert_latest(arrivals.where("at >= 5"), "at", version=1)
    merged = rows()
    assert merged == sorted(map(str, latest_per_key(arrivals, ["id"], "at").collect()))
    table.upsert_latest(arrivals, "at", version=2)
    assert rows() == merged
