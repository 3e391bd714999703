"""The trie of shared beginnings against dictionaries of tuples.  All chat turns are made up for these tests."""

import hashlib
import random

import pytest

from cohortspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node bigint"


def conversations():
    rng = random.Random(3)
    out = {i: [(rng.choice(["user", "system", None]), rng.choice(["hi", "hello", "", None, "ok then"])) for _ in range(rng.randrange(7))]
           for i in range(80)}
    out |= {100 + i: [("user", "copied")] * 3 for i in range(40)}
    out[500] = [("user", f"turn {i}") for i in range(300)]
    out[501] = out[500][:250] + [("user", "another end")]
    return out


def brute_force(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children.get(path, [])]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        totals[path] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), len(children.get(path, [])), *totals[path],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()) for path, convs in members.items())


@pytest.mark.parametrize("fan", [1000, 3])
def test_nodes_equal_brute_force(spark, fan):
    """With a small fan the trie is cut into many shards over several rounds."""
    data = conversations()
    rows = [(conv, None if at == 0 else at, role, text, "x", 0) for conv, turns in data.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x", 0)], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(conv,) for conv in data], "conv_id bigint")
    got = sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(turns, ids, fan=fan).collect())
    assert got == brute_force(data)


def test_empty_table_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x", "", 0), (1, 0, "a", "x", "", 0)], SCHEMA)
    assert sorted((r["depth"], r["n_convs"]) for r in prefix_trie(turns).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
