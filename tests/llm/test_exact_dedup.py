"""Exact copies against a dictionary of texts.  All texts are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.exact_dedup import exact_copies

SCHEMA = "doc_id bigint, text string, row bigint, first string"
LONG = "long text " * 20_000
ROWS = [(i, text, i, None) for i, text in enumerate(
    ["a", "A", "a ", "", None, LONG, LONG + ".", LONG, "é", "é", "﻿", ""] + ["hot"] * 400 + [f"text {i % 70}" for i in range(150)])]


def brute_force(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    return sorted((doc, max(groups[text or ""]), len(groups[text or ""]), doc == max(groups[text or ""]),
                   hashlib.sha256((text or "").encode()).hexdigest()) for doc, text, *_ in rows)


@pytest.mark.parametrize("table_bytes", [1 << 26, 3000, 0])
def test_groups_equal_brute_force(spark, table_bytes):
    """With a small table, texts are sent more than once and buckets are split again and again."""
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    if table_bytes == 0:
        docs, rows = docs.filter("doc_id < 12"), ROWS[:12]
        table_bytes = 1
    else:
        rows = ROWS
    got = exact_copies(docs, table_bytes=table_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_one_row_stays_among_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (3, "y"), (3, "y"), (None, "y"), (1, "y")], "doc_id int, text string")
    got = exact_copies(docs).groupBy("text_sha256", "keep_id", "group_size").agg(F.sum(F.col("kept").cast("int")).alias("stay")).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["stay"]) for r in got) == [(0, 2, 1), (3, 4, 1)]


def test_normalised_text_and_empty_table(spark):
    docs = spark.createDataFrame([("b", " One"), ("a", "one ")], "doc_id string, text string")
    assert {r["keep_id"] for r in exact_copies(docs, F.lower(F.trim("text"))).collect()} == {"b"}
    assert exact_copies(docs.limit(0)).count() == 0
