"""Token alignment against a plain reading of the same tokens.  All texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm import token_alignment
from cohortspark.llm.token_alignment import ByteTokens, PieceTokens, align_tokens, merge_groups

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "a", "The unbelievable tokenizer", "The unbelievable  tokenizer\n\nunbelievable", "x" * 5000, "été ☃ 漢字 漢字",
    "<|endoftext|> <s> plain", "mark ▁ in text", "tab\there", "0123456789" * 40, "The unbelievable tokenizer", "supercalifragilistic " * 300,
    "=" * 700 + "-" * 333, "ﬁne ①",
]


def groups_of(text, left, right):
    """Groups by stepping through both token lists."""
    if not text:
        return []
    (a,), (b,) = left.ids([text]), right.ids([text])
    whole = (" " + text).encode()
    if any(b"".join(side.bytes[t] for t in ids) != whole for side, ids in ((left, a), (right, b))):
        return []
    out, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            end_a += len(left.bytes[a[i]])
            out[-1][0].append(a[i])
            i += 1
        else:
            end_b += len(right.bytes[b[j]])
            out[-1][1].append(b[j])
            j += 1
        if end_a == end_b:
            out.append(([], []))
    return out[:-1]


def brute_force(texts):
    left, right = ByteTokens(PATHS[0]), PieceTokens(PATHS[1])
    docs = [groups_of(text, left, right) for text in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    count = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    rows = {}
    for i, (groups, found) in enumerate(zip(docs, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows[i] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                   hashlib.sha256(spelled.encode()).hexdigest() if groups else "", spelled,
                   sum(n for pair, n in found.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in found.items()))
    return rows


@pytest.mark.parametrize("work,block_bytes,written", [(1 << 16, 1 << 24, 1024), (3, 100, 2)])
def test_alignment_equals_brute_force(spark, monkeypatch, work, block_bytes, written):
    monkeypatch.setattr(token_alignment, "WRITTEN_PAIRS", written)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "1 AS links", "2 AS block").repartition(3)
    got = align_tokens(docs, *PATHS, keep_groups=True, block_bytes=block_bytes).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "n_best", "count_sum"]
    want = brute_force(TEXTS)
    assert len(got) == len(TEXTS)
    for row in got:
        assert tuple(row[name] for name in names) == want[row["doc_id"]], TEXTS[row["doc_id"]]
    assert sum(row["n_a"] > 0 for row in got) >= 10


def test_merge_is_the_same_for_pieces_of_any_size():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(2, 60))
        a, b = (np.union1d(rng.integers(1, n, rng.integers(1, n)), [n]) for _ in range(2))
        shared = np.intersect1d(a, b)
        for work in (1, 2, 3, 7, 1000):
            in_a, in_b = merge_groups(a, b, work)
            assert (in_a == np.searchsorted(shared, a)).all() and (in_b == np.searchsorted(shared, b)).all()


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (4, None)], "doc_id int, text string")
    rows = align_tokens(docs, *PATHS).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in rows) == [(0, 2), (0, 2), (4, 0)]
    assert align_tokens(docs.limit(0), *PATHS).count() == 0
