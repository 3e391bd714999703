"""Corpus operators against brute force on small tables built here, odd rows included.

All texts are made up for these tests.
"""

import itertools
import os
import random
import re
import time
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import (
    fingerprints, jaccard_join, line_dedup, masked_lm, packing, phrase_dedup, piece_lattice, quality_rules,
)
from cohortspark.llm.components import components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, n_words bigint"


def rows():
    """Shared passages, near and exact copies, ties, empty, blank, null and very long texts."""
    rng = random.Random(7)
    words = ["ab", "cde", "été", "fg", "Hij", "k,", "lm", "nop", "qrs", "tu", "vw", "xyz."] + [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(40), text(200)
    near = base.split(" ")
    near[100] = "changed"
    texts = [base, text(60) + " " + passage, base, " ".join(near), passage + "\n" + text(80), None, "", " \t\n", "one", "one", "ONE",
             text(13), "a b c d e", "same " * 90, "same " * 70, text(9000), "x" * 3000, "é" * 60, "é" * 61, passage, "# * $ %\nline\nline\nother"]
    return [(i * 3 % 64, t, None if i % 5 == 0 else "en", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(units, length, join):
    """Brute force: what stays of each document, and how many units and runs go."""
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows()):
        parts = units((text or "").encode())
        windows = [tuple(parts[i : i + length]) for i in range(len(parts) - length + 1)]
        gone = bytearray(len(parts))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + length] = b"\1" * length
        seen.update(windows)
        out[doc] = (len(parts), sum(gone), len(re.findall(b"\1+", bytes(gone))), join(p for p, g in zip(parts, gone) if not g))
    return out


@pytest.mark.parametrize("operator,units,length,join", [
    (phrase_dedup.drop_repeated_phrases, WORD.findall, 13, b" ".join),
])
def test_repeats_are_cut(docs, empty, operator, units, length, join):
    got = {r["doc_id"]: (r["n_units"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in operator(docs).collect()}
    assert got == cut(units, length, join)
    assert operator(docs).select("rest.lang", "rest.n_words").count() == len(rows())
    assert operator(empty).count() == 0


def test_similar_documents(docs, empty):
    sets = {}
    for doc, text, *_ in rows():
        w = WORD.findall((text or "").encode().lower())
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_large_family_of_near_copies(spark, monkeypatch):
    """Members differ from the first by a few words or many, so some are linked only through others."""
    monkeypatch.setattr(jaccard_join, "LARGE_BUCKET", 3)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(150), i % 9):
            words[at] = f"x{rng.randrange(4)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    expected = list(range(60))
    for _ in texts:
        for i, a in enumerate(sets):
            expected[i] = min(expected[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
    got = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == expected
    assert len(set(expected)) > 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 10 for i in range(10, 31)}, **{i: 100 for i in range(100, 140)}}


def test_packing_places_every_token(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, keep_ids=True).toPandas()
    for doc, text, *_ in rows():
        pieces = got[got.doc_id == doc].sort_values("piece")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for p in pieces.ids for i in p] == ids
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]]
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(pieces.ids, pieces.ids_crc32))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert got.sequence_id.nunique() == -(-got.length.sum() // 2048)
    assert packing.pack_documents(empty).count() == 0


def test_tokens_across_unusual_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = packing.WordIds(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    spaces = [" ", "\u00a0", "\n", "\t", "\u3000", "\u2009"]
    for gap in map("".join, itertools.product(spaces, repeat=4)):
        text = f"price{gap}total is{gap}"
        assert np.frombuffer(words.text_ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bin_completion_beats_best_fit():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)
    assert len(packing.best_fit(counts, 10)) >= 3
    assert sum(times for _, times in packing.complete_bins(counts, 10)) == 3


def test_bin_completion_takes_any_number_of_pieces():
    counts = np.bincount([500] * 100 + [387] * 400, minlength=2049)
    assert sum(times for _, times in packing.complete_bins(counts, 2048)) == 100
    counts = np.bincount([2, 2, 2, 3, 3, 5, 7], minlength=13)
    got = [f for f in packing.fillings(counts, 12, 0) if f is not None]
    every = {tuple(sorted(c, reverse=True)) for n in range(1, 8) for c in itertools.combinations([2, 2, 2, 3, 3, 5, 7], n) if sum(c) == 12}

    def dominated(filling):
        return any(np.bincount(filling, minlength=13)[sum(part)] < counts[sum(part)]
                   for n in range(2, len(filling) + 1) for part in itertools.combinations(filling, n))

    assert len(got) == len(set(got)) and set(got) == {f for f in every if not dominated(f)}


def test_rule_ledger(docs, empty):
    got = {r["row"]["doc_id"]: r for r in quality_rules.rule_ledger(docs).collect()}
    for doc, text, _, n in rows():
        w = WORD.findall((text or "").encode())
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        repeated = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(w) < 1000 else None
        lines = [line for line in (text or "").split("\n") if WORD.search(line.encode())]
        r = got[doc]
        assert (r["n_words"], r["word_chars"]) == (len(w), sum(len(x.decode()) for x in w))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert repeated is None or r["n_repeat_words"] == len(repeated)
        assert r["row"]["n_words"] == n
    ledger = quality_rules.rule_ledger(docs)
    ablation = {r["rule"]: r for r in quality_rules.rule_ablation(ledger).collect()}
    assert ablation["few_words"]["n_failed"] == sum(r["n_words"] < 50 for r in got.values())
    assert quality_rules.apply_policy(docs).columns == docs.columns
    assert quality_rules.rule_ledger(empty).count() == 0


def test_boilerplate_lines_go_within_their_site(spark):
    pages = [(i, f"menu\nstory {i}\n\nmenu", "a") for i in range(20)] + [(100 + i, f"menu\nnews {i}" if i == 0 else f"news {i}", "b") for i in range(20)]
    pages += [(200 + i, "a copied page", "a") for i in range(20)] + [(300, None, None), (301, "", "a")]
    table = spark.createDataFrame(pages, "page_id bigint, text string, kept string")
    got = {r["row"]["page_id"]: r["kept"] for r in line_dedup.drop_boilerplate(table, "page_id", F.col("text"), F.col("kept")).collect()}
    assert got[3] == "story 3\n" and got[100] == "menu\nnews 0" and got[205] == "a copied page"
    assert got[300] is None and got[301] == "" and len(got) == len(pages)


def test_boilerplate_lines_go_on_small_sites_too(spark):
    pages = [(i, f"menu\nstory {i}", "a") for i in range(3)] + [(10, "menu\nalone", "b")]
    pages += [(100 + i, f"twice\nnews {i}" if i < 2 else f"news {i}", "c") for i in range(40)]
    table = spark.createDataFrame(pages, "page_id bigint, text string, host string")
    got = {r["row"]["page_id"]: r["kept"] for r in line_dedup.drop_boilerplate(table, "page_id", F.col("text"), F.col("host")).collect()}
    assert [got[i] for i in range(3)] == ["story 0", "story 1", "story 2"]
    assert got[10] == "menu\nalone" and got[100] == "twice\nnews 0"


def test_fingerprint_marks(spark, docs):
    got = docs.select("doc_id", "text", fingerprints.marks(F.col("text")).alias("m")).select(
        "doc_id", "text", fingerprints.mark_hashes(F.col("m")).alias("h"), fingerprints.mark_positions(F.col("m")).alias("p")).collect()
    by_text = {}
    for r in got:
        n = len(WORD.findall((r["text"] or "").encode()))
        assert (len(r["p"]) == 0) == (n == 0)
        assert all(b - a <= fingerprints.WINDOW for a, b in zip(r["p"], r["p"][1:]))
        assert by_text.setdefault(r["text"], r["h"]) == r["h"]


def test_pieces_round_trip(spark, docs, empty):
    pieces = piece_lattice.piece_table(spark).cache()
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(900, "two  spaces ▁ 漢字 🙂 "), (901, " "), (902, " " * 5000 + "x"), (903, "\ufffe ▁ \ufffd")], "doc_id bigint, text string"))
    got = piece_lattice.encode(more, pieces).withColumn("back", piece_lattice.decode(F.col("ids"), pieces)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {r["doc_id"]: r["text"] for r in more.collect()}
    assert all(r["back"] == (r["text"] or "") for r in got)
    assert piece_lattice.encode(empty, pieces).count() == 0


def test_best_paths_match_every_way_to_cut_a_word():
    known = {"a": -1.0, "b": -2.5, "ab": -3.0, "ba": -2.0, "aba": -4.5, "bb": -6.0, "abab": -5.5}
    index = piece_lattice.PieceIndex([(p, i, s) for i, (p, s) in enumerate(known.items())], 100)
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("ab", repeat=n)]

    def best(word):
        return max((known[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in known), default=0.0)

    ids, sizes = piece_lattice.best_paths([*words, "aéb"], index)
    offsets = [0, *np.cumsum(sizes)]
    pieces = list(known)
    for word, a, b in zip(words, offsets, offsets[1:]):
        path = [pieces[i] for i in ids[a:b]]
        assert "".join(path) == word and sum(known[p] for p in path) == best(word)
    assert list(ids[offsets[-2]:]) == [0, 100 + 0xC3, 100 + 0xA9, 1]


def test_best_paths_of_long_words():
    known = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -4.5, "aab": -5.0, "c": -1.0}
    index = piece_lattice.PieceIndex([(p, i, s) for i, (p, s) in enumerate(known.items())], 100)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", (5, 5, weight), k=n)) for weight in (0, 1) for n in (31, 32, 33, 70, 1000)]
    words = [word for text in texts for word in piece_lattice._words(text)]
    assert words == [piece_lattice.SPACE + text for text in texts]
    ids, sizes = piece_lattice.best_paths(texts, index)
    for text, path in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[end - n] + known[text[end - n : end]] for n in (1, 2, 3) if n <= end and text[end - n : end] in known))
        pieces = [list(known)[i] for i in path]
        assert "".join(pieces) == text and sum(known[p] for p in pieces) == best[-1]


def test_network_prefers_words_in_their_place(spark, empty):
    cycle = ["red", "fox", "ran", "far", "out", "and", "hid"]
    rng = random.Random(2)
    table = [(i, " ".join(cycle * 60), None) for i in range(40)] + [(100, " ".join(rng.sample(cycle * 60, 420)), None), (101, None, None)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string, n_tokens string")
    got = {r["doc_id"]: r for r in masked_lm.pseudo_likelihood(docs, rounds=6).collect()}
    assert got[0]["per_token"] > got[100]["per_token"] and got[0]["n_tokens"] == 420
    assert (got[101]["n_tokens"], got[101]["log_likelihood"], got[101]["per_token"]) == (0, 0.0, None)
    assert masked_lm.pseudo_likelihood(empty).count() == 0


def test_network_step_follows_the_gradient():
    rng = np.random.default_rng(4)
    tokens, around = rng.integers(0, masked_lm.TOKENS, 500), rng.integers(0, 9, (2 * masked_lm.SIDE, 500))
    network = masked_lm.Network.fresh()
    embed, out, bias = network.embed.astype(float), network.out[:-1].astype(float), network.out[-1].astype(float)
    hidden = np.tanh(sum(table[side] for table, side in zip(embed, around)))
    odds = np.exp(hidden @ out + bias)
    assert np.allclose(network.log_probability(tokens, around), np.log(odds / odds.sum(1, keepdims=True))[np.arange(500), tokens], atol=1e-5)
    error = (odds / odds.sum(1, keepdims=True) - np.eye(masked_lm.TOKENS)[tokens]) * masked_lm.RATE / 500
    back = (error @ out.T) * (1 - hidden**2)
    for table, side in zip(embed, around):
        np.subtract.at(table, side, back)
    network.step(tokens, around)
    assert np.allclose(network.embed, embed, atol=1e-5)
    assert np.allclose(network.out, np.vstack([out - hidden.T @ error, bias - error.sum(0)]), atol=1e-5)


def test_network_trains_on_one_core():
    """Tasks run on all cores already, so a task must not start threads for its products."""
    rng = np.random.default_rng(4)
    tokens, around = rng.integers(0, masked_lm.TOKENS, 500), rng.integers(0, 9, (2 * masked_lm.SIDE, 500))
    network = masked_lm.Network.fresh()
    time.sleep(0.5)  # Threads of earlier products are busy for a moment after them.
    everywhere, here = time.process_time(), time.thread_time()
    for _ in range(300):
        network.step(tokens, around)
    assert time.process_time() - everywhere < 1.5 * (time.thread_time() - here)


def test_words_that_share_a_token_keep_their_own_probability(spark):
    key = lambda words: masked_lm.Texts(pa.array([" ".join(words)])).word_hashes().view(np.int64) % masked_lm.SHARED_TOKENS
    rare = [f"r{i}" for i in range(500)]
    often, once = [w for w, k in zip(rare, key(rare)) if k == 5][:2]
    table = [(i, " ".join(f"w{j}" for j in range(masked_lm.OWN_TOKENS))) for i in range(9)]
    table += [(100 + i, f"w1 {often} w2") for i in range(5)] + [(200, f"w1 {once} w2"), (200, f"w1 {often} {often} w2")]
    got = masked_lm.pseudo_likelihood(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    score = {(r["doc_id"], r["n_tokens"]): r["log_likelihood"] for r in got}
    assert len(got) == len(table) and np.isclose(score[100, 3] - score[200, 3], np.log(7))


def test_network_trains_on_every_word():
    weights, frequent = masked_lm.Network.fresh().weights, np.zeros(0, np.uint64)
    texts = pa.RecordBatch.from_arrays([pa.array(["one two three four five", "six seven"])], ["text"])
    (learned,) = masked_lm._fit(SimpleNamespace(value=frequent), SimpleNamespace(value=weights))(iter([texts]))
    assert learned.column("seen")[0].as_py() == 7
