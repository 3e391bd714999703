"""Find windows of a fixed length that already occur in a document with a smaller id, and cut them out.

The documents are dealt once into parts by a hash of their id.  Every window belongs to the key that
is the smallest hash of the short runs inside it, so equal windows have equal keys, and neighbouring
windows mostly share one.  Three passes use the same dealt documents:

1. each part reports its keys, and keys found in two or more parts are sent back;
2. each part settles what repeats within it, and hands on the stretches under a shared key, one for
   each distinct text; a caller's function resolves these between parts;
3. each part cuts out what was found.

Exact copies of whole texts are recognised first, by their digest, and take no part in the search.

A passage copied a million times is so handed on once per part, never once per copy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.text_arrays import SLICE_BYTES, Texts, rolling_hashes, run_hashes
from cohortspark.llm.text_arrays import _BYTE_CODES as BYTE_CODES

#: Stands for a null id, which counts as larger than every other id.
NO_ID = np.iinfo(np.int64).max

#: Number of windows that stands for all windows of a text.
ALL = 1 << 40

PIECES = "part int, seat bigint, doc bigint, start bigint, n bigint, key bigint, path bigint"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes, dealt by the smallest hash of ``anchor`` units inside."""

    length: int
    anchor: int
    of_words: bool

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """A code per unit, and each text's offsets into the codes."""
        if self.of_words:
            return texts.word_hashes(), texts.first
        return BYTE_CODES[texts.data], texts.offsets

    def stretches(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring windows under one key: first window, number of windows, key."""
        n = len(codes) - self.length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys = rolling_hashes(codes, self.anchor) >> np.uint64(16)
        have, want = 1, self.length - self.anchor + 1
        while have < want:
            step = min(have, want - have)
            keys = np.minimum(keys[:-step], keys[step:])
            have += step
        inside = np.zeros(len(codes) + 1, np.int64)
        fits = np.flatnonzero(np.diff(first) >= self.length)
        inside[first[fits]] += 1
        inside[first[fits + 1] - self.length + 1] -= 1
        inside = np.cumsum(inside)[:n] > 0
        new = np.ones(n, bool)
        new[1:] = keys[1:] != keys[:-1]
        new[first[fits]] = True
        edge = np.flatnonzero(new | ~inside)
        size = np.diff(np.append(edge, n))
        edge, size = edge[inside[edge]], size[inside[edge]]
        return edge, size, keys[edge].astype(np.int64)


def _order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A part's rows by id, then text, so that their seats are the same in every pass, and the ids in that order."""
    order = pc.sort_indices(table, [("doc", "ascending"), ("text", "ascending")]).to_numpy()
    return order, table.column("doc").fill_null(NO_ID).to_numpy()[order]


def _slices(table: pa.Table, order: np.ndarray, copies: np.ndarray | None = None):
    """(first seat, texts) for runs of rows with about a megabyte of text; ``copies`` count as null.

    Rows are taken in ``order`` a run at a time, so a part's texts are never held twice.
    """
    text = table.column("text").combine_chunks()
    sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64)[order]
    if copies is not None:
        sizes[copies[order]] = 0
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            run = order[a:b]
            yield a, Texts(text.take(pa.array(run, mask=None if copies is None else copies[run])))


def _copies(docs: pa.Table, known: pa.Table) -> np.ndarray:
    """Which documents have a text that a smaller id has as well."""
    known = known.filter(pc.is_valid(known.column("twin")))
    at = pc.index_in(docs.column("digest"), known.column("twin").combine_chunks())
    first = pc.fill_null(known.column("first").take(at), NO_ID).to_numpy()
    return first < docs.column("doc").fill_null(NO_ID).to_numpy()


def _keys(windows: Windows):
    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        if not table.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "part": pa.array([], pa.int32())})
        for _, texts in _slices(table, np.arange(table.num_rows), _copies(table, known)):
            found.append(np.unique(windows.stretches(*windows.units(texts))[2]))
        keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        part = pa.array(np.full(len(keys), table.column("part")[0].as_py(), np.int32))
        return pa.table({"key": keys, "part": part})

    return run


def _in_sorted(values: np.ndarray, pool: np.ndarray) -> np.ndarray:
    if not len(pool):
        return np.zeros(len(values), bool)
    return pool[np.minimum(np.searchsorted(pool, values), len(pool) - 1)] == values


def _pieces(windows: Windows, body: Callable, body_type: pa.DataType):
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        columns = {name: [] for name in ("seat", "doc", "start", "n", "key", "path", "body")}
        if docs.num_rows:
            part = docs.column("part")[0].as_py()
            order, ids = _order(docs)
            copies = _copies(docs, shared)
            seated = (docs, order, copies)
            pool = np.sort(shared.column("key").drop_null().to_numpy())
            runs = []
            for seat, texts in _slices(*seated):
                codes, first = windows.units(texts)
                at, n, key = windows.stretches(codes, first)
                owner = np.searchsorted(first[1:], at, side="right")
                path = run_hashes(codes, at, at + n + windows.length - 1, 0xC2B2AE3D27D4EB4F).astype(np.int64)
                runs.append((at - first[owner], n, key, path, owner + seat))
            at, n, key, path, seats = (np.concatenate(c) for c in zip(*runs))
            doc = ids[seats]

            # Keys of several documents here count as shared too.
            by_key = np.lexsort((doc, key))
            k, d = key[by_key], doc[by_key]
            heads = np.flatnonzero(np.append(True, k[1:] != k[:-1])) if len(k) else np.zeros(0, np.int64)
            if len(k):
                several = np.minimum.reduceat(d, heads) < np.maximum.reduceat(d, heads)
                pool = np.union1d(pool, k[heads][several])
            use = np.flatnonzero(_in_sorted(key, pool))
            at, n, key, path, seats, doc = (c[use] for c in (at, n, key, path, seats, doc))

            # A stretch that a smaller id of this part has as well is settled: all its windows repeat.
            _, head, which = np.unique(path, return_index=True, return_inverse=True)
            copy = doc > doc[head[which]]
            s, a, m = seats[copy], at[copy], n[copy]
            joined = np.ones(len(s), bool)
            joined[1:] = (s[1:] != s[:-1]) | (a[1:] != a[:-1] + m[:-1])
            heads = np.flatnonzero(joined)
            if len(heads):
                columns["seat"].append(s[heads])
                columns["doc"].append(ids[s[heads]])
                columns["start"].append(a[heads])
                columns["n"].append(np.add.reduceat(m, heads))
                columns["key"].append(a[heads] * 31 + s[heads])
                columns["path"].append(np.zeros(len(heads), np.int64))
                columns["body"].append(pa.nulls(len(heads), body_type))

            s = np.flatnonzero(copies[order])
            if len(s):
                for name, values in (("seat", s), ("doc", ids[s]), ("start", 0 * s), ("n", 0 * s + ALL), ("key", ids[s]), ("path", 0 * s)):
                    columns[name].append(values)
                columns["body"].append(pa.nulls(len(s), body_type))

            keep = ~copy
            at, n, key, path, seats, doc = (c[keep] for c in (at, n, key, path, seats, doc))
            for name, values in (("seat", seats), ("doc", doc), ("start", at), ("n", n), ("key", key), ("path", path if windows.of_words else 0 * path)):
                columns[name].append(values)
            for seat, texts in _slices(*seated):
                a, b = np.searchsorted(seats, [seat, seat + len(texts)])
                codes, first = windows.units(texts)
                columns["body"].append(body(texts, codes, at[a:b] + first[seats[a:b] - seat], n[a:b]))
        else:
            part = None
        arrays = {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in columns.items() if c != "body"}
        bodies = pa.chunked_array(columns["body"], body_type)
        size = len(arrays["seat"])
        return pa.table({"part": pa.array([part] * size, pa.int32()), **{c: pa.array(v, pa.int64()) for c, v in arrays.items()},
                         "body": bodies})

    return run


def _cut(windows: Windows):
    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        out = {name: [] for name in ("n_units", "n_removed", "n_spans", "kept")}
        order = _order(docs)[0] if docs.num_rows else np.zeros(0, np.int64)
        spans = spans.sort_by("seat")
        seats, starts, sizes = (spans.column(c).to_numpy() for c in ("seat", "start", "n"))
        for seat, texts in _slices(docs, order):
            if windows.of_words:
                texts.split_words()
                first = texts.first
            else:
                first = texts.offsets
            total = int(first[-1])
            a, b = np.searchsorted(seats, [seat, seat + len(texts)])
            edges = np.zeros(total + 1, np.int64)
            own = seats[a:b] - seat
            at = first[own] + starts[a:b]
            stop = np.minimum(at + sizes[a:b] + windows.length - 1, first[own + 1])
            fits = stop - at >= windows.length
            np.add.at(edges, at[fits], 1)
            np.subtract.at(edges, stop[fits], 1)
            gone = np.cumsum(edges)[:total] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = first[:-1][first[:-1] < total]
            opens[heads] = gone[heads]
            sums = np.concatenate([[0], np.cumsum(gone)])
            runs = np.concatenate([[0], np.cumsum(opens)])
            out["n_units"].append(np.diff(first))
            out["n_removed"].append(np.diff(sums[first]))
            out["n_spans"].append(np.diff(runs[first]))
            if windows.of_words:
                # A kept word takes one byte after it, which becomes the space between words.
                stay = np.flatnonzero(~gone)
                lengths = texts.ends[stay] - texts.starts[stay] + 1
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                source = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths) + np.repeat(texts.starts[stay], lengths)
                data = np.append(texts.data, np.uint8(32))[source]
                data[offsets[1:] - 1] = 32
                ends = offsets[np.searchsorted(stay, first)]
                body = data.tobytes()
                out["kept"] += [body[x : max(x, y - 1)] for x, y in zip(ends, ends[1:])]
            else:
                body = texts.data[~gone].tobytes()
                ends = np.concatenate([[0], np.cumsum(~gone)])[first]
                out["kept"] += [body[x:y] for x, y in zip(ends, ends[1:])]
        counts = {c: pa.array(np.concatenate(out[c]) if out[c] else np.zeros(0, np.int64), pa.int64())
                  for c in ("n_units", "n_removed", "n_spans")}
        others = docs.select(["doc", "rest"]).take(pa.array(order))
        return pa.table({"doc_id": others.column("doc"), "rest": others.column("rest"), **counts, "kept": pa.array(out["kept"], pa.binary())})

    return run


def cut_repeats(
    docs: DataFrame,
    windows: Windows,
    body: Callable,
    body_type: tuple[str, pa.DataType],
    resolve: Callable[[DataFrame], DataFrame],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every unit covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input.  ``body(texts, codes, starts, sizes)`` gives each stretch what
    ``resolve`` needs to compare it; ``resolve`` takes stretches and returns ``part, seat, start, n``
    of windows to remove.  The result has ``doc_id``, ``rest`` (the other columns), ``n_units``,
    ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Null and empty texts keep nothing and lose nothing.  A null id counts as the largest.  Rows that
    share an id are separate documents that never match each other.
    """
    parts = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)] or [F.lit(0).alias("none")]
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts)).cast("int").alias("part"),
        F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"), F.struct(*others).alias("rest"),
        F.unhex(F.md5(F.col(text_col))).alias("digest"),
    )
    result = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("rest", dealt.schema["rest"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("n_units", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    texts = dealt.groupBy("digest", "part").agg(F.min(F.coalesce("doc", F.lit(NO_ID))).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = texts.filter("digest is not null").groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n")).filter("n > 1")
    known = texts.select("digest", F.col("part").alias("user")).join(firsts.drop("n"), "digest")
    known = known.select("user", F.lit(None).cast("bigint").alias("key"), F.col("digest").alias("twin"), "first")

    keys = dealt.groupBy("part").cogroup(known.groupBy("user")).applyInArrow(_keys(windows), "key bigint, part int")
    shared = keys.groupBy("key").agg(F.collect_list("part").alias("parts")).filter(F.size("parts") > 1)
    shared = shared.select(F.explode("parts").alias("user"), "key", F.lit(None).cast("binary").alias("twin"), F.lit(None).cast("bigint").alias("first"))
    pieces = dealt.groupBy("part").cogroup(shared.union(known).groupBy("user")).applyInArrow(
        _pieces(windows, body, body_type[1]), f"{PIECES}, body {body_type[0]}")
    spans = resolve(pieces)
    return dealt.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        _cut(windows), result)
