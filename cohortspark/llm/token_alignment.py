"""Which tokens of two tokenizers cover the same text, and how often the corpus links each pair.

Both token sequences of a text end at increasing byte offsets.  Offsets where both end cut the text
into groups; every token of one side is linked with every token of the other side in its group.  The
two end lists are merged by merge path: binary searches on diagonals cut the merge into independent
pieces of equal work, each piece numbers its own groups, and the numbers are stitched at the cuts.

Links are counted over the corpus by pairs of token ids.  Texts are taken in blocks, so that a block
asks for each of its pairs once, whatever the number of its documents.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.packing import SPLIT_PATTERN
from cohortspark.llm.text_arrays import slices
from cohortspark.session import materialize

#: Ends merged by one piece.
PIECE_WORK = 1 << 16

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20

#: Token pairs that a group may have before its repeated ids are counted instead of written out.
WRITTEN_PAIRS = 1024


class ByteTokens:
    """Byte-level tokenizer of a rank file: ids and the bytes of each id.  Special marks are plain text."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """SentencePiece tokenizer, which puts a space before the text itself: ids and the bytes of each id."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of two increasing arrays the first ``work``, ``2 * work``, ... places of their merge take.

    One binary search per diagonal, all at once.  Of equal values, the one in ``a`` comes first.
    """
    places = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(places - len(b), 0), np.minimum(places, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(places - middle - 1, 0, len(b) - 1)]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    return low, places - low


def merge_groups(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token, from the increasing ends of both sides; a group closes where both end."""
    in_a, in_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    if not len(a) or not len(b):
        in_a[:], in_b[:] = 0, 0
        return in_a, in_b
    cut_a, cut_b = diagonal_cuts(a, b, work)
    closed = 0
    for i, k, j, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        piece_a, piece_b = a[i:k], b[j:m]
        ends = piece_a[np.isin(piece_a, piece_b, assume_unique=True)]
        in_a[i:k] = closed + np.searchsorted(ends, piece_a)
        in_b[j:m] = closed + np.searchsorted(ends, piece_b)
        if i and j < m and a[i - 1] == b[j]:  # a shared end that the cut before this piece runs through
            in_b[j] -= 1
        closed += len(ends) + bool(k > i and m < len(b) and a[k - 1] == b[m])
    return in_a, in_b


def linked_pairs(a_ids: np.ndarray, b_ids: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of all groups as (group, pair, times); a pair is ``a_id << 16 | b_id`` and may come more than once."""
    size_a, size_b = np.bincount(in_a), np.bincount(in_b)
    begin_a, begin_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    large = size_a * size_b > WRITTEN_PAIRS
    rows = np.flatnonzero(~large[in_a])
    repeat = size_b[in_a[rows]]
    left = np.repeat(rows, repeat)
    step = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    group = in_a[left]
    parts = [(group, a_ids[left] << 16 | b_ids[begin_b[group] + step], np.ones(len(left), np.int64))]
    for g in np.flatnonzero(large):
        x, n = np.unique(a_ids[begin_a[g] : begin_a[g] + size_a[g]], return_counts=True)
        y, m = np.unique(b_ids[begin_b[g] : begin_b[g] + size_b[g]], return_counts=True)
        pair = (x[:, None] << 16 | y[None, :]).ravel()
        parts.append((np.full(len(pair), g), pair, (n[:, None] * m[None, :]).ravel()))
    return tuple(np.concatenate(column) for column in zip(*parts))


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, in order."""

    def __init__(self, n_ids: int):
        self.n = n_ids
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(n_ids)]

    def __call__(self, a_ids, b_ids, in_a, in_b) -> list[str]:
        """One marked id per token, in the order of the text."""
        size_a, size_b = np.bincount(in_a), np.bincount(in_b)
        last_a, last_b = np.append(in_a[1:] != in_a[:-1], True), np.append(in_b[1:] != in_b[:-1], True)
        codes = np.empty(len(a_ids) + len(b_ids), np.int64)
        codes[np.arange(len(a_ids)) + (np.cumsum(size_b) - size_b)[in_a]] = a_ids + self.n * last_a
        codes[np.arange(len(b_ids)) + np.cumsum(size_a)[in_b]] = b_ids + 2 * self.n * last_b
        return list(map(self.marked.__getitem__, codes.tolist()))


BLOCK_SCHEMA = "block bigint, pairs array<bigint>, in_docs array<bigint>, "
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(a_path: str, b_path: str, id_type: pa.DataType, keep_groups: bool, block_bytes: int):
    longs = pa.list_(pa.int64())

    def block_rows(block: int, docs: list[tuple]) -> Iterator[pa.RecordBatch]:
        """The documents of a block, their links as places in the block's list of pairs, and that list."""
        pairs, in_docs = np.unique(np.concatenate([doc[-2] for doc in docs]), return_counts=True)
        pack = zstandard.ZstdCompressor(level=1).compress
        links = [pack(np.concatenate([np.diff(np.searchsorted(pairs, p), prepend=0), n]).astype("<u4").tobytes()) for *_, p, n in docs]
        columns = list(zip(*docs))
        n = len(docs)
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * n, pa.int64()), pa.nulls(n, longs), pa.nulls(n, longs), pa.array(columns[0], id_type),
            *(pa.array(c, pa.int64()) for c in columns[1:5]), pa.array(columns[5], pa.string()), pa.array(columns[6], pa.string()),
            pa.array(links, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([
            pa.array([block], pa.int64()), pa.array([pairs], longs), pa.array([in_docs], longs), pa.nulls(1, id_type),
            *(pa.nulls(1, pa.int64()) for _ in COUNTS), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary())], names)

    names = ["block", "pairs", "in_docs", "doc_id", *COUNTS, "groups_sha256", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = ByteTokens(a_path), PieceTokens(b_path)
        spell = GroupText(max(len(left.bytes), len(right.bytes)))
        long_a, long_b = (np.array(list(map(len, side.bytes))) for side in (left, right))
        none = np.zeros(0, np.int64)
        block = TaskContext.get().partitionId() << 33
        docs, held = [], 0
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            tokens = []
            for a, b, text in zip(left.ids(texts), right.ids(texts), texts):
                whole = (" " + text).encode()
                same = text and all(b"".join(map(side.bytes.__getitem__, t)) == whole for side, t in ((left, a), (right, b)))
                tokens.append((a, b) if same else ([], []))
            a_ids, b_ids = (np.array([t for pair in tokens for t in pair[side]], np.int64) for side in (0, 1))
            in_a, in_b = merge_groups(np.cumsum(long_a[a_ids]), np.cumsum(long_b[b_ids]))
            cut_a, cut_b = (np.cumsum([0, *(len(pair[side]) for pair in tokens)]) for side in (0, 1))
            if len(a_ids):
                marked = spell(a_ids, b_ids, in_a, in_b)
                group, pair, times = linked_pairs(a_ids, b_ids, in_a, in_b)
                doc = np.repeat(np.arange(len(texts)), np.diff(cut_a))[np.searchsorted(in_a, group)]
                key, at = np.unique(doc << 32 | pair, return_inverse=True)
                times = np.bincount(at, times).astype(np.int64)
                cut = np.searchsorted(key, np.arange(len(texts) + 1) << 32)
                pair = key & 0xFFFFFFFF
            for d, (doc_id, text) in enumerate(zip(ids, texts)):
                a, b, c, e = cut_a[d], cut_a[d + 1], cut_b[d], cut_b[d + 1]
                if a == b:
                    docs.append((doc_id, 0, 0, 0, 0, "", "" if keep_groups else None, none, none))
                else:
                    groups = "".join(marked[a + c : b + e])[:-1]
                    p, n = pair[cut[d] : cut[d + 1]], times[cut[d] : cut[d + 1]]
                    docs.append((doc_id, b - a, e - c, in_a[b - 1] - in_a[a] + 1, n.sum(), hashlib.sha256(groups.encode()).hexdigest(),
                                 groups if keep_groups else None, p, n))
                held += len(text)
            if held >= block_bytes:
                yield from block_rows(block, docs)
                docs, held, block = [], 0, block + 1
        if docs:
            yield from block_rows(block, docs)

    return run


def _count_links(key: tuple, docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums over each document's links, from the corpus counts of its block's pairs."""
    unpack = zstandard.ZstdDecompressor().decompress
    order = np.argsort(totals["pos"].to_numpy())
    count, best = totals["count"].to_numpy()[order], totals["best"].to_numpy()[order]
    n_best, count_sum = [], []
    for packed in docs["links"]:
        steps, times = np.frombuffer(unpack(packed.as_buffer()), "<u4").astype(np.int64).reshape(2, -1)
        at = np.cumsum(steps)
        n_best.append(int(times[best[at]].sum()))
        count_sum.append(int((times * count[at]).sum()))
    kept = docs.drop_columns(["block", "links"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, keep_groups: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Alignment of two tokenizers on every text of ``docs`` (columns ``doc_id`` and ``text``; others are passed over).

    Returns per row ``n_a`` and ``n_b`` (tokens of the byte-level and of the SentencePiece tokenizer), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is in as many documents as any pair of the same first token),
    ``count_sum`` (documents that have the pair, summed over the links), ``groups_sha256`` (of the groups
    written as ``a1,a2|b1;a3|b2,b3``) and, with ``keep_groups``, those ``groups`` themselves.

    A text that is null or empty, or that a tokenizer does not give back byte by byte, has no tokens:
    zeros and empty strings.  Null and repeated ids are kept; each row counts as a document.
    """
    kind = docs.schema["doc_id"].dataType
    id_type = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    counts = "".join(f"{name} bigint, " for name in COUNTS)
    schema = f"{BLOCK_SCHEMA}doc_id {kind.simpleString()}, {counts}groups_sha256 string, groups string, links binary"
    run = _align(ranks_path, model_path, id_type, keep_groups, block_bytes)
    aligned = materialize(docs.select("doc_id", "text").mapInArrow(run, schema), "alignment")

    asked = aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("pos", "pair"))
    asked = asked.select("block", "pos", "pair.pairs", "pair.in_docs")
    totals = asked.groupBy("pairs").agg(F.sum("in_docs").alias("count"))
    same_a = Window.partitionBy(F.shiftright("pairs", 16))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(same_a))
    answers = asked.join(totals, "pairs").select(F.col("block").alias("asked_by"), "pos", "count", "best")
    rows = aligned.filter("pairs is null").drop("pairs", "in_docs")
    out = f"doc_id {kind.simpleString()}, {counts}groups_sha256 string, groups string, n_best bigint, count_sum bigint"
    counted = rows.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(_count_links, out)
    return counted if keep_groups else counted.drop("groups")
