"""Token sequences of a fixed length, filled by bin completion.

Texts become token ids with an end mark.  Only texts longer than a sequence are cut.  The rest is a
bin-packing problem, solved in groups of bounded size: each sequence is completed around the largest
piece left, trying the undominated fillings of the room beside it in order of the space they waste.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_arrays import slices
from cohortspark.session import materialize

CAPACITY = 2048
END_ID = 0

#: Pieces packed together by one task, and search steps spent on a group before its best packing is taken.
GROUP_PIECES = 50_000
SEARCH_STEPS = 20_000

#: Words whose ids a task remembers before it starts afresh.
CACHED_WORDS = 500_000


SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space of any kind beside a space; a token can span both.
WIDE_SPACE = re.compile(r" \s|\s ")


class WordIds(dict):
    """Token ids of a word with the space before it, as packed bytes, remembered per task.

    A byte-level tokenizer never joins a word with the single space after it, so the ids of a text
    whose spaces all stand alone are the ids of its words in order.  Other texts are encoded whole.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        end = "<|endoftext|>"
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={end: len(ranks)})
        self.special = {end}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def text_ids(self, text: str) -> bytes:
        if "<|" in text or WIDE_SPACE.search(text):
            ids = self.encoding.encode(text, allowed_special=self.special, disallowed_special=())
            return np.array(ids, "<u4").tobytes()
        head, *rest = text.split(" ")
        return self[head] + b"".join([self[" " + word] for word in rest])


def _pieces(tokenizer_path: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches, "text"):
            out: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.text_ids(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    out.append((doc, piece, a, b - a, zlib.crc32(part), part if keep_ids else None))
            columns = list(zip(*out))
            arrays = [
                pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], pa.int32()),
                *(pa.array(c, pa.int64()) for c in columns[2:5]),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                flat = np.frombuffer(b"".join(columns[5]), "<u4").astype(np.int32)
                offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of every text (columns ``doc_id`` and ``text``): its ids and an end mark, cut only where needed.

    The first piece takes the odd length, so all later ones fill a sequence alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity, keep_ids), schema)


def fillings(counts: np.ndarray, room: int, allowed: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated ways to fill ``room`` with any number of pieces at hand, least waste first, within ``allowed`` waste.

    One piece dominates several of the same total, because they could take its place elsewhere.  So a
    filling is passed over if some of its pieces add up to a piece that is still at hand.  A None
    stands for a dead end, so that the caller can count the work.
    """
    sizes = reach = None
    for waste in range(min(room, allowed) + 1):
        goal = room - waste
        if goal == 0:
            yield ()
        elif counts[goal]:
            yield (goal,)
        else:
            if sizes is None:
                sizes = np.flatnonzero(counts[: room + 1]).tolist()
                reach = _reachable(counts, sizes, room)
                at_hand = sum(1 << size for size in sizes)
            if reach[-1] >> goal & 1:
                yield from _exact(counts, sizes, reach, at_hand, len(sizes), goal, 1)


def _reachable(counts: np.ndarray, sizes: list[int], room: int) -> list[int]:
    """For each number of smallest sizes, the totals that their pieces can have, as bits."""
    reach, inside = [1], (1 << room + 1) - 1
    for size in sizes:
        totals, left, step = reach[-1], min(int(counts[size]), room // size), 1
        while left:
            step = min(step, left)
            totals |= totals << size * step & inside
            left, step = left - step, 2 * step
        reach.append(totals)
    return reach


def _exact(counts: np.ndarray, sizes: list[int], reach: list[int], at_hand: int, below: int, goal: int, sums: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated sets of pieces from the first ``below`` sizes with the total ``goal``, largest pieces first.

    ``sums`` has the totals of all subsets of the pieces chosen before, and ``at_hand`` the sizes left, as bits.
    """
    if not goal:
        yield ()
        return
    for i in range(min(below, bisect_right(sizes, goal)) - 1, -1, -1):
        if not reach[i + 1] >> goal & 1:
            return
        size, grown, ways = sizes[i], [sums], []
        for times in range(1, min(int(counts[size]), goal // size) + 1):
            added = grown[-1] << size
            if (added & ~(1 << size)) & at_hand:
                break
            grown.append(grown[-1] | added)
            if reach[i] >> goal - size * times & 1:
                ways.append(times)
        for times in reversed(ways):
            left = at_hand & ~(1 << size) if times == counts[size] else at_hand
            for rest in _exact(counts, sizes, reach, left, i, goal - size * times, grown[times]):
                yield rest if rest is None else (size,) * times + rest
        if not ways:
            yield None


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over piece sizes: each piece goes to the fullest sequence with room for it."""
    open_bins: dict[int, list[list[int]]] = {}
    rooms = np.zeros(capacity + 1, np.int64)
    for size in np.flatnonzero(counts)[::-1]:
        for _ in range(int(counts[size])):
            fits = np.flatnonzero(rooms[size:])
            room = int(fits[0]) + int(size) if len(fits) else capacity
            held = open_bins[room].pop() if len(fits) else []
            rooms[room] -= bool(len(fits))
            held.append(int(size))
            open_bins.setdefault(room - int(size), []).append(held)
            rooms[room - int(size)] += 1
    return [(tuple(b), 1) for bins in open_bins.values() for b in bins]


#: What a search gets when there are no more fillings.
END = (-1,)


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[size]`` pieces of each size; returns (sizes in one sequence, number of such sequences).

    Depth-first branch and bound.  Best fit gives the first packing to beat; a branch ends once its
    waste rules out fewer sequences than the best packing has, and the search ends at the lower bound.
    """
    counts = counts.astype(np.int64).copy()
    total = int((counts * np.arange(len(counts))).sum())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    n_best = len(best)
    path: list[tuple[tuple[int, ...], int, int, Iterator]] = []
    n_path = waste = 0
    options: Iterator | None = None
    while n_best > least and steps > 0:
        steps -= 1
        allowed = (n_best - 1) * capacity - total - waste
        if options is None:
            left = np.flatnonzero(counts)
            if not len(left):
                best, n_best = [(p, t) for p, t, _, _ in path], n_path
                options = iter(())
                continue
            top = int(left[-1])
            counts[top] -= 1
            options = fillings(counts.copy(), capacity - top, allowed)
            counts[top] += 1
        filling = next(options, END)
        if filling is None:
            continue
        if filling is not END:
            held = (top, *filling)
            spare = capacity - sum(held)
            if spare > allowed:
                continue
            sizes, need = np.unique(held, return_counts=True)
            times = int((counts[sizes] // need).min())
            if spare:
                times = min(times, allowed // spare)
            counts[sizes] -= need * times
            path.append((held, times, top, options))
            n_path, waste, options = n_path + times, waste + spare * times, None
        elif path:
            held, times, top, options = path.pop()
            sizes, need = np.unique(held, return_counts=True)
            counts[sizes] += need * times
            n_path, waste = n_path - times, waste - (capacity - sum(held)) * times
        else:
            break
    return best


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one group."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    at = np.concatenate([[0], np.cumsum(counts)[:-1]])
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for sizes, times in complete_bins(counts, capacity):
        offset = 0
        for size in sizes:
            rows = order[at[size] : at[size] + times]
            bins[rows] = np.arange(used, used + times)
            offsets[rows] = offset
            at[size] += times
            offset += size
        used += times
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, using as few sequences as the search finds.

    Pieces are written once, and then only their lengths are packed: full pieces take a sequence
    each, the others are dealt at random into groups of about ``group_pieces``.  Every group may
    end in one sequence that is not full.  An empty table stays empty; repeated rows are separate
    pieces.
    """
    pieces = materialize(pieces.withColumn("row_id", F.monotonically_increasing_id()), "token_pieces")
    full = F.col("length") == capacity
    short = pieces.filter(~full).select("row_id", "length")
    groups = max(1, -(-short.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_id")
        bins, offsets = place(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"row_id": group["row_id"], "sequence_id": 2 * (bins * groups + group["part"].iloc[0]), "offset": offsets})

    part = F.pmod(F.xxhash64("row_id"), F.lit(groups))
    placed = short.withColumn("part", part).groupBy("part").applyInPandas(
        pack, "row_id bigint, sequence_id bigint, offset bigint")
    return (
        pieces.join(placed, "row_id", "left")
        .withColumn("sequence_id", F.when(full, 2 * F.col("row_id") + 1).otherwise(F.col("sequence_id")))
        .withColumn("offset", F.coalesce("offset", F.lit(0).cast("bigint")))
        .drop("row_id")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``capacity`` tokens, one row per piece.

    A null text counts as empty and is one end mark.  The vocabulary is a file of byte-level ranks,
    by default ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.  With ``keep_ids`` each piece carries its token ids.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(token_pieces(docs, path, capacity, keep_ids), capacity)
