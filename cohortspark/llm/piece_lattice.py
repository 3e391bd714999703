"""Encoding and decoding with a SentencePiece vocabulary, as a lattice over each word.

Each task looks up all substrings of its distinct words, up to the longest piece, in an index of the vocabulary.
A fold over positions keeps the best-scoring path to each.
Documents are then spelled out from their words' ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.text_arrays import mix, slices

SPACE = "▁"

#: Longest substring that is looked up.
PIECE_CHARS = 16

#: A word is a run of spaces with what follows up to the next space or line end, or such a run alone.
WORDS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

#: Stands for a space mark that the text itself has; half a character, which no text can hold.
KEPT_MARK = "\ud800"

#: Characters of words encoded together, which bounds the memory of their lattice; a longer word is encoded alone.
CHARS_AT_ONCE = 1_000_000

#: Substrings are looked up by a polynomial hash; a table over its first bits passes over most that are no pieces.
HASH_BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 22


def piece_table(spark: SparkSession, model_path: str | None = None) -> DataFrame:
    """(piece, id, score, hex) of a model file; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    ``hex`` is the piece's bytes.  Pieces that stand for one byte have a null ``piece``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, 0.0, piece[3:5]))
        elif model.is_control(i) or model.is_unknown(i):
            rows.append((None, i, 0.0, ""))
        else:
            rows.append((piece, i, float(model.get_score(i)), piece.replace(SPACE, " ").encode().hex()))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "id", "score", "hex"]), "piece string, id int, score double, hex string")


def _words(text: str | None) -> list[str]:
    """Words of a text.  Spaces become visible and one goes in front; a mark already in the text is set apart to keep it."""
    return WORDS.findall(SPACE + text.replace(SPACE, KEPT_MARK).replace(" ", SPACE)) if text else []


class PieceIndex:
    """The piece table by 64-bit hash, to join substrings with.

    ``scores`` has two more rows at its end: that of a character without a piece, below any piece, and
    that of no edge at all.
    """

    def __init__(self, rows: list[tuple[str, int, float]], first_byte: int):
        hashes = np.array([_hash(piece) for piece, _, _ in rows], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.ids = np.array([i for _, i, _ in rows], np.int64)[order]
        scores = np.array([score for _, _, score in rows])[order]
        self.scores = np.concatenate([scores, [4 * scores.min() - 1, -np.inf]])
        self.first_byte = first_byte

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are pieces, and their rows."""
        at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - FILTER_BITS)])
        row = np.minimum(np.searchsorted(self.hashes, keys[at]), len(self.hashes) - 1)
        known = self.hashes[row] == keys[at]
        return at[known], row[known]


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return chars, mix(chars.astype(np.uint64) + np.uint64(1))


def _hash(piece: str) -> int:
    key = 0
    for code in _codes(piece)[1].tolist():
        key = (key * HASH_BASE + code) % (1 << 64)
    return key


def _lattice(codes: np.ndarray, left: np.ndarray, pieces: PieceIndex) -> np.ndarray:
    """Row of the piece that has ``size`` characters and ends at a position, by size and position; -1 for none.

    ``left`` is the number of characters from each position to the end of its word.
    """
    lattice = np.full((PIECE_CHARS + 1, len(codes)), -1, np.int32)
    lattice[1] = len(pieces.ids)
    begin, keys = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for size in range(1, PIECE_CHARS + 1):
        inside = left[begin] >= size
        begin, keys = begin[inside], keys[inside]
        keys = keys * np.uint64(HASH_BASE) + codes[begin + size - 1]
        at, row = pieces.find(keys)
        lattice[size, begin[at] + size - 1] = row
    return lattice


def _part_starts(lattice: np.ndarray) -> np.ndarray:
    """For each position and the end: does no piece span the place before it?"""
    n = lattice.shape[1]
    longest = PIECE_CHARS - np.argmax(lattice[::-1] >= 0, axis=0)
    begins = np.minimum.accumulate((np.arange(n) - longest + 1)[::-1])[::-1]
    return np.append(begins >= np.arange(n), True)


def best_paths(words: list[str], pieces: PieceIndex) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best-scoring pieces of all words in a row, and the number of ids of each word.

    Words of any length are cut only where no piece spans the cut, which leaves the best path as it is.
    The fold goes over positions, for all parts at once.  Of equal scores, the longer last piece wins.
    """
    chars, codes = _codes("".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends, here = np.cumsum(lengths), np.arange(len(chars))
    lattice = _lattice(codes, np.repeat(ends, lengths) - here, pieces)
    first = _part_starts(lattice)
    depth = here - np.maximum.accumulate(np.where(first[:-1], here, 0))

    # ``before`` has the score of the best path up to each position, which is 0 where a part starts.
    before, sizes = np.zeros(len(chars) + 1), np.zeros(len(chars), np.int64)
    order = np.argsort(depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable")
    spans = np.arange(PIECE_CHARS, 0, -1)[:, None]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(depth))]).tolist()
    for d, (a, b) in enumerate(zip(bounds, bounds[1:])):
        at, span = order[a:b], spans[-d - 1 :] if d < PIECE_CHARS else spans
        total = pieces.scores[lattice[span, at]] + before[at + 1 - span]
        sizes[at] = span[total.argmax(0), 0]
        before[at + 1] = np.where(first[at + 1], 0.0, total.max(0))

    on_path = np.zeros(len(chars), bool)
    at = np.flatnonzero(first[1:])
    while len(at):
        on_path[at] = True
        at = (at - sizes[at])[depth[at] >= sizes[at]]
    on_path = np.flatnonzero(on_path)
    row = lattice[sizes[on_path], on_path]
    n_ids = np.ones(len(row), np.int64)
    unknown = row == len(pieces.ids)
    path = pieces.ids[np.where(unknown, 0, row)]
    if unknown.any():
        spelled = "".join(map(chr, chars[on_path[unknown]])).replace(KEPT_MARK, SPACE)
        n_ids[unknown] = [len(c.encode()) for c in spelled]
        path, unknown = np.repeat(path, n_ids), np.repeat(unknown, n_ids)
        path[unknown] = np.frombuffer(spelled.encode(), np.uint8).astype(np.int64) + pieces.first_byte
    word = np.repeat(np.arange(len(words)), lengths)[on_path]
    return path.astype(np.int32), np.bincount(word, n_ids, len(words)).astype(np.int64)


def _encoded(rows: list[tuple[str, int, float]], first_byte: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIndex(rows, first_byte)
        for batch in slices(batches, "text"):
            numbers: dict[str, int] = {}
            uses = [[numbers.setdefault(word, len(numbers)) for word in _words(text.as_py())] for text in batch.column("text")]
            words = list(numbers)
            group = np.cumsum([len(word) for word in words]) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(words)]
            found = [best_paths(words[a:b], pieces) for a, b in zip(cuts, cuts[1:])]
            path, n_ids = map(np.concatenate, zip(*found))
            word = np.fromiter(chain.from_iterable(uses), np.int64)
            n = n_ids[word]
            ends = np.concatenate([[0], np.cumsum(n)])
            source = np.arange(ends[-1]) + np.repeat((np.cumsum(n_ids) - n_ids)[word] - ends[:-1], n)
            docs = ends[np.concatenate([[0], np.cumsum([len(u) for u in uses])])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(docs, pa.int32()), pa.array(path[source]))], ["doc_id", "text", "ids"])

    return run


def encode(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` of every document; null and empty texts have no ids.

    About a megabyte of text is encoded at a time, each distinct word in it once.  The piece table has a
    fixed size and goes to every task, so documents are never shuffled.
    """
    rows = pieces.collect()
    first_byte = next(r["id"] for r in rows if r["piece"] is None and r["hex"] == "00")
    known = [(r["piece"], r["id"], r["score"]) for r in rows if r["piece"] is not None]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(_encoded(known, first_byte), "doc_id bigint, text string, ids array<int>")


def decode(ids: Column, pieces: DataFrame) -> Column:
    """Text of an array of ids; exactly the text that was encoded."""
    table = [r["hex"] for r in pieces.orderBy("id").select("hex").collect()]
    table = F.split(F.lit(",".join(table)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substring(text, F.lit(2), F.char_length(text))
