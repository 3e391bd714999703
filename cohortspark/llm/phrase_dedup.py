"""Long repeated word sequences, found on a graph of word runs.

Every window of words is an edge of a de Bruijn graph.  Neighbouring edges under one key form a path.
Equal paths compact to one row, named by the coordinates of the first document that has it; all other
occurrences repeat it whole.  Where different paths branch off each other they still share edges, so
each path's first occurrence is checked edge by edge against the other paths under its key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.repeated_spans import Windows, cut_repeats
from cohortspark.llm.text_arrays import rolling_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def _edges(length: int):
    def body(texts, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        hashes = rolling_hashes(codes, length, 0xD6E8FEB86659FD93)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes) + np.repeat(starts, sizes)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[at].astype(np.int64)))

    return body


def repeated_edges(pieces: DataFrame) -> DataFrame:
    """Windows of each path that an earlier document has, as ``part, seat, start, n``.

    Paths and edges meet on one shuffle by key.  Settled stretches have no body and pass through, each
    under a key of its own.
    """
    by_path, by_edge = Window.partitionBy("key", "path"), Window.partitionBy("key", "edge")
    placed = pieces.repartition("key").withColumn("source", F.min("doc").over(by_path))
    whole = F.col("body").isNull() | (F.col("source") < F.col("doc"))
    edges = placed.select("part", "seat", "doc", "start", "n", "key", whole.alias("whole"),
                          F.posexplode_outer(F.when(~whole, F.col("body"))).alias("at", "edge"))
    return (
        edges.withColumn("first", F.min("doc").over(by_edge))
        .filter("whole or first < doc")
        .select("part", "seat", (F.col("start") + F.coalesce("at", F.lit(0))).alias("start"),
                F.when(F.col("whole"), F.col("n")).otherwise(F.lit(1)).cast("bigint").alias("n"))
    )


def drop_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove words covered by a window of ``window`` words that an earlier document also has.

    See :func:`cohortspark.llm.repeated_spans.cut_repeats` for the columns and for odd rows.  The
    kept words are joined by one space.
    """
    return cut_repeats(docs, Windows(window, min(ANCHOR_WORDS, window), True), _edges(window),
                       ("array<bigint>", pa.list_(pa.int64())), repeated_edges, id_col, text_col)
