"""Trie of the beginnings that conversations share, with totals for every subtree.

Subtree totals are passed up by time-forward processing: nodes are sorted by depth, deepest first, and
each sends its total to its parent through a priority queue ordered the same way.  The trie is cut into
shards at the nodes where the number of conversations passes a power of ``fan``.  So a shard has at
most ``fan`` nodes on any level, its queue never holds more than that of two levels, and a few rounds
over ever rarer nodes finish a trie of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize

#: Most conversations below a shard of the first round, and growth of that number with each round.
FAN = 1000

#: Ids that one row carries on the way to the digest of a node.
CHUNK_IDS = 10_000

NO_ENDS = hashlib.sha256(b"").hexdigest()
TOTALS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(turns: DataFrame, conversations: DataFrame, fan: int) -> tuple[DataFrame, int]:
    """One row per conversation and node on its path, and the number of rounds that the trie needs.

    A node is named by its smallest conversation and its depth.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    steps = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("step"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.char_length(text).cast("bigint").alias("chars"))
    start = conversations.filter("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), *[F.lit(0).cast("bigint")] * 3)
    in_order = Window.partitionBy("conv_id").orderBy("step", F.asc_nulls_first("turn"), "a", "b")
    steps = steps.union(start).select(
        "conv_id", "chars", (F.row_number().over(in_order) - 1).cast("bigint").alias("depth"), "a", "b",
        F.lead("step").over(in_order).isNull().alias("last"))
    # A sequence is known by 128 bits: each turn's hash depends on its place, and a running xor joins them.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = materialize(steps.select(
        "conv_id", "chars", "depth", "last", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "depth")).over(so_far).alias("b")), "prefix_trie")
    nodes = steps.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"))

    total = steps.filter("depth = 0").count()
    limits = [fan]
    while limits[-1] < total:
        limits.append(limits[-1] * fan)
    tier = reduce(lambda t, limit: t + (F.col("n_convs") > limit).cast("int"), limits[:-1], F.lit(0))
    path = Window.partitionBy("conv_id").orderBy("depth")
    in_shard = Window.partitionBy("conv_id", "tier").orderBy("depth")
    placed = steps.join(nodes, ["depth", "a", "b"]).withColumn("tier", tier)
    placed = placed.select(
        "conv_id", "depth", "node", "n_convs", "chars", "tier", "last", F.lag("node").over(path).alias("parent_conv_id"),
        F.first("node").over(in_shard).alias("top"), F.first("depth").over(in_shard).alias("top_depth"))
    return materialize(placed, "prefix_trie"), len(limits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _streamed(step: Callable[[Iterator[tuple]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]):
    """Run ``step`` over the rows of a partition, in order, and return its rows in batches."""
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = step(_rows(batches))
        while rows := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _pass_up(nodes: Iterator[tuple]) -> Iterator[tuple]:
    """Totals of every node of some shards; the nodes of a shard come deepest first, each level by name."""
    shard, queue = None, []
    for top, top_depth, depth, node, parent, n_convs, chars, children, leaves, saved in nodes:
        if (top, top_depth) != shard:
            shard, queue = (top, top_depth), []
        saved += (n_convs - 1) * chars
        while queue and queue[0][:2] == (-depth, node):
            _, _, below_leaves, below_saved = heappop(queue)
            children, leaves, saved = children + 1, leaves + below_leaves, saved + below_saved
        leaves = leaves or 1
        is_top = depth == top_depth
        if not is_top:
            heappush(queue, (1 - depth, parent, leaves, saved))
        yield node, depth, parent, n_convs, children, leaves, saved, is_top


def _join_ids(ends: Iterator[tuple]) -> Iterator[tuple]:
    """Runs of ids of one node as text, from rows sorted by node and id."""
    for node, run in groupby(ends, itemgetter(0, 1)):
        while ids := [row[2] for row in islice(run, CHUNK_IDS)]:
            yield *node, ids[0], ",".join(map(str, ids))


def _digest(chunks: Iterator[tuple]) -> Iterator[tuple]:
    for node, run in groupby(chunks, itemgetter(0, 1)):
        digest = hashlib.sha256()
        for at, (*_, ids) in enumerate(run):
            digest.update(("," * bool(at) + ids).encode())
        yield *node, digest.hexdigest()


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids that end at each node.  Ids travel in long runs, so a node where very many end is no hot key."""
    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = [("end_node", pa.int64()), ("end_depth", pa.int64())]
    ends = paths.filter("last").select("node", "depth", "conv_id")
    ends = ends.repartitionByRange(n, "node", "depth", "conv_id").sortWithinPartitions("node", "depth", "conv_id")
    chunks = ends.mapInArrow(_streamed(_join_ids, [*named, ("first", pa.int64()), ("ids", pa.string())]),
                             "end_node bigint, end_depth bigint, first bigint, ids string")
    chunks = chunks.repartition(n, "end_node", "end_depth").sortWithinPartitions("end_node", "end_depth", "first")
    return chunks.mapInArrow(_streamed(_digest, [*named, ("ends_sha256", pa.string())]), "end_node bigint, end_depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, fan: int = FAN) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row per node.

    Turns are taken in the order of ``turn``, null first.  ``conversations`` may list ids (``conv_id``) that
    have no turns; these are members of the root too.  Returns per node ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below it, or itself), ``saved_tokens`` (characters that storing each shared turn once saves
    below it and in it) and ``ends_sha256`` (of the ids, ascending and joined by commas, that end there).

    A null role or text is an empty one, and a null id belongs to no conversation.  Turns that repeat a number
    are kept, in an order that depends on their content alone.  Without conversations there are no nodes.
    Ids are 64-bit integers; other columns are passed over.
    """
    paths, rounds = _paths(turns, turns if conversations is None else conversations, fan)
    tree = paths.filter("conv_id = node")
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [(name, pa.int64()) for name in TOTALS] + [("is_top", pa.bool_())]
    schema = ", ".join(f"{name} bigint" for name in TOTALS) + ", is_top boolean"
    done: list[DataFrame] = []
    for tier in range(rounds):
        shards = tree.filter(F.col("tier") == tier).select("top", "top_depth", "depth", "node", "parent_conv_id", "n_convs", "chars")
        if done:
            below = reduce(DataFrame.union, done).filter("is_top and depth > 0")
            below = below.groupBy(F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
                F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            shards = shards.join(below, ["node", "depth"], "left")
        else:
            shards = shards.select("*", *(F.lit(None).cast("bigint").alias(name) for name in ("children", "leaves", "saved")))
        shards = shards.select("top", "top_depth", "depth", "node", "parent_conv_id", "n_convs", "chars",
                               *(F.coalesce(name, F.lit(0)).alias(name) for name in ("children", "leaves", "saved")))
        shards = shards.repartition(n, "top", "top_depth").sortWithinPartitions("top", "top_depth", F.desc("depth"), "node")
        done.append(materialize(shards.mapInArrow(_streamed(_pass_up, fields), schema), "prefix_trie"))
    totals = reduce(DataFrame.union, done).drop("is_top")
    ends = _end_digests(paths)
    found = totals.join(ends, (F.col("conv_id") == F.col("end_node")) & (F.col("depth") == F.col("end_depth")), "left")
    return found.select(*TOTALS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
