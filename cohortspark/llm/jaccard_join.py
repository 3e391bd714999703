"""Similarity join on word shingles by grouped prefixes.

All shingles have one global order in which very common ones come last.  Two sets can only reach the
similarity if they share a shingle among the first few of each, the prefix.  Documents whose prefix
and set size are identical form a group; only groups are indexed and paired, and only the members of
pairs that pass the bound on their overlap are compared in full.

Large clusters of near copies are joined in three rounds.  First every group is compared with one leader
per shared shingle.  Under shingles of many groups, those left outside the most frequent component are
then compared with one of its groups per shingle.  Last, all pairs still in different components are
looked at, so a cluster that the first rounds have joined never produces its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.components import components
from cohortspark.llm.text_arrays import Texts, mix, run_hashes, slices, window_hashes
from cohortspark.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 75

#: A shingle in more than one of this many documents counts as common.  So few shingles can be that
#: common (at most this number times the mean set size) that the list of them has a bounded size.
COMMON = 4000

#: Entries of the table that says which shingles are common.  Shingles that share an entry with a common one
#: count as common too, which changes their order only.
TABLE_SIZE = 1 << 25

#: A shingle in the prefix of more groups than this has a round of its own before all pairs are looked at;
#: this changes no result.
LARGE_BUCKET = 64

#: Tokens before its own that a row carries to tell whether a pair has met already.
TOKENS_BEFORE = 4

#: Comparisons that share one copy of a leader's text.
FAN = 500

TOKEN_BITS = 48


def _entries(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(TABLE_SIZE - 1)).astype(np.int64)


def shingle_sets(column: pa.Array, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in the global order, and the texts' offsets into them."""
    texts = Texts(column, lower=True)
    words = texts.word_hashes()
    tokens, at = window_hashes(words, texts.first, SHINGLE_WORDS)
    owner = np.searchsorted(texts.first[1:], at, side="right")
    size = np.diff(texts.first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    tokens = np.concatenate([tokens, run_hashes(words, texts.first[short], texts.first[short + 1])])
    owner = np.concatenate([owner, short]).astype(np.uint64)
    tokens = tokens >> np.uint64(64 - TOKEN_BITS)
    sets = np.unique((owner << np.uint64(TOKEN_BITS)) | tokens)
    owner, tokens = sets >> np.uint64(TOKEN_BITS), sets & np.uint64((1 << TOKEN_BITS) - 1)
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1, dtype=np.uint64))
    if common is not None:
        last = common[_entries(tokens)]
        order = np.argsort((owner << np.uint64(1)) | last, kind="stable")
        tokens = tokens[order]
    return tokens, offsets


def _prefix_sizes(n: np.ndarray, similarity: int) -> np.ndarray:
    return np.where(n > 0, n - -(-similarity * n // 100) + 1, 0)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a task have, with their number."""
    held, size = [], 0

    def counted():
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        several = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(tokens[several].astype(np.int64)), pa.array(counts[several])], ["token", "n"])

    for batch in slices(batches, "text"):
        tokens, _ = shingle_sets(batch.column("text"))
        held.append(tokens)
        size += len(tokens)
        if size > 4_000_000:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _prefixes(common, similarity: int, index: bool):
    """Per text its set size, digest and group; or, for the index, the prefix of each group once a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        late = np.unpackbits(common.value).view(bool)
        for batch in slices(batches, "text"):
            tokens, offsets = shingle_sets(batch.column("text"), late)
            n = np.diff(offsets)
            size = _prefix_sizes(n, similarity)
            place = np.arange(len(tokens)) - np.repeat(offsets[:-1], n)
            mixed = mix(tokens + np.uint64(1))
            first = place < np.repeat(size, n)
            group = mix(_sums(np.where(first, mixed, 0).astype(np.uint64), offsets) + n.astype(np.uint64)).astype(np.int64)
            if not index:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(_sums(mixed, offsets).astype(np.int64)), pa.array(group)],
                    ["doc_id", "n", "digest", "grp"])
                continue
            new = np.array([g not in seen and not seen.add(g) for g in group.tolist()], bool)
            use = first & np.repeat(new, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[use].astype(np.int64)), pa.array(np.repeat(group, n)[use]), pa.array(np.repeat(n, n)[use].astype(np.int32))],
                ["token", "grp", "n"])

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, which then take less than half the room in every shuffle and table that follows."""
    pack = zstandard.ZstdCompressor().compress
    for batch in slices(batches, "text"):
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        columns = [batch.column("doc_id"), pa.array(map(pack, texts), pa.binary()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "size"])


def _unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(text) for text in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def _linked(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "size"):
            a, at_a = shingle_sets(_unpacked(batch.column("text_a")))
            b, at_b = shingle_sets(_unpacked(batch.column("text_b")))
            pair_a = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(at_a)) << np.uint64(TOKEN_BITS)
            pair_b = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(at_b)) << np.uint64(TOKEN_BITS)
            both = np.intersect1d(a | pair_a, b | pair_b, assume_unique=True) >> np.uint64(TOKEN_BITS)
            shared = np.bincount(both.astype(np.int64), minlength=batch.num_rows)
            link = 100 * shared >= similarity * (np.diff(at_a) + np.diff(at_b) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(link)), batch.column("b").filter(pa.array(link))], ["a", "b"])

    return run


def _verify(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` that reach the similarity.  A text with very many partners is copied for some at a time."""
    pairs = materialize(pairs, "pairs")
    fan = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / FAN).cast("int").alias("fan"))
    left = (texts.join(fan, texts["doc_id"] == fan["a"])
            .select("a", F.col("text").alias("text_a"), F.col("size").alias("size_a"), F.explode(F.sequence(F.lit(0), F.col("fan") - 1)).alias("copy")))
    dealt = pairs.join(fan, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("fan")).cast("int").alias("copy"))
    right = dealt.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"), "size"), "b")
    both = right.join(left, ["a", "copy"]).select("a", "b", "text_a", "text_b", (F.col("size") + F.col("size_a")).alias("size"))
    return materialize(both.mapInArrow(_linked(similarity), "a bigint, b bigint"), "similar")


def _similar_size(x: str, y: str, similarity: int) -> str:
    return f"100 * least({x}, {y}) >= {similarity} * greatest({x}, {y})"


def _divided(rows: DataFrame) -> DataFrame:
    """``rows`` under tokens of several components, with the token's most frequent one, ``main``, and whether it is large."""
    main = rows.groupBy("token").agg(F.mode("component").alias("main"), F.min("component").alias("lo"),
                                     F.max("component").alias("hi"), (F.count(F.lit(1)) > LARGE_BUCKET).alias("large"))
    return rows.join(main.filter("lo < hi").drop("lo", "hi"), "token")


def _neighbours(rows: DataFrame, similarity: int) -> DataFrame:
    """``grp, near``: one group of a large token's main component for every row outside that component.

    Groups are ordered anew under each token, so a row meets other members of the component each time.
    """
    order = Window.partitionBy("token").orderBy(F.xxhash64("grp", "token"))
    inside = F.when(F.col("component") == F.col("main"), F.struct("grp", "n"))
    rows = _divided(rows).filter("large").withColumn("near", F.last(inside, True).over(order))
    return rows.filter(f"component <> main and {_similar_size('n', 'near.n', similarity)}").select("grp", F.col("near.grp").alias("near")).distinct()


def _behind(n: str, similarity: int) -> str:
    """Number of shingles behind the prefix of a set of ``n``."""
    return f"(({similarity} * {n} + 99) div 100 - 1)"


def _may_link(shared: str, x: str, y: str, similarity: int) -> str:
    """Can sets of ``x`` and ``y`` shingles be similar if their prefixes share ``shared``?

    All other common shingles lie behind the prefix that ends first.
    """
    behind = f"greatest({_behind(x, similarity)}, {_behind(y, similarity)})"
    return f"{100 + similarity} * ({shared} + {behind}) >= {similarity} * ({x} + {y})"


def _across(rows: DataFrame, similarity: int, counted: bool = True) -> DataFrame:
    """Pairs ``one, two`` of rows in different components that may be similar.

    Rows of a token's most frequent component are never paired with each other.  Each row knows the few
    shared tokens before its own.  Where two rows have one of those in common, they have met under it or
    an earlier one, so near copies meet under few of their many shared tokens, and always under the first.
    With ``counted``, the number of tokens shared by a pair must suffice for the similarity.
    """
    unit = Window.partitionBy("grp", "component")
    rows = _divided(rows).select(
        "token", "main", "grp", "n", "component", F.count(F.lit(1)).over(unit).alias("m"),
        F.collect_list("token").over(unit.orderBy("token").rowsBetween(-TOKENS_BEFORE, -1)).alias("before"))
    x, y = (rows.select("token", *(["main"] if side == "x" else []), *(F.col(c).alias(f"{side}_{c}") for c in ("grp", "n", "component", "m", "before")))
            for side in "xy")
    possible = f"{_similar_size('x_n', 'y_n', similarity)} and {_may_link('least(x_m, y_m)', 'x_n', 'y_n', similarity)}" if counted else "true"
    pairs = x.filter("x_component <> main").join(y, "token").filter(
        f"x_component <> y_component and (y_component = main or x_component < y_component) and {possible} and not arrays_overlap(x_before, y_before)")
    side = lambda s: F.struct(*(F.col(f"{s}_{c}").alias(c) for c in ("component", "grp", "n")))
    pairs = pairs.select(F.least(side("x"), side("y")).alias("one"), F.greatest(side("x"), side("y")).alias("two")).distinct()
    if not counted:
        return pairs
    tokens = rows.groupBy("grp", "component").agg(F.collect_list("token").alias("tokens"))
    for end in ("one", "two"):
        named = tokens.select(F.struct("component", "grp").alias(f"{end}_unit"), F.col("tokens").alias(f"{end}_tokens"))
        pairs = pairs.join(named, F.struct(f"{end}.component", f"{end}.grp") == F.col(f"{end}_unit"))
    shared = "size(array_intersect(one_tokens, two_tokens))"
    return pairs.filter(_may_link(shared, "one.n", "two.n", similarity)).select("one", "two")


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``similarity``
    percent; a component is named by its smallest id.  Texts of fewer words than a shingle are one
    shingle.  Null, empty and blank texts have none and are linked with nothing.  Ids must not be
    null; rows that share an id count as one document if their sets are equal.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    least = F.lit(docs.count() / COMMON)
    frequent = docs.select("text").mapInArrow(_frequent, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    common = np.zeros(TABLE_SIZE, bool)
    common[_entries(frequent.filter(F.col("n") > least).select("token").toPandas()["token"].to_numpy().astype(np.uint64))] = True
    common = spark.sparkContext.broadcast(np.packbits(common))

    sets = materialize(docs.mapInArrow(_prefixes(common, similarity, False), "doc_id bigint, n bigint, digest bigint, grp bigint"), "shingle_sets")
    same = ["grp", "n", "digest"]
    members = materialize(sets.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "distinct_sets")

    index = docs.select("text").mapInArrow(_prefixes(common, similarity, True), "token bigint, grp bigint, n int").repartition("token")
    by_token = Window.partitionBy("token")
    index = index.withColumn("leader", F.min("grp").over(by_token)).withColumn("last", F.max("grp").over(by_token))
    # Every task names its own groups, so a group of copies in many tasks comes many times.
    index = materialize(index.filter("leader < last").drop("last").dropDuplicates(["token", "grp"]), "prefix_index")

    firsts = members.groupBy("grp").agg(F.min("rep").alias("rep"), F.min("n").alias("n"), F.count(F.lit(1)).alias("sets"))
    several = members.join(firsts.filter("sets > 1").select("grp", F.col("rep").alias("first")), "grp")
    candidates = index.select("grp").distinct().join(members, "grp").select("rep").union(several.select("rep")).distinct()
    packed = docs.mapInArrow(_packed, "doc_id bigint, text binary, size bigint")
    texts = materialize(packed.join(candidates.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi"), "candidate_texts")

    leaders = (index.filter("grp <> leader").select("leader", "grp", "n").distinct()
               .join(firsts.select(F.col("grp").alias("leader"), F.col("rep").alias("a"), F.col("n").alias("n_a")), "leader")
               .filter(_similar_size("n", "n_a", similarity))
               .join(firsts.select("grp", F.col("rep").alias("b")), "grp").select("a", "b"))
    in_group = several.filter("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b"))
    links = _verify(leaders.union(in_group).distinct(), texts, similarity)

    def placed(nodes: DataFrame, key: str) -> DataFrame:
        joined = components(links).withColumnRenamed("node", key)
        return nodes.join(joined, key, "left").withColumn("component", F.coalesce("component", key))

    def under_tokens(units: DataFrame) -> DataFrame:
        return index.select("token", "grp", "n").join(units.select("grp", "component").distinct(), "grp")

    near = (_neighbours(under_tokens(placed(members, "rep")), similarity)
            .join(firsts.select("grp", F.col("rep").alias("a")), "grp")
            .join(firsts.select(F.col("grp").alias("near"), F.col("rep").alias("b")), "near").select("a", "b"))
    links = links.union(_verify(near, texts, similarity))
    units = materialize(placed(members, "rep"), "placed_sets")
    pairs = _across(under_tokens(units), similarity)
    side = lambda s, name: units.select(F.col("grp").alias(f"{s}_grp"), F.col("component").alias(f"{s}_component"), F.col("rep").alias(name))
    pairs = pairs.select(*(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("one", "two") for c in ("grp", "component")))
    pairs = pairs.join(side("one", "a"), ["one_grp", "one_component"]).join(side("two", "b"), ["two_grp", "two_component"]).select("a", "b")
    inner = units.join(several.select("grp").distinct(), "grp").select(F.col("grp").alias("token"), F.col("rep").alias("grp"), "n", "component")
    pairs = pairs.union(_across(inner, similarity, False).select(F.col("one.grp").alias("a"), F.col("two.grp").alias("b")))
    links = links.union(_verify(pairs.distinct(), texts, similarity))

    found = placed(members, "rep").select(*same, "component")
    return (
        sets.join(found, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )
