"""Exact copies of texts, found by hash partitioning until every bucket fits a table in memory.

Each task first folds the copies among its own rows, so that a text with very many copies travels
once per task.  The distinct texts are then dealt to buckets by a hash and entered in a table that
compares whole texts.  Where a bucket does not fit, the texts left over are written out and dealt
again by another hash, until nothing is left over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_arrays import slices
from cohortspark.session import materialize

#: Bytes of text that a table may hold.
TABLE_BYTES = 64 << 20

#: What a table entry takes besides its text.
ENTRY_BYTES = 400

ROW_FIELDS = [("row", pa.int64()), ("first", pa.int64()), ("text_sha256", pa.string())]
TEXT_FIELDS = [("copies", pa.int64()), ("body", pa.binary())]


def _later(a: tuple, b: tuple) -> tuple:
    """The (id, row) that stays: the larger id, a null id below all others, then the earlier row."""
    if a[0] == b[0]:
        return a if a[1] < b[1] else b
    return b if a[0] is None or b[0] is not None and b[0] > a[0] else a


def _fold(id_type: pa.DataType, table_bytes: int):
    """Number the rows of a task and fold equal texts: each row names the first row of its text.

    The table is a dict, which is an open-addressing table whose keys are compared in full.  When it is
    full, its texts are sent on and it starts afresh, so a text may be sent more than once.
    """
    schema = pa.schema([("doc_id", id_type), *ROW_FIELDS, ("top_id", id_type), ("top_row", pa.int64()), *TEXT_FIELDS])

    def sent(table: dict) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        rows = []
        size = 0
        for text, (first, digest, top, copies) in table.items():
            rows.append((None, None, first, digest, *top, copies, pack(text)))
            size += len(rows[-1][-1])
            if size > 1 << 20:
                yield _batch(rows, schema)
                rows, size = [], 0
        yield _batch(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        table: dict[bytes, list] = {}
        held = 0
        for batch in slices(batches, "text"):
            rows = []
            for doc, text, digest in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "text_sha256"))):
                entry = table.get(text)
                if entry is None:
                    entry = table[text] = [row, digest, (doc, row), 1]
                    held += len(text) + ENTRY_BYTES
                else:
                    entry[2] = _later(entry[2], (doc, row))
                    entry[3] += 1
                rows.append((doc, row, entry[0], digest, None, None, None, None))
                row += 1
            yield _batch(rows, schema)
            if held > table_bytes:
                yield from sent(table)
                table, held = {}, 0
        yield from sent(table)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _match(id_type: pa.DataType, table_bytes: int):
    """Enter the texts of a bucket in one table; texts that find it full are returned with their body.

    A text is either in the table before it is full or never, so all its copies meet.
    """
    schema = pa.schema([("first", pa.int64()), ("text_sha256", pa.string()), ("top_id", id_type), ("top_row", pa.int64()), *TEXT_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        table: dict[bytes, list] = {}
        members: list[tuple[int, list]] = []
        held = 0
        for batch in batches:
            left = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                first, _, top_id, top_row, copies, body = values
                text = unpack(body)
                entry = table.get(text)
                if entry is not None:
                    entry[0] = _later(entry[0], (top_id, top_row))
                    entry[1] += copies
                elif held < table_bytes:
                    entry = table[text] = [(top_id, top_row), copies]
                    held += len(text) + ENTRY_BYTES
                else:
                    left.append(values)
                    continue
                members.append((first, entry))
            yield _batch(left, schema)
        for at in range(0, len(members), 10_000):
            yield _batch([(first, None, *entry[0], entry[1], None) for first, entry in members[at : at + 10_000]], schema)

    return run


def exact_copies(docs: DataFrame, text: Column | str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group every row of ``docs`` with the rows of the same text; of each group the row with the largest ``doc_id`` stays.

    ``text`` may be an expression, such as a normalised text.  Returns one row per input row: ``doc_id``,
    ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text is an empty one.  A null id is smaller than any other; of rows that share the largest id,
    one stays.  Other columns are passed over.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
    rows = docs.select("doc_id", whole.alias("text"), F.sha2(whole, 256).alias("text_sha256"))
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    texts = f"text_sha256 string, top_id {kind}, top_row bigint, copies bigint, body binary"
    folded = materialize(rows.mapInArrow(_fold(id_type, table_bytes), f"doc_id {kind}, row bigint, first bigint, {texts}"), "exact_copies")

    left = folded.filter("body is not null").select("first", "text_sha256", "top_id", "top_row", "copies", "body")
    found = None
    level = 0
    while True:
        bucket = F.xxhash64("text_sha256", F.lit(level))
        n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        matched = materialize(left.repartition(n, bucket).mapInArrow(_match(id_type, table_bytes), f"first bigint, {texts}"), "exact_copies")
        part = matched.filter("body is null").select("first", F.col("top_id").alias("keep_id"), "top_row", F.col("copies").alias("group_size"))
        found = part if found is None else found.union(part)
        left = matched.filter("body is not null")
        if left.isEmpty():
            break
        level += 1
    return (
        folded.filter("row is not null").select("doc_id", "row", "first", "text_sha256").join(found, "first")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("top_row")).alias("kept"), "text_sha256")
    )
