"""A persistent table kept current by key: merges replace rows of the keys they carry.

Rows live in hash buckets of the key.  A merge rewrites only the buckets its keys fall in, into
a new version folder, and then commits a manifest naming, per bucket, the version that holds
it.  The manifest is written last and renamed into place, so a reader sees either the old or
the new table; a merge whose version is already committed is skipped, which makes re-running a
batch (for example after a restart) a no-op.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.joins import join_null_safe
from cohortspark.session import materialize
from cohortspark.sources import fs

KEY_HASH = "__key_hash"

#: Most repeated keys that are sent to every task, each as one number.
REPEATED_KEYS = 8_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the greatest ``order``, ties broken by a hash of the whole row.

    Only keys that occur more than once are compared; where they are few enough to be sent to every task, the
    other rows are passed on without a shuffle.
    """
    key_hash = F.xxhash64(*keys).alias(KEY_HASH)
    # Two keys with one hash are compared each with its own rows, so a clash changes nothing.
    repeated = materialize(df.groupBy(key_hash).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(KEY_HASH), "repeated_keys")
    if repeated.count() > REPEATED_KEYS:
        return _greatest(df, keys, order)
    hashed = df.select("*", key_hash)
    once = hashed.join(F.broadcast(repeated), KEY_HASH, "left_anti").select(*df.columns)
    return once.unionByName(_greatest(hashed.join(F.broadcast(repeated), KEY_HASH, "left_semi").select(*df.columns), keys, order))


def _greatest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """A grouped max_by with map-side combining, so no key is sorted in a single task."""
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.struct(F.col(order), F.xxhash64(*df.columns))).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


class CurrentTable:
    """Bucketed, versioned table of rows keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _manifest_names(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.path}/manifests")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def manifest(self, as_of: int | None = None) -> dict | None:
        """The latest committed manifest, or the latest one at or before version ``as_of``."""
        versions = self._manifest_names()
        if as_of is not None:
            versions = [v for v in versions if v <= as_of]
        if not versions:
            return None
        return json.loads(fs.read_text(self.spark, f"{self.path}/manifests/{versions[-1]}.json"))

    def committed(self, version: int) -> bool:
        return version in self._manifest_names()

    def next_version(self) -> int:
        versions = self._manifest_names()
        return versions[-1] + 1 if versions else 0

    def _read_buckets(self, manifest: dict, buckets: Sequence[int] | None = None) -> DataFrame | None:
        schema = T.StructType.fromJson(json.loads(manifest["schema"]))
        where = manifest["buckets"]
        wanted = [str(b) for b in buckets] if buckets is not None else list(where)
        paths = [f"{self.path}/{where[b]}/bucket={b}" for b in wanted if b in where]
        if not paths:
            return None
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, as_of: int | None = None) -> DataFrame | None:
        """The current rows (or those as of version ``as_of``), or None before the first merge."""
        m = self.manifest(as_of)
        if m is None:
            return None
        df = self._read_buckets(m)
        if df is None:
            schema = T.StructType.fromJson(json.loads(m["schema"]))
            return self.spark.createDataFrame([], schema)
        return df

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame, version: int | None = None) -> int:
        """Replace every row whose key is in ``keys_df`` by ``rows`` (whose keys lie in it)."""
        version = self.next_version() if version is None else version
        if self.committed(version):
            return version
        m = self.manifest() or {"buckets": {}, "schema": rows.schema.json()}
        touched, old = [], None
        if m["buckets"]:
            keys_df = keys_df.select(*self.keys).distinct().withColumn("bucket", self._bucket())
            touched = sorted(r["bucket"] for r in keys_df.select("bucket").distinct().collect())
            old = self._read_buckets(m, touched)
        new_rows = rows.withColumn("bucket", self._bucket())
        if old is not None:
            kept = join_null_safe(old.withColumn("bucket", self._bucket()), keys_df, [*self.keys, "bucket"], "left_anti")
            new_rows = kept.unionByName(new_rows)
        vdir = f"versions/{version}"
        new_rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{vdir}")
        written = {n.split("=", 1)[1] for n in fs.list_names(self.spark, f"{self.path}/{vdir}") if n.startswith("bucket=")}
        where = dict(m["buckets"])
        for b in {*map(str, touched), *written}:
            if b in written:
                where[b] = vdir
            else:
                where.pop(b, None)
        manifest = {"version": version, "buckets": where, "schema": rows.schema.json()}
        fs.write_text(self.spark, f"{self.path}/manifests/{version}.json", json.dumps(manifest))
        return version

    def upsert_latest(self, batch: DataFrame, order: str, version: int | None = None) -> int:
        """Merge ``batch`` so each key keeps its row with the greatest ``order`` (latest wins)."""
        version = self.next_version() if version is None else version
        if self.committed(version):
            return version
        keys_df = batch.select(*self.keys).distinct()
        m = self.manifest()
        candidates = batch
        if m is not None and m["buckets"]:
            bucketed = keys_df.withColumn("bucket", self._bucket())
            touched = [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]
            old = self._read_buckets(m, touched)
            if old is not None:
                candidates = join_null_safe(old, keys_df, self.keys, "left_semi").unionByName(batch.select(*old.columns))
        return self.replace_keys(keys_df, latest_per_key(candidates, self.keys, order), version)
