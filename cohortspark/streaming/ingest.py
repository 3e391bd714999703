"""Streaming ingest of visit arrivals with validation, quarantine and an upserted current table.

Each micro-batch is handled in ``foreachBatch``: invalid arrivals go to a quarantine folder for
that batch, valid ones to an arrival log for that batch and into the current table at version
= batch id.  Every write of a batch is keyed by its id, so a batch replayed after a restart
overwrites or skips its own output and nothing is lost or counted twice; Spark's checkpoint
records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.joins import broadcast_if_small, join_null_safe
from cohortspark.operators.quality import split_valid
from cohortspark.session import materialize
from cohortspark.sources import fs
from cohortspark.sources.current_table import CurrentTable
from cohortspark.sources.tables import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visit arrivals as a stream with the declared schema, oldest files first.

    ``source`` is a folder of parquet files or a single file.
    """
    path = source
    if fs.exists(spark, source) and not _is_dir(spark, source):
        path = source[:-1] + f"[{source[-1]}]"
    reader = spark.readStream.schema(ENCOUNTER_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*ENCOUNTER_COLUMNS)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


class ArrivalStore:
    """Folders of one streaming job: quarantine, arrival log, current table and checkpoint."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.current = CurrentTable(spark, f"{self.work_dir}/current", ["encounterid"])

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def quarantine(self) -> DataFrame | None:
        path = f"{self.work_dir}/quarantine"
        return self.spark.read.parquet(path) if fs.exists(self.spark, path) else None

    def arrivals(self) -> DataFrame:
        return self.spark.read.schema(ENCOUNTER_SCHEMA).parquet(f"{self.work_dir}/arrivals").select(*ENCOUNTER_COLUMNS)

    def ingest(self, batch: DataFrame, batch_id: int, keep_log: bool = False, keep_current: bool = True) -> DataFrame:
        """Validate one micro-batch and store it; returns its valid rows."""
        valid, bad = split_valid(batch)
        bad.write.mode("overwrite").parquet(f"{self.work_dir}/quarantine/batch={batch_id}")
        if keep_log:
            valid.write.mode("overwrite").parquet(f"{self.work_dir}/arrivals/batch={batch_id}")
            valid = self.spark.read.schema(ENCOUNTER_SCHEMA).parquet(f"{self.work_dir}/arrivals/batch={batch_id}")
        if keep_current:
            self.current.upsert_latest(valid, "received_at", version=batch_id)
        return valid


def run_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    handler: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Run ``handler`` over every available arrival batch, resuming from the job's checkpoint."""
    stream = read_arrivals(spark, source, max_files_per_trigger)

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            handler(df, batch_id)
        finally:
            df.unpersist()

    q = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_encounter_ingest(spark: SparkSession, source: str, work_dir: str, **kw) -> ArrivalStore:
    """Keep the current visit table from a stream of arrivals; returns the job's store."""
    store = ArrivalStore(spark, work_dir)
    run_stream(spark, source, work_dir, lambda df, bid: store.ingest(df, bid), **kw)
    return store


def affected_keys(store: ArrivalStore, batch_valid: DataFrame, batch_id: int, key_cols: list, derive=None) -> DataFrame:
    """Result keys touched by a batch: those of its rows and of the versions they replace."""
    derive = derive or (lambda df: df)
    keys = derive(batch_valid).select(*key_cols)
    prev = store.current.read(as_of=batch_id - 1) if batch_id > 0 else None
    if prev is not None:
        replaced = join_null_safe(prev, batch_valid.select("encounterid").distinct(), ["encounterid"], "left_semi")
        keys = keys.unionByName(derive(replaced).select(*key_cols))
    return written_keys(keys)


def written_keys(keys: DataFrame) -> DataFrame:
    """The distinct ``keys``, written once; where they are few, the rows they are looked up in are not shuffled."""
    return broadcast_if_small(materialize(keys.distinct(), "touched_keys"))


def rows_for_keys(rows: DataFrame, keys: DataFrame, key_cols: list, derive=None) -> DataFrame:
    derive = derive or (lambda df: df)
    return join_null_safe(derive(rows), keys, key_cols, "left_semi")


def year_col(df: DataFrame) -> DataFrame:
    return df.withColumn("enc_year", F.year("encounterdate").cast("int"))
