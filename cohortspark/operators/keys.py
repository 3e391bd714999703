"""Dense 1-based keys in sorted order, assigned without a single-task global window.

Distinct keys are range-partitioned and sorted within partitions; each row takes its position
in its partition, and a per-partition offset (a table with one row per partition) turns the
positions into consecutive global numbers.  The tagged table is checkpointed so both passes
see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import materialize

# Bits of monotonically_increasing_id that hold the position within a partition.
_POSITION_BITS = 33


def dense_index(df: DataFrame, key: str, name: str = "index", partitions: int | None = None) -> DataFrame:
    """One row per distinct ``key`` with ``name`` = 1, 2, ... in ascending key order.

    A null key, when present, takes the number after the last non-null key.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    tagged = (
        keys.repartitionByRange(n_parts, key)
        .sortWithinPartitions(key)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    part = F.shiftright(F.col("__mid"), _POSITION_BITS)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part")).select(
        key, (F.col("__offset") + pos + 1).cast("bigint").alias(name)
    )
    total = sizes.agg(F.coalesce(F.sum("__size"), F.lit(0)).alias("n")).first()["n"]
    null_row = df.where(F.col(key).isNull()).select(key).limit(1).select(key, F.lit(total + 1).cast("bigint").alias(name))
    return numbered.unionByName(null_row)
