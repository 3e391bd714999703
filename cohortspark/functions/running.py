"""Running totals over sorted groups of any size.

A window sorts a whole group in one task.  Here the rows are range-partitioned by group and order, so a
large group spans many partitions; each partition adds up its own rows, and the totals of the partitions
before it are added as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.joins import join_null_safe
from cohortspark.session import materialize


def running_totals(df: DataFrame, groups: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto``, the sum over the group's rows up to this one, and ``<column>_all``, that of the group.

    ``order`` must be unique within a group; aggregate by value first.  Empty ``groups`` make one group.
    The partitioned rows are written once, so that totals and offsets agree.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, *groups, order).withColumn("__part", F.spark_partition_id())
    dealt = materialize(dealt, "running_totals")
    keys = [*groups, "__part"]
    parts = dealt.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns))
    # One row per partition and group within it.
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *keys, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns),
        *(F.sum(c).over(group).alias(f"{c}_all") for c in columns))
    here = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.select("*", *(F.sum(c).over(here).alias(f"{c}_here") for c in columns))
    joined = join_null_safe(summed, offsets, keys, "inner")
    return joined.select(
        *df.columns, *((F.col(f"{c}_here") + F.col(f"{c}_before")).alias(f"{c}_upto") for c in columns), *(f"{c}_all" for c in columns))
