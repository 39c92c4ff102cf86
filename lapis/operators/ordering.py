"""Positions in a global order without moving every row into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.sources.storage import checkpoint_root

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 2**33


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions of the rows in ``order`` (a total order gives exact positions).

    The frame is range-partitioned and sorted by Spark; each partition numbers its own rows and
    a table of per-partition counts (one row per partition) turns them into global positions.
    The numbered rows are checkpointed first so the counts and the numbers come from the same
    materialised partitions.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def with_group_positions(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add 1-based positions in ``order`` within each group of ``groups`` (non-null keys).

    One global ordering by the group keys and then ``order`` serves every group; each group's
    first global position (one row per group) turns global positions into positions within it.
    """
    ranked = with_global_position(df, [*[F.col(g).asc() for g in groups], *order], "_global")
    starts = ranked.groupBy(*groups).agg(F.min("_global").alias("_start"))
    return (
        ranked.join(starts, list(groups))
        .withColumn(name, (F.col("_global") - F.col("_start") + F.lit(1)).cast("bigint"))
        .drop("_global", "_start")
    )
