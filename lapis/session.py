"""Spark settings sized to the input, for running the jobs at any scale.

The jobs rely on adaptive execution: shuffles start with enough partitions for the largest stage
(about one per 128 MB of input, up to a bound) and Spark coalesces small ones and splits skewed ones at run time.
Input splits are capped at 128 MB so a task's working set stays well inside executor memory; on
small inputs they shrink so every core gets work.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
TARGET_PARTITION_BYTES = 128 * MB
MIN_SPLIT_BYTES = 4 * MB

#: Shuffles follow partial aggregation, and their blocks grow with map tasks times partitions.
MAX_SHUFFLE_PARTITIONS = 20_000


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (through Hadoop's file system, any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def recommended_settings(total_input_bytes: int, total_cores: int) -> dict[str, str]:
    """Runtime SQL settings for an input of ``total_input_bytes`` on ``total_cores`` cores."""
    cores = max(1, total_cores)
    shuffle_partitions = max(2 * cores, min(MAX_SHUFFLE_PARTITIONS, math.ceil(total_input_bytes / TARGET_PARTITION_BYTES)))
    split = min(TARGET_PARTITION_BYTES, max(MIN_SPLIT_BYTES, total_input_bytes // (2 * cores)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
