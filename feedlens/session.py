"""Recommended Spark settings for running the jobs.

The operators never change session settings; these are what a job launcher
should set.  Adaptive execution re-plans joins with measured sizes (the small
per-arm and per-run tables become broadcasts), coalesces tiny shuffles and
splits skewed partitions; shuffle partitions are sized so a task reads about
``target_partition_bytes`` of shuffle data.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024,
                       minimum: int = 8) -> int:
    """Shuffle partitions for jobs reading ``input_bytes`` of compressed event data.

    Per-user rollups shuffle a few times less than they read; sizing on the
    input keeps every task's share in memory with room to spare, and adaptive
    execution merges partitions that turn out small.
    """
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))


def recommended_conf(input_bytes: int | None = None, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a job reading ``input_bytes``; ``checkpoint_dir`` must be shared by all executors."""
    conf = dict(BASE_CONF)
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes))
    if checkpoint_dir is not None:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def apply(builder: SparkSession.Builder, conf: dict[str, str]) -> SparkSession.Builder:
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
