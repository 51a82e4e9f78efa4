"""Recommended settings."""

from __future__ import annotations

from feedlens.session import recommended_conf, shuffle_partitions


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions(0) == 8
    assert shuffle_partitions(100 * 1024**4) == 819200
    conf = recommended_conf(10 * 1024**3, "hdfs:///shared/checkpoints")
    assert conf["spark.sql.shuffle.partitions"] == "80"
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/checkpoints"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
