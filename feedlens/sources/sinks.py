"""Report and alert sinks.

Reports are Parquet tables partitioned by their run key (``run_date`` or
``run_ts``).  Rerunning a run replaces exactly its own partition, also when it
now has no rows, and leaves every other run untouched.

Work folders (stream checkpoints, upsert staging) live under the cluster's
shared checkpoint directory, read from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: list[str] | str,
                     fmt: str = "parquet") -> None:
    """Write ``df`` into ``path``, replacing only the partitions it contains."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def write_run(df: DataFrame, path: str, keys: dict[str, object]) -> None:
    """Write one run's rows as its partition of ``path``; an empty run leaves an empty partition.

    ``keys`` names the run's partition columns and values, which ``df`` may also carry.
    """
    folder = "/".join([path.rstrip("/")] + [f"{k}={str(v).replace(':', '%3A')}" for k, v in keys.items()])
    df.drop(*keys).write.mode("overwrite").parquet(folder)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as the whole table at ``path``; partitions that it no longer has become empty.

    Partitions are replaced one by one, so a stopped write leaves old or new rows in
    each and a rerun finishes it.
    """
    before = existing_partitions(df.sparkSession, path, column)
    write_partitions(df, path, column)
    if before:
        # One row per partition value of the table.
        found = {str(r[0]) for r in df.select(column).distinct().collect()}
        for value in set(before) - found:
            write_run(df.limit(0), path, {column: value})


def write_changed_partitions(df: DataFrame, path: str, column: str) -> list[str]:
    """Make the table at ``path`` hold the rows of ``df``, writing only partitions in which a row differs.

    Returns the values of the partitions written.  ``df`` must not read the table.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        write_partitions(df, path, column)
        return existing_partitions(spark, path, column)
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    differing = df.exceptAll(stored).select(column).union(stored.exceptAll(df).select(column))
    # One value per partition that changes.
    changed = sorted(r[0] for r in differing.distinct().collect())
    if changed:
        fresh = df.where(F.col(column).isin(changed))
        write_partitions(fresh, path, column)
        for value in set(changed) - {r[0] for r in fresh.select(column).distinct().collect()}:
            write_run(df.limit(0), path, {column: value})
    return [str(value) for value in changed]


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, for results that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    A local-mode session without one (everything runs on this machine) gets a
    new temporary folder; on a cluster the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedlens-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run's streams or tables."""
    return os.path.join(checkpoint_root(spark), "feedlens", f"{label}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (possibly remote) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if missing."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def existing_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column already written under ``path`` (folder names only)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    prefix = column + "="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)
