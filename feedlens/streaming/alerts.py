"""Live alert verdicts for every closed bucket.

A second streaming query reads the bucket tables (only their committed files)
and checks each newly closed bucket against the band of its series.  The band
needs the ``p + p // 2`` rows before a bucket; since buckets close in watermark
order, these are the last ones the query has seen, and it keeps them as the state
of the series.  So a batch costs the same however long the history is.  Verdicts
are written under the micro-batch id with partition overwrite, so a retried
batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.operators import monitoring as mon
from feedlens.sources.sinks import path_exists, write_partitions

FEED_BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("slice", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)
MESSAGE_BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("msg_sent", T.LongType()),
    ]
)

BAND_SCHEMA = "service string, slice string, metric string, ts timestamp, value double, low double, high double"
VERDICT_COLUMNS = ["service", "slice", "metric", "ts", "value", "low", "high", "status"]


def quartile(values: list[float], q: float) -> float:
    """Interpolated as Spark's ``percentile`` does, to the last bit."""
    place = (len(values) - 1) * q
    below, above = math.floor(place), math.ceil(place)
    ordered = sorted(values)
    if below == above or ordered[below] == ordered[above]:
        return ordered[below]
    return (above - place) * ordered[below] + (place - below) * ordered[above]


def trailing_band(earlier: list[float | None], periods: int, width: float) -> tuple[float | None, float | None]:
    """Bounds for the value that follows ``earlier``, as :func:`~feedlens.operators.monitoring.iqr_bands` gives them."""
    fences = []
    for end in range(max(len(earlier) - periods // 2, 0), len(earlier) + 1):
        before = earlier[max(end - periods, 0):end]
        if len(before) == periods and None not in before:
            q25, q75 = quartile(before, 0.25), quartile(before, 0.75)
            fences.append((q25 - width * (q75 - q25), q75 + width * (q75 - q25)))
    if not fences:
        return None, None
    low, high = (sum(side) / len(fences) for side in zip(*fences))
    return low, high


def band_checker(periods: int, width: float):
    """Per series and micro-batch: bands of the new rows; the state holds the last values before them."""
    kept = periods + periods // 2

    def check(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("ts")
        values = list(state.get[0]) if state.exists else []
        bands = []
        for value in rows["value"]:
            bands.append(trailing_band(values[-kept:], periods, width))
            values.append(None if pd.isna(value) else float(value))
        state.update((values[-kept:],))
        low, high = zip(*bands)
        out = rows[[*mon.SERIES_KEYS, "ts", "value"]].copy()
        out["low"], out["high"] = pd.array(low, dtype="Float64"), pd.array(high, dtype="Float64")
        yield out

    return check


def start_verdict_stream(spark: SparkSession, feed_table: str, message_table: str, verdict_table: str,
                         checkpoint: str, periods: int = 5, width: float = 3.0,
                         available_now: bool = True, every: str = "15 minutes") -> StreamingQuery:
    """Check every newly committed bucket of both tables; verdicts partitioned by batch id."""
    f = spark.readStream.schema(FEED_BUCKET_SCHEMA).parquet(feed_table)
    m = spark.readStream.schema(MESSAGE_BUCKET_SCHEMA).parquet(message_table)
    bands = mon.to_series(f, m).groupBy(*mon.SERIES_KEYS).applyInPandasWithState(
        band_checker(int(periods), float(width)), BAND_SCHEMA, "values array<double>", "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitions(mon.with_status(batch).withColumn("batch_id", F.lit(int(batch_id))), verdict_table, "batch_id")

    writer = bands.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_verdicts(spark: SparkSession, verdict_table: str) -> DataFrame:
    """All verdicts written so far (empty if no bucket has closed yet)."""
    if not path_exists(spark, verdict_table):
        return spark.createDataFrame(
            [],
            "service string, slice string, metric string, ts timestamp, value double, "
            "low double, high double, status string",
        )
    return spark.read.parquet(verdict_table).select(*VERDICT_COLUMNS)
