"""Rating sessions of each user, kept up to date as rating lines arrive.

A session is a run of a user's rating times in which consecutive times are
at most ``gap`` seconds apart. A line counts however late it arrives: one of
two input files may start years behind the newest line of the other.

Merging intervals is associative, so each micro-batch only merges its own
ratings and stores the result; readers merge the stored intervals. Every few
batches a snapshot of all merged intervals is written, from which readers and
later snapshots start. A batch replayed after a failure rewrites identical
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.store import (BATCH_COL, COMPACT_EVERY, folders_with, read_folders, snapshot_path,
                                     store_folders, write_batch)

#: Intervals that one task sorts and merges.
ROWS_PER_TASK = 1_000_000

INTERVALS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("s", T.LongType()),
    T.StructField("e", T.LongType()),
    T.StructField("n", T.LongType()),
])


def _merge_within(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("s", "e")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("e").over(before)
    starts = F.when(reach.isNull() | (F.col("s") - reach > gap), 1).otherwise(0)
    numbered = (rows.withColumn("_start", starts)
                .withColumn("_sid", F.sum("_start").over(
                    w.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("s").alias("s"), F.max("e").alias("e"),
        F.sum("n").cast("bigint").alias("n")).select("user_id", "s", "e", "n")


def merge_intervals(rows: DataFrame, gap: int) -> DataFrame:
    """Merge (user_id, s, e, n) intervals of each user whose distance is at
    most ``gap`` seconds into sessions (user_id, s, e, n).

    Interval merging is associative, so it runs in two passes. The rows are
    first range-partitioned by (user, start time), which gives every task an
    even, contiguous slice of one or a few users' timelines however busy a
    single user (or a single day of one user) is, and merged within each
    (user, slice). The second pass merges the far fewer partial sessions per
    user. The number of tasks follows the number of rows, so a larger batch
    needs more tasks, not larger ones.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    sliced = (rows.repartitionByRange(tasks, "user_id", "s")
              .withColumn("_slice", F.spark_partition_id()))
    partial = _merge_within(sliced.repartition(tasks, "user_id", "_slice"), ["user_id", "_slice"], gap)
    return _merge_within(partial.repartition(tasks, "user_id"), ["user_id"], gap)


def session_batch(points: DataFrame, batch_id: int, store: str, gap: int,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Store one micro-batch of (user_id, ts) points as its own merged
    intervals, and every ``compact_every`` batches all intervals so far."""
    fresh = points.select("user_id", F.col("ts").alias("s"), F.col("ts").alias("e"),
                          F.lit(1).cast("bigint").alias("n"))
    write_batch(merge_intervals(fresh, gap), store, batch_id)
    if batch_id % compact_every == compact_every - 1:
        folders = folders_with(points.sparkSession, store, batch_id, compact_every)
        rows = read_folders(points.sparkSession, folders, INTERVALS).drop(BATCH_COL)
        merge_intervals(rows, gap).write.mode("overwrite").parquet(snapshot_path(store, batch_id))


def start_sessions(points: DataFrame, store: str, checkpoint: str, gap: int = 1800,
                   available_now: bool = True) -> StreamingQuery:
    """Run the session operator on a stream of (user_id, ts) points."""
    writer = (points.writeStream.foreachBatch(lambda df, bid: session_batch(df, bid, store, gap))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, store: str, gap: int = 1800) -> DataFrame:
    """Current sessions (user_id, session_start, session_end, n_ratings)."""
    rows = merge_intervals(read_folders(spark, store_folders(spark, store), INTERVALS).drop(BATCH_COL), gap)
    return rows.select("user_id", F.timestamp_seconds("s").alias("session_start"),
                       F.timestamp_seconds("e").alias("session_end"),
                       F.col("n").alias("n_ratings"))
