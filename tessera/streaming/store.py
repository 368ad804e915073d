"""Restart-safe result stores for streaming queries.

Spark's file sink only appends, so running aggregates are kept as a
versioned store instead: every micro-batch writes the rows it changed to
``<store>/batches/batch=<id>``, replacing that folder if the batch is
replayed after a failure. A batch therefore lands exactly once however
often it runs, and readers take the newest version of each key.

Every ``compact_every`` batches the current result is also written whole to
``<store>/snapshots/snapshot=<id>``; readers start from the newest snapshot
and add only the later batches, so reading stays proportional to the result
plus recent changes, not to the history. Progress (source offsets and
aggregation state) lives in the query's checkpoint folder, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.session import join_path
from tessera.sources.files import path_exists

BATCH_COL = "batch"
SNAPSHOT_COL = "snapshot"
COMPACT_EVERY = 20


def batch_path(store: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows."""
    return join_path(store, "batches", f"{BATCH_COL}={batch_id}")


def snapshot_path(store: str, batch_id: int) -> str:
    """Folder of the whole result as of one batch."""
    return join_path(store, "snapshots", f"{SNAPSHOT_COL}={batch_id}")


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Idempotently store one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(store, batch_id))


def _present(spark: SparkSession, path: Callable[[int], str], step: int, upto: int | None) -> int:
    """Length of the unbroken run of folders ``path(step - 1), path(2 * step - 1), ...``.

    Numbers have no gaps, so doubling and halving finds the end with a few
    look-ups and never lists a folder's history.
    """
    def there(count: int) -> bool:
        number = count * step - 1
        return (upto is None or number <= upto) and path_exists(spark, path(number))

    low, high = 0, 1
    while there(high):
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    return low


def store_folders(spark: SparkSession, store: str, upto: int | None = None,
                  compact_every: int = COMPACT_EVERY) -> list[tuple[int, str]]:
    """Number and path of the newest snapshot (at or below ``upto``) and of the
    batches written after it."""
    snaps = _present(spark, lambda n: snapshot_path(store, n), compact_every, upto) if compact_every else 0
    first = snaps * compact_every
    after = _present(spark, lambda n: batch_path(store, first + n), 1, None if upto is None else upto - first)
    found = [(first - 1, snapshot_path(store, first - 1))] if snaps else []
    return found + [(n, batch_path(store, n)) for n in range(first, first + after)]


def read_folders(spark: SparkSession, folders: Sequence[tuple[int, str]], schema: T.StructType) -> DataFrame:
    """Rows of the given folders with their ``batch`` number."""
    rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())]))
    for number, path in folders:
        rows = rows.unionByName(spark.read.schema(schema).parquet(path)
                                .withColumn(BATCH_COL, F.lit(number).cast("bigint")))
    return rows


def folders_with(spark: SparkSession, store: str, batch_id: int, compact_every: int) -> list[tuple[int, str]]:
    """What a snapshot as of ``batch_id`` reads: that batch and all before it. A
    replayed batch may find its own snapshot, so it starts from an earlier one."""
    return [*store_folders(spark, store, batch_id - 1, compact_every), (batch_id, batch_path(store, batch_id))]


def latest_per_key(spark: SparkSession, store: str, schema: T.StructType,
                   keys: Sequence[str], upto: int | None = None,
                   compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The newest stored version of each key."""
    return _newest(read_folders(spark, store_folders(spark, store, upto, compact_every), schema), schema, keys)


def _newest(rows: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL))
    return (rows.groupBy(*keys).agg(newest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def store_batch(df: DataFrame, batch_id: int, store: str, keys: Sequence[str],
                compact_every: int = COMPACT_EVERY) -> None:
    """Write one micro-batch, and every ``compact_every`` batches a snapshot
    of the whole current result (replayable: both writes replace their
    folders)."""
    write_batch(df, store, batch_id)
    if compact_every and batch_id % compact_every == compact_every - 1:
        folders = folders_with(df.sparkSession, store, batch_id, compact_every)
        current = _newest(read_folders(df.sparkSession, folders, df.schema), df.schema, keys)
        current.write.mode("overwrite").parquet(snapshot_path(store, batch_id))


def start_upserts(updates: DataFrame, store: str, checkpoint: str, keys: Sequence[str],
                  available_now: bool = True, query_name: str | None = None,
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Run an aggregating stream in update mode into a versioned store."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: store_batch(df, batch_id, store, keys,
                                                             compact_every))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
