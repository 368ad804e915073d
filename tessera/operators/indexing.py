"""Dense integer ids for keys of any type, assigned without a global sort
in one task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(keys: DataFrame, key: str, index: str = "idx") -> DataFrame:
    """Map each distinct ``key`` to a dense id 0..n-1.

    Distinct keys are numbered inside each partition, and each partition's
    offset is the number of keys in the partitions before it; only one
    count per partition reaches the driver. The numbering depends on the
    partitioning, so persist or write the mapping if it must be reused
    (callers unpersist nothing here: the cached keys back the mapping).
    """
    # Persisted so the counts and the numbering see the same partitions; a
    # lost block is recomputed as the same partition.
    distinct = (keys.select(key).distinct().withColumn("_part", F.spark_partition_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    counts = distinct.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    spark = keys.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(key)
    numbered = distinct.withColumn("_local", F.row_number().over(w) - 1)
    return (numbered.join(F.broadcast(offset_df), "_part")
            .select(key, (F.col("_offset") + F.col("_local")).alias(index)))
