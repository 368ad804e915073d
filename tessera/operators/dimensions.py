"""Dimension-table operators: one row per key, and lookups that never
multiply fact rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the row greatest by the ``order`` columns compared
    left to right, nulls lowest; the remaining columns break exact ties.

    Written as ``max(struct(...))`` grouped by key, so Spark combines rows
    map-side before the shuffle and a key listed many times costs one row
    per map task, never a whole group in one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]))


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                defaults: Mapping[str, object] | None = None,
                matched_flag: str | None = None) -> DataFrame:
    """Left join a dimension that holds one row per key, filling ``defaults``
    on a miss. ``matched_flag`` names a boolean column that tells a miss from
    a listed row whose value is null.

    The planner broadcasts ``dim`` when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
    shuffle join above it; adaptive execution splits a skewed fact key.
    """
    defaults = dict(defaults or {})
    if matched_flag:
        dim = dim.withColumn(matched_flag, F.lit(True))
    joined = fact.join(dim, on, "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    if matched_flag:
        joined = joined.withColumn(matched_flag, F.coalesce(F.col(matched_flag), F.lit(False)))
    return joined


def chained_lookup(fact: DataFrame, hops: Sequence[tuple[DataFrame, str]], value: str,
                   default) -> DataFrame:
    """Follow several lookups in a row (for example user -> occupation id ->
    occupation name): each hop left-joins a dimension with one row per key
    on the named column; ``value`` (from the last hop) gets ``default`` on
    a miss at any hop."""
    out = fact
    for dim, on in hops:
        out = out.join(dim, on, "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
