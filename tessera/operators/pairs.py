"""Pairs of items that occur in the same group (basket, user, session)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a group that are paired in one go.
BLOCK = 256


def pairs_within(rows: DataFrame, group: str, item: str, values: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """Every pair of different items in a group, once: columns ``a`` and ``b``, each
    with the item and its ``values``, and the smaller item in ``a``.

    ``rows`` holds an item at most once per group. A group with more than ``block``
    items is dealt into blocks by the items' hashes, and every two of its blocks meet in
    a row of their own. So a huge group spreads over all tasks, and none of them holds more than two
    blocks of it at a time.
    """
    sizes = (rows.groupBy(group).agg(F.count("*").alias("_n")).filter(F.col("_n") > block)
             .select(group, F.ceil(F.col("_n") / block).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = (rows.join(sizes, group, "left")
             .select(group, F.struct(item, *values).alias("_row"), F.pmod(F.xxhash64(item), blocks).cast("int").alias("_own"),
                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    cells = dealt.groupBy(group, low.alias("_low"), high.alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") == low, F.col("_row"))).alias("_left"),
        F.collect_list(F.when((F.col("_own") == high) & (low != high), F.col("_row"))).alias("_right"))
    one = F.col("_low") == F.col("_high")
    pairs = (cells.filter(~one | (F.size("_left") > 1))
             .select(one.alias("_one"), F.explode("_left").alias("_x"), F.when(one, F.col("_left")).otherwise(F.col("_right")).alias("_right"))
             .select("_one", "_x", F.explode("_right").alias("_y")))
    ordered = F.col(f"_x.{item}") < F.col(f"_y.{item}")
    return pairs.filter(~F.col("_one") | ordered).select(
        F.when(ordered, F.col("_x")).otherwise(F.col("_y")).alias("a"),
        F.when(ordered, F.col("_y")).otherwise(F.col("_x")).alias("b"))
