"""Sorting, top-k and best-row operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k by ``order_by``.

    A filter on ``row_number`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    ``k`` rows per group and a huge group never lands whole in one task.
    Callers make ``order_by`` total (end it with a unique column) so ties
    are decided the same way on every run.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Global top-k: a sort with a limit, planned as a per-partition top-k
    followed by one merge of at most ``k`` rows per partition."""
    return df.orderBy(*order_by).limit(k)


def best_row(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """The single first row by ``order_by``; zero rows on empty input."""
    return top_k(df, order_by, 1)


def mark_best(df: DataFrame, key: str, order_by: Sequence[Column], flag: str,
              eligible: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: true on the one row that comes first by
    ``order_by`` among ``eligible`` rows, false elsewhere (and everywhere
    when none is eligible).

    The winner is found with a global top-1 and joined back by key; the
    broadcast side holds at most one row. Rows equal on ``order_by`` are
    ordered by the key and then every other column, so the choice is total.
    Because the search reads every column, Spark computes the input once and
    reuses its shuffle for both the rows and the search.
    """
    candidates = df if eligible is None else df.filter(eligible)
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    order = list(order_by) + [F.col(key).asc_nulls_first()] + rest
    winner = best_row(candidates, order).select(F.col(key), F.lit(True).alias(flag))
    return (df.join(F.broadcast(winner), key, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
