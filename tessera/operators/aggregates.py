"""Aggregation building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_count(value: Column | str, scale: int = 2, mean_name: str = "avg_rating",
               count_name: str = "n_ratings") -> list[Column]:
    """Rounded mean and count of a numeric column, as aggregate expressions."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.round(F.avg(v), scale).alias(mean_name), F.count(v).alias(count_name)]


def weighted_mean_count(total: str, n: str, scale: int = 2, mean_name: str = "avg_rating",
                        count_name: str = "n_ratings") -> list[Column]:
    """Mean and count rolled up from partial sums and counts."""
    return [F.round(F.sum(total) / F.sum(n), scale).alias(mean_name),
            F.sum(n).cast("bigint").alias(count_name)]


def count_by(df: DataFrame, keys: Sequence[str | Column], col: str | None = None,
             name: str = "n") -> DataFrame:
    """Rows per group, or non-null values of ``col`` per group."""
    measure = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(measure.alias(name))


def stack_metrics(frames: Sequence[tuple[str, DataFrame]], value: str = "value",
                  label: str = "metric") -> DataFrame:
    """Stack one-row, one-column frames into (label, value) rows."""
    parts = [f.select(F.lit(name).alias(label), F.col(f.columns[0]).cast("bigint").alias(value))
             for name, f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pivot_mean(df: DataFrame, keys: Sequence[str], col: str, values: Sequence[str],
               measure: str, prefix: str = "avg_", scale: int = 2,
               fill: float | None = None) -> DataFrame:
    """One conditional rounded mean per listed value of ``col``, in one pass.
    ``fill`` replaces the mean of a value that has no rows."""
    aggs = []
    for v in values:
        m = F.round(F.avg(F.when(F.col(col) == v, F.col(measure))), scale)
        if fill is not None:
            m = F.coalesce(m, F.lit(float(fill)))
        aggs.append(m.alias(f"{prefix}{v}"))
    return df.groupBy(*keys).agg(*aggs)


def nest_ranked(df: DataFrame, keys: Sequence[str], rank: str, fields: Sequence[str],
                name: str = "items") -> DataFrame:
    """Fold ranked rows into one ordered array of structs per key. Apply it to
    already-limited rows (top-k output), whose groups are small."""
    packed = F.struct(F.col(rank).alias("_r"), *[F.col(f) for f in fields])
    items = F.transform(F.array_sort(F.collect_list(packed)),
                        lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return df.groupBy(*keys).agg(items.alias(name))


def mean_count_by(df: DataFrame, keys: Sequence[str | Column], value: str, scale: int = 2,
                  mean_name: str = "avg", count_name: str = "n") -> DataFrame:
    """Rounded mean and count of ``value`` per group (single or composite
    key); combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(*mean_count(value, scale, mean_name, count_name))


def mean_count_by_tag(df: DataFrame, keys: Sequence[str], tags: str, value: str,
                      tag_name: str = "tag", scale: int = 2) -> DataFrame:
    """Mean and count per tag of a multi-valued (array) column that is the
    same on every row of a key (such as a movie's genres): rows are reduced
    to sums and counts per ``keys`` first, then fanned out to their tags, so
    the explode touches one row per key rather than per fact."""
    per_key = df.groupBy(*keys).agg(F.sum(value).alias("_s"), F.count(value).alias("_n"),
                                    F.first(tags).alias("_tags"))
    rows = per_key.select(F.explode("_tags").alias(tag_name), "_s", "_n")
    return rows.groupBy(tag_name).agg(*weighted_mean_count("_s", "_n", scale, "avg", "n"))


def sum_mean_by(df: DataFrame, keys: Sequence[str | Column], expr: Column,
                sum_name: str = "total", mean_name: str = "mean") -> DataFrame:
    """Sum and mean of an expression per group; nulls are skipped."""
    return df.groupBy(*keys).agg(F.sum(expr).alias(sum_name), F.avg(expr).alias(mean_name))


def count_distinct_by(df: DataFrame, keys: Sequence[str | Column], col: str,
                      name: str = "n_distinct") -> DataFrame:
    """Exact distinct non-null values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Whole-table row count and mean of ``col`` (one row)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(col).alias("mean"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, a null counting as one value (one row)."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
