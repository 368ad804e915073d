"""Row-level operators on raw text lines and combined inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_decimal


def drop_short_lines(lines: DataFrame, min_fields: int, sep_regex: str = ",",
                     col: str = "value") -> DataFrame:
    """Skip text lines with fewer than ``min_fields`` fields; extra fields are
    accepted."""
    return lines.filter(F.size(F.split(F.col(col), sep_regex)) >= min_fields)


def split_invalid_numeric(df: DataFrame, col: str, dtype: str = "double"
                          ) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``col`` parses as a number (converted) and
    the rejects (kept as they were)."""
    parsed: Column = parse_decimal(col).cast(dtype)
    good = df.withColumn("_parsed", parsed).filter(F.col("_parsed").isNotNull())
    good = good.withColumn(col, F.col("_parsed")).drop("_parsed")
    rejected = df.filter(parsed.isNull())
    return good, rejected


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
