"""Output sinks: tab-separated part files, nested-bag fields, ordered
fixed-width reports and Parquet tables.

Every writer formats rows on the executors; nothing is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import format_bag


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", sep: str = "\t") -> None:
    """Headerless delimited text. ``mode='error'`` refuses to replace an
    existing output; ``'overwrite'`` replaces it. Values are written as they
    are, outer blanks included."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
        .option("quote", "").option("escape", "").option("nullValue", "")
        .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_nested(df: DataFrame, path: str, bag_col: str, first: str, second: str,
                 mode: str = "overwrite") -> None:
    """Tab-separated text whose ``bag_col`` (array of structs) is stored in
    one field as ``{(a,1),(b,2)}``."""
    cols = [format_bag(bag_col, first, second).alias(bag_col) if c == bag_col else F.col(c)
            for c in df.columns]
    write_delimited(df.select(*cols), path, mode)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def report_lines(df: DataFrame, line: Column, order_by: Sequence[tuple[Column, bool]],
                 headings: DataFrame | None = None) -> DataFrame:
    """Report text as an ordered frame with one ``line`` column: heading lines
    first (a frame with columns ``line`` and ``_n``, the heading order), then
    the data rows rendered by ``line`` and sorted by ``order_by``, a list of
    ``(expression, descending)`` pairs."""
    keys = [f"_k{i}" for i in range(len(order_by))]
    body = df.select(line.alias("line"), F.lit(1).alias("_section"), F.lit(0).alias("_n"),
                     *[expr.alias(k) for (expr, _), k in zip(order_by, keys)])
    if headings is not None:
        head = headings.select("line", F.lit(0).alias("_section"), F.col("_n").cast("int"),
                               *[F.lit(None).cast(body.schema[k].dataType).alias(k)
                                 for k in keys])
        body = head.unionByName(body)
    directions = [F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_first()
                  for (_, desc), k in zip(order_by, keys)]
    return body.orderBy(F.col("_section"), F.col("_n"), *directions).select("line")


def write_report(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an ordered ``line`` frame as text. A global sort range-partitions
    the lines, so part files concatenate in report order."""
    lines.write.mode(mode).text(path)
