"""Tables as lossless plain text: one line per row, fields separated by tabs.

``\\N`` stands for null; a backslash, tab, line feed or carriage return within a value is written as ``\\\\``,
``\\t``, ``\\n`` or ``\\r``. A row is thus always one line, and large files can be read in pieces. Times are
written in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import utc_date
from tessera.functions.time import SECONDS_PER_DAY

NULL = "\\N"
#: Characters within values, and the letter that follows the backslash in their place.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def _utc_text(ts: Column) -> Column:
    """A timestamp as ``2024-03-01T09:30:00.000000Z``, whatever the session's time zone."""
    second = F.unix_seconds(ts)
    clock = F.pmod(second, F.lit(SECONDS_PER_DAY))
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), F.floor(clock / 3600), F.floor(clock % 3600 / 60),
                           clock % 60, F.unix_micros(ts) - second * 1_000_000)


def _escaped(name: str, kind: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(kind, T.TimestampType):
        text = F.when(text.isNotNull(), _utc_text(text))
    elif isinstance(kind, T.StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for char, letter in ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(text.cast("string"), F.lit(NULL))


def _value(field: Column, kind: T.DataType) -> Column:
    def plain(part: Column) -> Column:
        for char, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    # Cut at written backslashes first, so that what follows one is never taken for an escape.
    text = F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\")
    return F.when(field != NULL, text.try_cast(kind))


def write_dump(df: DataFrame, path: str) -> None:
    """Write a table of plain columns as text files in a new folder."""
    line = F.concat_ws("\t", *[_escaped(f.name, f.dataType) for f in df.schema.fields])
    df.select(line.alias("value")).write.option("lineSep", "\n").text(path)


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of a dump, typed by ``schema``, and the lines with too few fields (column ``line``).

    Fields beyond those of the schema are ignored; text that isn't a value of its column's type is null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", "\t").alias("fields"))
    whole = F.size("fields") >= len(schema)
    rows = lines.filter(whole).select(*[_value(F.get("fields", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    return rows, lines.filter(~whole).select("line")
