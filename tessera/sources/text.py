"""Readers for delimited text inputs (the raw rating, review and marketplace
files), for data that has not been converted to Parquet yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import strip_controls


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   sep: str = ",", trim: bool = True) -> DataFrame:
    """Headerless delimited text with fields by position.

    Fields are read as declared; with ``trim`` outer blanks around each
    field are ignored (``1, 2, 3.5`` reads as three numbers). A line with
    extra fields keeps the declared ones; a short line gets nulls (drop it
    with ``tessera.plans.ingest.drop_short_lines`` on the raw text).
    Quoted fields may hold the separator.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", str(trim).lower())
            .option("ignoreTrailingWhiteSpace", str(trim).lower())
            .csv(paths))


def read_many(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
              sep: str = ",") -> DataFrame:
    """Several delimited files read as one table, repeats kept, with the
    file each row came from in ``source_file``."""
    df = read_delimited(spark, list(paths), schema, sep)
    return df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))


def read_unquoted(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                  sep: str = ";") -> DataFrame:
    """Text lines split on ``sep`` into declared string columns. Quotes are
    ordinary characters, so an unclosed quote never swallows later lines;
    empty fields are null."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("escape", "\u0000")
            .option("mode", "PERMISSIVE").csv(paths))


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ";") -> DataFrame:
    """Delimited text with a header row and inferred column types. Inference
    reads the input an extra time; prefer a fixed schema for large inputs."""
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("sep", sep).csv(paths))


def load_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """A stop list text file, one entry per line, normalised to distinct
    lower-case words without outer white space or control characters.
    A missing file raises an error."""
    lines = spark.read.text(path)
    words = F.lower(strip_controls("value"))
    return lines.select(words.alias("word")).filter(F.col("word") != "").distinct()


def sql_over_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over frames named by keyword (``ratings=df, ...``); the
    names are registered as temporary views of this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
