"""Readers for the raw input files of the three workloads, producing the
same columns as the Parquet tables (``tessera.sources.tables.SCHEMAS``), so
every analysis runs unchanged on either.

* rating files: headerless ``user,movie,rating[,ts]`` lines, any blanks
  around fields; lines with fewer than three fields are skipped, extra
  fields ignored; the rating stays text (validated by the analyses);
* movies, users, occupations: headerless comma-separated text; quoted
  fields may hold commas;
* hotel reviews: ``;``-separated lines, quotes taken literally, header lines
  kept (the analyses drop them);
* stop list: one entry per line;
* marketplace files: ``;``-separated with a header row, typed by the fixed
  schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_whole
from tessera.functions.text import split_field, strip_whitespace
from tessera.operators.rows import drop_short_lines
from tessera.sources.tables import SCHEMAS
from tessera.sources.text import read_delimited, read_unquoted

RATING_MIN_FIELDS = 3


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def parse_rating_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Rating text lines (column ``value``, batch or streaming) into the
    ratings columns, with the file name in ``source_file``; short lines are
    skipped."""
    lines = lines.withColumn("source_file",
                             F.element_at(F.split(F.input_file_name(), "/"), -1))
    kept = drop_short_lines(lines, RATING_MIN_FIELDS, sep)
    return kept.select(
        parse_whole(split_field("value", sep, 0)).cast("bigint").alias("user_id"),
        parse_whole(split_field("value", sep, 1)).cast("bigint").alias("movie_id"),
        split_field("value", sep, 2).alias("rating"),
        parse_whole(split_field("value", sep, 3)).cast("bigint").alias("ts"),
        "source_file")


def read_rating_files(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Rating lines of several files as one table with the file name in
    ``source_file``; repeats kept."""
    return parse_rating_lines(spark.read.text(_paths(paths)), sep)


def read_movie_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless movie list (id, title, genres); quoted titles may hold commas."""
    return read_delimited(spark, _paths(path), SCHEMAS["movies"])


def read_user_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless user list (id, gender, age, occupation id, zip)."""
    users = read_delimited(spark, _paths(path), SCHEMAS["users"])
    return users.withColumn("age", strip_whitespace("age"))


def read_occupation_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless occupation list (id, name)."""
    return read_delimited(spark, _paths(path), SCHEMAS["occupations"])


def read_review_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Semicolon-separated review lines read as five text fields, quotes taken literally."""
    return read_unquoted(spark, _paths(path), SCHEMAS["hotel_reviews"].fieldNames(), ";")


def read_stopword_file(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One raw entry per line (normalisation happens in the analyses)."""
    return spark.read.text(_paths(path)).select(F.col("value").alias("word"))


def read_marketplace_file(spark: SparkSession, name: str, path: str | Sequence[str],
                          sep: str = ";") -> DataFrame:
    """A marketplace CSV with a header row, typed by the schema of table
    ``name`` (shop_orders, customer_list, order_lines, products,
    order_reviews)."""
    return (spark.read.schema(SCHEMAS[name]).option("header", "true").option("sep", sep)
            .option("mode", "PERMISSIVE").csv(_paths(path)))


# File-name patterns of the raw inputs in a landing folder, per table.
RAW_PATTERNS = {
    "ratings": "ratings*",
    "movies": "movies*",
    "users": "users*",
    "occupations": "occupation*",
    "hotel_reviews": "{hotel_review,review}*.csv",
    "stopwords": "stopwords*",
    "shop_orders": "shop_orders*.csv",
    "customer_list": "customer_list*.csv",
    "order_lines": "order_lines*.csv",
    "products": "products*.csv",
    "order_reviews": "order_reviews*.csv",
}


def read_raw_table(spark: SparkSession, name: str, paths: str | Sequence[str]) -> DataFrame:
    """Read the raw files of input table ``name`` into its columns."""
    readers = {
        "ratings": read_rating_files,
        "movies": read_movie_file,
        "users": read_user_file,
        "occupations": read_occupation_file,
        "hotel_reviews": read_review_file,
        "stopwords": read_stopword_file,
    }
    if name in readers:
        return readers[name](spark, paths)
    return read_marketplace_file(spark, name, paths)
