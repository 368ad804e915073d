"""Streaming sources: folders of Parquet files that grow as new files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import join_path
from tessera.sources.files import is_folder
from tessera.sources.tables import SCHEMAS


def stream_files(spark: SparkSession, folder: str, schema: T.StructType,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files in ``folder`` (optionally
    only those whose names match ``glob``). Each micro-batch takes the
    files that arrived since the last one, at most
    ``max_files_per_trigger`` of them."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the input table ``name`` stored as ``<base>/<name>.parquet``:
    a folder of part files, or a single file."""
    path = join_path(base, f"{name}.parquet")
    if is_folder(spark, path):
        return stream_files(spark, path, SCHEMAS[name], None, max_files_per_trigger)
    return stream_files(spark, base, SCHEMAS[name], f"{name}.parquet", max_files_per_trigger)


def stream_rating_lines(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, sep: str = ",") -> DataFrame:
    """An unbounded stream of raw rating lines (``user,movie,rating[,ts]``)
    from text files landing in ``folder``, parsed into the ratings columns;
    feed it to any of the rating stream definitions."""
    from tessera.sources.raw import parse_rating_lines
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_rating_lines(reader.text(folder), sep)
