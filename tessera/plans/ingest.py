"""Conversion of raw input files into the typed Parquet tables the jobs
read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_path
from tessera.sources.dumps import read_dump
from tessera.sources.files import matching_files, path_exists
from tessera.sources.raw import RAW_PATTERNS, read_raw_table
from tessera.sources.sinks import write_table
from tessera.sources.tables import SCHEMAS, read_table


def ingest_raw_folder(spark: SparkSession, folder: str, out: str,
                      patterns: dict[str, str] | None = None) -> dict[str, int]:
    """Convert every raw input found in ``folder`` (by ``RAW_PATTERNS`` or
    the given file-name patterns) into ``<out>/<table>.parquet``, replacing
    earlier output; returns the rows written per table. Review header lines
    are kept, as the review jobs drop them."""
    patterns = patterns or RAW_PATTERNS
    written = {}
    for name, pattern in patterns.items():
        paths = matching_files(spark, join_path(folder, pattern))
        if not paths:
            continue
        table_out = join_path(out, f"{name}.parquet")
        write_table(read_raw_table(spark, name, paths), table_out)
        written[name] = spark.read.parquet(table_out).count()
    return written


def load_dumped_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the text dumps (see ``tessera.sources.dumps``) in ``folder`` into typed tables.

    The dump of a table called ``name`` is ``<folder>/<name>.txt``, a file or a
    folder of part files on any file system. Each one found is written to ``<out>/<name>.parquet``, and its lines with too few
    fields to ``<out>/quarantine/<name>``, both in place of earlier output. Missing ones are passed over.

    Returns a report with one row per loaded table: table_name, n_rows and n_distinct (different rows).
    """
    report = spark.createDataFrame([], "table_name string, n_rows long, n_distinct long")
    for name, schema in SCHEMAS.items():
        path = join_path(folder, f"{name}.txt")
        if not path_exists(spark, path):
            continue
        rows, short = read_dump(spark, path, schema)
        write_table(rows, join_path(out, f"{name}.parquet"))
        short.withColumnRenamed("line", "value").write.mode("overwrite").text(join_path(out, "quarantine", name))
        copies = read_table(spark, out, name).groupBy(*schema.names).agg(F.count("*").alias("n"))
        report = report.unionByName(copies.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                                               F.count("*").alias("n_distinct")))
    return report
