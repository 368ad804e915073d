"""Clean and pack a document corpus for language-model training.

Each stage works on all that the one before it kept. ``run`` applies them in
order; between stages the documents are written and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contaminated_documents
from tessera.llm.minhash import near_duplicates
from tessera.llm.packing import pack, ranks_file
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.tables import saved
from tessera.llm.toxicity import learn_toxicity, toxicity_scores
from tessera.session import join_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def as_rows(docs: DataFrame) -> DataFrame:
    """row_id, doc_id, text and document (the whole row, so that no column of it can clash with a working column).

    row_id is the doc_id, or if any is null or repeated, a number per row in the order of doc_id (null last).
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    if docs.filter("doc_id IS NULL").isEmpty() and docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows.withColumn("row_id", F.col("doc_id"))
    # Written, so that a row keeps its number however often it is read.
    return saved(rows.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
                 .withColumn("row_id", F.monotonically_increasing_id()), "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half. Repeated and null ids and null texts are kept like others."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    rows = docs.select("text", F.struct("*").alias("document"))
    return toxicity_scores(rows, learn_toxicity(docs, labels), carry=["document"]).filter("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of several equal rows one stays, unless their text has no words. Rows without
    an id are documents of their own.
    """
    rows = as_rows(docs)
    kept = near_duplicates(rows, "row_id").filter("kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that occur more than once; untouched texts stay as they are.

    n_chars, if there, follows the text.
    """
    rows = as_rows(docs)
    cut = remove_repeated_passages(rows, "row_id").filter("n_removed > 0").select(F.col("doc_id").alias("row_id"), "kept_text")
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return (rows.join(cut, "row_id", "left")
            .select(F.when(F.col("kept_text").isNull(), F.col("document")).otherwise(document).alias("document")).select("document.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = as_rows(docs)
    leaks = contaminated_documents(rows, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")), "row_id")
    return rows.join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into full training sequences."""
    return pack(docs, ranks_file())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
