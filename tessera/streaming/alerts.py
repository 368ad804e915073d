"""Alert sellers to low review scores while order lines and reviews are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import join_path, scratch_path
from tessera.streaming.sources import stream_table

#: Scores that call for an alert.
BAD_SCORES = (1, 2)


def bad_review_alerts(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per seller and bad review of an order that the seller had a part in.

    Both inputs are streams. Either row may come first, by any length of time, so
    distinct bad reviews and distinct (order, seller) pairs all stay in the query's state; the
    alert leaves as soon as both are there, and never again. That state is far smaller than the
    streams: few reviews are bad, and of a line only two ids are kept.
    """
    bad = (reviews.filter(F.col("score").isin(*BAD_SCORES)).select("order_id", "review_id", "score", "created_ts")
           .dropDuplicates())
    sellers = lines.select(F.col("order_id").alias("line_order_id"), "seller_id").dropDuplicates()
    return (bad.join(sellers, F.col("order_id") == F.col("line_order_id"))
            .select("seller_id", "order_id", "review_id", "score", "created_ts"))


def start_bad_review_alerts(reviews: DataFrame, lines: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append alerts to a Parquet sink, each exactly once, also across restarts with the same ``checkpoint``."""
    writer = (bad_review_alerts(reviews, lines).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_bad_review_alerts(spark: SparkSession, base: str, out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored reviews and order lines, and return all alerts given so far.

    With ``out``, alerts and progress are kept there and a later run goes on from them.
    """
    root = out or scratch_path(spark, "bad_review_alerts")
    reviews, lines = (stream_table(spark, base, t, max_files_per_trigger) for t in ("order_reviews", "order_lines"))
    sink = join_path(root, "result")
    start_bad_review_alerts(reviews, lines, sink, join_path(root, "checkpoint")).awaitTermination()
    return spark.read.schema(bad_review_alerts(reviews, lines).schema).parquet(sink)
