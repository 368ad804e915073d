"""Structured Streaming jobs over the rating, review, order and order-line
tables.

Each job has three parts:

* a function from a streaming DataFrame to the streaming result (usable
  with any source, for example Kafka or a landing folder);
* ``start_*``: runs it into a restart-safe store with a checkpoint, so a
  stopped query resumes without losing or double-counting rows;
* a ``(spark, base)`` runner that streams the table stored below ``base``
  (or, for the rating jobs, any rating stream given as ``source``) to
  completion and returns the final result as a batch DataFrame.

Running aggregates are stored as versioned upserts (``store.py``); the
deduplicating sink appends to a Parquet file sink, whose commit log makes
it exactly-once; sessions use their own operator (``sessions.py``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import epoch_to_timestamp, line_value, lower_text, parse_decimal, tokenize
from tessera.plans.reviews import drop_header_rows
from tessera.session import join_path, scratch_path
from tessera.sources import read_table
from tessera.streaming import sessions as S
from tessera.streaming.sources import stream_table
from tessera.streaming.store import BATCH_COL, latest_per_key, start_upserts, store_batch

LATE_RATINGS_DAYS = 91
#: The files that rating lines come from.
RATING_FILES = ("ratings_1.txt", "ratings_2.txt")


# ---- stream definitions ------------------------------------------------------


def valid_rating_stream(ratings: DataFrame) -> DataFrame:
    """Valid ratings with their usable event time (null when unusable)."""
    return (ratings.withColumn("value", parse_decimal("rating"))
            .filter(F.col("value").isNotNull())
            .withColumn("rated_at", epoch_to_timestamp("ts")))


def movie_stats_updates(ratings: DataFrame) -> DataFrame:
    """Running count and mean of valid ratings per movie."""
    return valid_rating_stream(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("value").alias("avg_rating"))


def daily_file_updates(ratings: DataFrame) -> DataFrame:
    """Running sum and count of valid ratings per UTC day of rating time and
    source file. A line counts however late it arrives; the state is one row
    per day and file."""
    timed = valid_rating_stream(ratings).filter(F.col("rated_at").isNotNull())
    per_day = timed.groupBy(F.window("rated_at", "1 day"), "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    return per_day.select(F.col("window.start").alias("window_start"), "source_file", "n", "total")


def daily_means(days: DataFrame) -> DataFrame:
    """Count and mean per day over all source files."""
    return days.groupBy("window_start").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).cast("double").alias("avg_rating")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "n_ratings", "avg_rating")


def hourly_rating_counts_with_watermark(ratings: DataFrame, delay: str = "1 day") -> DataFrame:
    """Hourly counts of valid ratings that drop lines arriving more than
    ``delay`` behind the newest rating time seen."""
    timed = (valid_rating_stream(ratings).filter(F.col("rated_at").isNotNull())
             .withWatermark("rated_at", delay))
    per_hour = timed.groupBy(F.window("rated_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_ratings"))
    return per_hour.select(F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "n_ratings")


def review_word_count_updates(reviews: DataFrame) -> DataFrame:
    """Running token frequencies of review text, stop words kept."""
    words = drop_header_rows(reviews).select(F.explode(tokenize(lower_text("review")))
                                             .alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def hourly_order_updates(orders: DataFrame) -> DataFrame:
    """Orders per UTC purchase hour and status; every row counts however
    late, so no watermark is set (state is one row per hour and status)."""
    timed = orders.filter(F.col("purchase_ts").isNotNull())
    per_hour = timed.groupBy(F.window("purchase_ts", "1 hour"), "order_status").agg(
        F.count(F.lit(1)).alias("n_orders"))
    return per_hour.select(F.col("window.start").alias("window_start"), "order_status",
                           "n_orders")


def category_revenue_updates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running revenue and units per product category: a stream-static join
    of arriving lines with the product table."""
    joined = lines.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category").agg(F.sum(line_value()).alias("revenue"),
                                          F.count(F.lit(1)).alias("units"))


def distinct_rating_lines(ratings: DataFrame) -> DataFrame:
    """Each distinct rating line once (all five columns equal, nulls equal).
    A repeat may come any time later, so every distinct line stays in the
    deduplication state."""
    cols = ["user_id", "movie_id", "rating", "ts", "source_file"]
    return ratings.select(*cols).dropDuplicates(cols)


def session_points(ratings: DataFrame) -> DataFrame:
    """(user_id, ts) of valid ratings with a usable time."""
    return (valid_rating_stream(ratings).filter(F.col("rated_at").isNotNull())
            .select("user_id", "ts"))


# ---- runners -----------------------------------------------------------------


def _ratings(spark: SparkSession, base: str, max_files_per_trigger: int | None,
             source: DataFrame | None) -> DataFrame:
    """The given rating stream, or the ``ratings`` table folder below ``base``."""
    if source is not None:
        return source
    return stream_table(spark, base, "ratings", max_files_per_trigger)


def _folders(spark: SparkSession, out: str | None, purpose: str) -> tuple[str, str]:
    root = out or scratch_path(spark, purpose)
    return join_path(root, "result"), join_path(root, "checkpoint")


def _run_upserts(spark: SparkSession, updates: DataFrame, keys: list[str], purpose: str,
                 out: str | None) -> DataFrame:
    store, checkpoint = _folders(spark, out, purpose)
    start_upserts(updates, store, checkpoint, keys).awaitTermination()
    return latest_per_key(spark, store, updates.schema, keys)


def streaming_movie_stats(spark: SparkSession, base: str, out: str | None = None,
                          max_files_per_trigger: int | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Stream rating lines into running count and mean per movie; return the current result."""
    updates = movie_stats_updates(_ratings(spark, base, max_files_per_trigger, source))
    return _run_upserts(spark, updates, ["movie_id"], "movie_stats", out)


def streaming_daily_ratings(spark: SparkSession, base: str, out: str | None = None,
                            max_files_per_trigger: int | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Stream rating lines into count and mean per UTC day, whatever the order they arrive in."""
    updates = daily_file_updates(_ratings(spark, base, max_files_per_trigger, source))
    return daily_means(_run_upserts(spark, updates, ["window_start", "source_file"], "daily_ratings", out))


def start_final_daily_ratings(ratings: DataFrame, store: str, checkpoint: str,
                              files: Sequence[str] = RATING_FILES, lateness_days: int = LATE_RATINGS_DAYS,
                              available_now: bool = True) -> StreamingQuery:
    """Write each day's count and mean once it is final.

    Lines of one file are at most ``lateness_days`` late, but files may lie
    years apart. So a day is final when the newest day of *every* file in
    ``files`` is more than ``lateness_days`` past it. Each batch writes the
    days that became final with it to ``<store>/final/batch=N``; a replayed
    batch rewrites the same folder, so every day appears once."""
    keys = ["window_start", "source_file"]

    def save(updates: DataFrame, batch_id: int) -> None:
        store_batch(updates, batch_id, store, keys)

        def reached(upto: int) -> tuple[DataFrame, object]:
            days = latest_per_key(updates.sparkSession, store, updates.schema, keys, upto)
            seen = days.filter(F.col("source_file").isin(*files)).groupBy("source_file").agg(
                F.max("window_start").alias("newest"))
            count, newest = seen.agg(F.count("*"), F.min("newest")).first()
            return days, newest - timedelta(days=lateness_days + 1) if count == len(files) else None

        before, (days, now) = reached(batch_id - 1)[1], reached(batch_id)
        final = F.lit(False) if now is None else F.col("window_start") < F.lit(now)
        if before is not None:
            final = final & (F.col("window_start") >= F.lit(before))
        daily_means(days.filter(final)).write.mode("overwrite").parquet(
            join_path(store, "final", f"{BATCH_COL}={batch_id}"))

    writer = daily_file_updates(ratings).writeStream.outputMode("update").foreachBatch(save).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_late_ratings_watermark(spark: SparkSession, base: str, out: str | None = None,
                                     max_files_per_trigger: int | None = None,
                                     source: DataFrame | None = None) -> DataFrame:
    """Stream rating lines into hourly counts, dropping lines more than a day behind."""
    updates = hourly_rating_counts_with_watermark(
        _ratings(spark, base, max_files_per_trigger, source))
    return _run_upserts(spark, updates, ["window_start"], "late_ratings", out)


def streaming_review_word_counts(spark: SparkSession, base: str, out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream review lines into running word frequencies."""
    updates = review_word_count_updates(
        stream_table(spark, base, "hotel_reviews", max_files_per_trigger))
    return _run_upserts(spark, updates, ["word"], "review_words", out)


def streaming_hourly_orders(spark: SparkSession, base: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders into counts per UTC purchase hour and status."""
    updates = hourly_order_updates(stream_table(spark, base, "shop_orders",
                                                max_files_per_trigger))
    return _run_upserts(spark, updates, ["window_start", "order_status"], "hourly_orders", out)


def streaming_category_revenue(spark: SparkSession, base: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order lines, joined to products, into running revenue and units per category."""
    updates = category_revenue_updates(
        stream_table(spark, base, "order_lines", max_files_per_trigger),
        read_table(spark, base, "products"))
    result = _run_upserts(spark, updates, ["category"], "category_revenue", out)
    return result.select("category", F.col("revenue").cast("double").alias("revenue"), "units")


def start_ratings_dedup(ratings: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each new distinct rating line to a Parquet sink."""
    writer = (distinct_rating_lines(ratings).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_ratings_dedup_sink(spark: SparkSession, base: str, out: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """Stream rating lines into a sink that holds each distinct line once."""
    sink, checkpoint = _folders(spark, out, "ratings_dedup")
    ratings = _ratings(spark, base, max_files_per_trigger, source)
    start_ratings_dedup(ratings, sink, checkpoint).awaitTermination()
    return spark.read.schema(distinct_rating_lines(ratings).schema).parquet(sink)


def streaming_user_sessions(spark: SparkSession, base: str, out: str | None = None,
                            max_files_per_trigger: int | None = None,
                            source: DataFrame | None = None, gap: int = 1800) -> DataFrame:
    """Stream rating lines into per-user sessions (gaps of at most thirty minutes)."""
    store, checkpoint = _folders(spark, out, "user_sessions")
    points = session_points(_ratings(spark, base, max_files_per_trigger, source))
    S.start_sessions(points, store, checkpoint, gap).awaitTermination()
    return S.read_sessions(spark, store, gap)
