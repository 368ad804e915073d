"""Approximate and distribution analyses.

Distinct counts use HyperLogLog sketches, which merge map-side, so a movie or country holding a large share of the
rows never gathers its raters in one task. Quantiles of rating values are
computed exactly from per-value counts (the rating scale has few distinct
values); quantiles of money values use ``percentile_approx``, whose
Greenwald-Khanna summaries also merge map-side and always return a value
present in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import line_value
from tessera.operators import count_by, top_k
from tessera.plans import ratings as R
from tessera.plans import reviews as V

# Size of the distinct-count sketches, as a power of two: an error of about 1.6%
# for large groups. Groups of a few members are counted exactly.
DISTINCT_SKETCH = 12
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _distinct(column: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(DISTINCT_SKETCH))), F.lit(0))


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per movie: exact valid rating count and estimated distinct raters."""
    return R.valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        _distinct("user_id").alias("n_users_approx"))


def discrete_quantiles(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Quantiles from (keys, value, weight) rows: for each q, the smallest
    value whose cumulative weight reaches ceil(q * n). Exact; meant for
    measures with a small set of distinct values per group, since each
    group's distinct values are ordered in one window."""
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_cum", F.sum(weight).over(w))
              .withColumn("_n", F.sum(weight).over(totals)))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * q), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return ranked.groupBy(*keys).agg(F.max("_n").cast("bigint").alias("n"), *aggs)


def approx_genre_rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: valid rating count, median and 90th percentile. Each
    rating belongs to every genre of its movie; unlisted or untagged movies
    go to 'Unknown'.

    Ratings are counted per (movie, value) before genres are attached, and
    the quantiles come from cumulative counts per (genre, value).
    """
    per = (R.valid_ratings(ratings).groupBy("movie_id", "rating")
           .agg(F.count(F.lit(1)).alias("_w")))
    tags = R.movie_dimension(movies).select("movie_id", "genre_tags")
    genres = F.when(F.size(F.coalesce(F.col("genre_tags"), F.array())) > 0,
                    F.col("genre_tags")).otherwise(F.array(F.lit(R.UNKNOWN)))
    rows = (per.join(tags, "movie_id", "left")
            .select(F.explode(genres).alias("genre"), "rating", "_w")
            .groupBy("genre", "rating").agg(F.sum("_w").alias("_w")))
    q = discrete_quantiles(rows, ["genre"], "rating", "_w", {"median": 0.5, "p90": 0.9})
    return q.select("genre", F.col("n").alias("n_ratings"), "median", "p90")


def approx_top_words(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent review tokens with their counts. Counts are
    combined map-side per token, so the estimate equals the exact count."""
    counts = count_by(V.review_tokens(reviews), ["word"], name="freq_approx")
    return top_k(counts, [F.col("freq_approx").desc(), F.col("word").asc()], k)


def approx_country_subscribers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country: exact joined order rows and estimated distinct
    subscribers."""
    joined = orders.select("customer_trx_id").join(
        customers.select("customer_trx_id", "subscriber_id", "country"), "customer_trx_id",
        "inner")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _distinct("subscriber_id").alias("n_subscribers_approx"))


def approx_category_value_quantiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: valued line rows and approximate quartiles of
    line value."""
    valued = (lines.select("product_id", line_value().cast("double").alias("v"))
              .filter(F.col("v").isNotNull()))
    joined = valued.join(products.select("product_id", "category"), "product_id", "inner")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = joined.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return per.select("category", "n_lines", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
