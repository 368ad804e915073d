"""Approximate-analysis jobs: each reads the input tables below a base folder
and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import approx as A
from tessera.sources import read_table


def approx_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Per movie: exact valid rating count and a sketch estimate of distinct raters."""
    return A.approx_distinct_raters(read_table(spark, base, "ratings"))


def approx_genre_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: valid rating count, median and 90th percentile of its ratings."""
    return A.approx_genre_rating_quantiles(read_table(spark, base, "ratings"),
                                           read_table(spark, base, "movies"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most frequent review words with their counts."""
    return A.approx_top_words(read_table(spark, base, "hotel_reviews"))


def approx_country_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Per customer country: exact order count and a sketch estimate of distinct subscribers."""
    return A.approx_country_subscribers(read_table(spark, base, "shop_orders"),
                                        read_table(spark, base, "customer_list"))


def approx_category_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per product category: valued line count and quartiles of line value."""
    return A.approx_category_value_quantiles(read_table(spark, base, "order_lines"),
                                             read_table(spark, base, "products"))
