"""Learned-analysis jobs: each reads the input tables below a base folder
and returns its result as a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import learning as L
from tessera.session import scratch_path
from tessera.sources import read_table, write_table

LOG = logging.getLogger(__name__)


def rating_baseline_biases(spark: SparkSession, base: str) -> DataFrame:
    """Regularised user and movie rating biases, as baseline predictions per user and movie."""
    return L.rating_baseline_biases(read_table(spark, base, "ratings"))


def review_sentiment_classifier(spark: SparkSession, base: str,
                                model_path: str | None = None) -> DataFrame:
    """Train on labelled reviews (ids ending in 0 held out) and predict every review.

    The model is saved in ``model_path`` (below the checkpoint root unless given), and its
    held-out accuracy as a table beside it, in ``<model_path>-accuracy``."""
    reviews = read_table(spark, base, "hotel_reviews")
    if not L.has_rows(L.sentiment_fit_rows(reviews)):
        LOG.info("sentiment classifier: no labelled reviews to learn from")
        return spark.createDataFrame([], "id string, predicted string")
    model = L.train_sentiment_model(reviews)
    path = model_path or scratch_path(spark, "sentiment_model")
    model.write().overwrite().save(path)
    write_table(L.held_out_accuracy(model, reviews), f"{path}-accuracy")
    return L.predict_sentiment(model, reviews)


def sentiment_held_out_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out rows and accuracy of the review sentiment classifier."""
    reviews = read_table(spark, base, "hotel_reviews")
    return L.held_out_accuracy(L.train_sentiment_model(reviews), reviews)


def movie_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Top ten unseen movies per user from a factor model of valid ratings."""
    return L.movie_recommendations(read_table(spark, base, "ratings"),
                                   read_table(spark, base, "movies"))


def subscriber_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers grouped by order count, spend and recency with k-means."""
    return L.subscriber_clusters(read_table(spark, base, "customer_list"),
                                 read_table(spark, base, "shop_orders"),
                                 read_table(spark, base, "order_lines"))


def review_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topic mixture of each cleaned review from an LDA model."""
    return L.review_topics(read_table(spark, base, "hotel_reviews"),
                           read_table(spark, base, "stopwords"))
