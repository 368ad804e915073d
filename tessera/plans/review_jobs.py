"""Hotel-review jobs: each reads ``hotel_reviews`` (and ``stopwords``)
below a base folder and returns its result as a DataFrame; the ``write_*``
functions store the job's text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import nest_ranked
from tessera.plans import reviews as V
from tessera.session import join_path
from tessera.sources import read_table, write_delimited, write_nested


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def review_clean_job(spark: SparkSession, base: str) -> DataFrame:
    """Every non-header review lower-cased with stop words removed."""
    return V.clean_reviews(_t(spark, base, "hotel_reviews"), _t(spark, base, "stopwords"))


def write_review_clean(spark: SparkSession, base: str, out: str) -> None:
    """Store the cleaned reviews as tab-separated lines."""
    write_delimited(review_clean_job(spark, base), out)


def review_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Top five words, and reviews per category and per aspect."""
    return V.review_stats(_t(spark, base, "hotel_reviews"))


def write_review_stats(spark: SparkSession, base: str, out: str) -> None:
    """Three tab-separated outputs: ``top_words``, ``category``, ``aspect``."""
    stats = review_stats_job(spark, base)
    for name in ("top_words", "category", "aspect"):
        write_delimited(stats.filter(F.col("output") == name).select("label", "n"),
                        join_path(out, name))


def top_aspect_by_sentiment_job(spark: SparkSession, base: str) -> DataFrame:
    """The aspect with the most negative reviews and the one with the most positive reviews."""
    return V.top_aspect_by_sentiment(_t(spark, base, "hotel_reviews"))


def write_top_aspect_by_sentiment(spark: SparkSession, base: str, out: str) -> None:
    """One tab-separated output per sentiment."""
    best = top_aspect_by_sentiment_job(spark, base)
    for sentiment in ("negative", "positive"):
        write_delimited(best.filter(F.col("sentiment") == sentiment).select("aspect", "n_reviews"),
                        join_path(out, sentiment))


def sentiment_top_words_job(spark: SparkSession, base: str) -> DataFrame:
    """Per category, the five most frequent cleaned words of positive and of negative
    reviews."""
    return V.top_words_per_category(_t(spark, base, "hotel_reviews"), _t(spark, base, "stopwords"),
                                    by_sentiment=("positive", "negative"))


def write_sentiment_top_words(spark: SparkSession, base: str, out: str) -> None:
    """Per sentiment, one line per category with its words as a nested field."""
    ranked = sentiment_top_words_job(spark, base)
    for sentiment in ("positive", "negative"):
        nested = nest_ranked(ranked.filter(F.col("sentiment") == sentiment), ["category"], "rank",
                             ["word", "freq"], "bag")
        write_nested(nested, join_path(out, sentiment), "bag", "word", "freq")


def category_top_words_job(spark: SparkSession, base: str) -> DataFrame:
    """Per category, the five most frequent cleaned words over all reviews."""
    return V.top_words_per_category(_t(spark, base, "hotel_reviews"), _t(spark, base, "stopwords"))


def write_category_top_words(spark: SparkSession, base: str, out: str) -> None:
    """Store one line per category with its top words as a nested field."""
    nested = nest_ranked(category_top_words_job(spark, base), ["category"], "rank",
                         ["word", "freq"], "bag")
    write_nested(nested, out, "bag", "word", "freq")


def category_word_bags(spark: SparkSession, base: str) -> DataFrame:
    """Per category, its top five cleaned words folded into one ordered text field."""
    return V.category_word_bags(_t(spark, base, "hotel_reviews"), _t(spark, base, "stopwords"))


def write_category_word_bags(spark: SparkSession, base: str, out: str) -> None:
    """One tab-separated line per category: its name and its words as one nested field."""
    write_delimited(category_word_bags(spark, base), out)


def stopword_list(spark: SparkSession, base: str) -> DataFrame:
    """The normalised stop list: trimmed, lower-cased, distinct entries."""
    return V.normalised_stopwords(_t(spark, base, "stopwords"))


def word_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every word over all review texts, stop words kept."""
    return V.word_frequencies(_t(spark, base, "hotel_reviews"))


def aspect_category_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Review rows per aspect, category and sentiment combination."""
    return V.aspect_category_sentiment_counts(_t(spark, base, "hotel_reviews"))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent review tokens, stop words kept."""
    return V.top_words(_t(spark, base, "hotel_reviews"))


def reviews_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Review rows per category as stored."""
    return V.reviews_by_category(_t(spark, base, "hotel_reviews"))


def reviews_by_aspect(spark: SparkSession, base: str) -> DataFrame:
    """Review rows per aspect as stored."""
    return V.reviews_by_aspect(_t(spark, base, "hotel_reviews"))


def top_negative_aspect(spark: SparkSession, base: str) -> DataFrame:
    """The aspect with the most negative reviews."""
    return V.top_negative_aspect(_t(spark, base, "hotel_reviews"))


def top_positive_aspect(spark: SparkSession, base: str) -> DataFrame:
    """The aspect with the most positive reviews."""
    return V.top_positive_aspect(_t(spark, base, "hotel_reviews"))


def sentiment_word_scores(spark: SparkSession, base: str) -> DataFrame:
    """Words scored by the sentiment they mark, to see what guests praise and complain about."""
    return V.sentiment_word_scores(_t(spark, base, "hotel_reviews"))
