"""Labelled hotel-review analyses: stop-word cleaning, word frequencies, and
top words and aspects by category and sentiment.

Shared rules:

* rows whose ``id`` is the text ``id`` are header lines and are dropped;
  repeated rows each count;
* the stop list is trimmed of white space and control characters,
  lower-cased, and empty entries are ignored;
* cleaning lower-cases the review, splits it on runs of ASCII white space,
  drops pieces equal to a stop-list entry and rejoins the rest with single
  spaces (punctuation stays attached, so ``room,`` is not ``room``);
* word counts split lower-cased text at spaces, double quotes, commas,
  parentheses and asterisks; tabs and full stops stay inside tokens.

Counting the words of cleaned reviews never rebuilds the cleaned text:
cleaning removes whole white-space pieces and the joining space is itself
a token delimiter, so the tokens of a cleaned review are the tokens of its
kept pieces. The pieces meet the stop list in a left-anti join, which the
planner broadcasts while the list is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import (clean_text, format_bag, lower_text, split_whitespace,
                               strip_controls, tokenize)
from tessera.operators import count_by, nest_ranked, top_k, top_k_per_group

HEADER_ID = "id"
REVIEW_LABELS = ["id", "review", "aspect", "category", "sentiment"]


def drop_header_rows(reviews: DataFrame, col: str = "id") -> DataFrame:
    """Drop every row whose ``col`` is the header text (null ids go too)."""
    return reviews.filter(F.col(col) != HEADER_ID)


def normalised_stopwords(stopwords: DataFrame) -> DataFrame:
    """Distinct stop entries: trimmed, lower-cased, empty ones dropped."""
    word = lower_text(strip_controls("word"))
    return stopwords.select(word.alias("word")).filter(F.col("word") != "").distinct()


# ---- cleaning ------------------------------------------------------------------


def clean_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per non-header review: id and labels as stored, and the
    cleaned review (null stays null; only stop words gives ''). The stop list is a
    short fixed list that becomes part of the expression."""
    rows = drop_header_rows(reviews)
    words = [r.word for r in normalised_stopwords(stopwords).collect()]
    return rows.select("id", clean_text("review", words).alias("clean_review"), "aspect", "category", "sentiment")


# ---- word counts -----------------------------------------------------------------


def review_tokens(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence of the lower-cased review text, with the
    ``keep`` columns alongside."""
    keep = keep or []
    return drop_header_rows(reviews).select(*keep, F.explode(tokenize(lower_text("review")))
                                            .alias("word"))


def cleaned_tokens(reviews: DataFrame, stopwords: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence of the cleaned review text."""
    keep = keep or []
    pieces = drop_header_rows(reviews).select(
        *keep, F.explode(split_whitespace(lower_text("review"))).alias("word"))
    kept = pieces.join(normalised_stopwords(stopwords), "word", "left_anti")
    return kept.select(*keep, F.explode(tokenize("word")).alias("word"))


def word_frequencies(reviews: DataFrame) -> DataFrame:
    """Occurrences of every token over all reviews, stop words kept."""
    return count_by(review_tokens(reviews), ["word"], name="freq")


def top_words(reviews: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token; ``k=None`` gives the
    whole frequency table."""
    if k is None:
        return word_frequencies(reviews)
    return top_k(word_frequencies(reviews), [F.col("freq").desc(), F.col("word").asc()], k)


def reviews_by(reviews: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` as stored (null is one group)."""
    return count_by(drop_header_rows(reviews), [col], name="n_reviews")


def review_stats(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Three outputs in one frame (output, label, n): the ``k`` most frequent
    tokens, and review rows per category and per aspect."""
    words = top_words(reviews, k).select(F.lit("top_words").alias("output"),
                                         F.col("word").alias("label"), F.col("freq").alias("n"))
    parts = [words]
    for col in ("category", "aspect"):
        parts.append(reviews_by(reviews, col).select(F.lit(col).alias("output"),
                                                     F.col(col).alias("label"),
                                                     F.col("n_reviews").alias("n")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def aspect_category_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Rows per observed (aspect, category, sentiment), values as stored."""
    return count_by(drop_header_rows(reviews), ["aspect", "category", "sentiment"],
                    name="n_reviews")


def top_aspect_by_sentiment(reviews: DataFrame,
                            sentiments: tuple[str, ...] = ("negative", "positive")) -> DataFrame:
    """Per listed sentiment (exact match) that occurs, the aspect with the
    most rows; ties to the smallest aspect, a null aspect losing ties."""
    rows = drop_header_rows(reviews).filter(F.col("sentiment").isin(*sentiments))
    counts = count_by(rows, ["sentiment", "aspect"], name="n_reviews")
    best = top_k_per_group(counts, ["sentiment"],
                           [F.col("n_reviews").desc(), F.col("aspect").asc_nulls_last()], 1)
    return best.select("sentiment", "aspect", "n_reviews")


def top_words_per_category(reviews: DataFrame, stopwords: DataFrame, k: int = 5,
                           by_sentiment: tuple[str, ...] | None = None) -> DataFrame:
    """Per category (and per sentiment when ``by_sentiment`` lists the exact
    labels to keep), the ``k`` most frequent tokens of cleaned reviews;
    frequency counts occurrences, ties by word."""
    keys = ["category"]
    rows = reviews
    if by_sentiment:
        rows = reviews.filter(F.col("sentiment").isin(*by_sentiment))
        keys = ["sentiment", "category"]
    counts = count_by(cleaned_tokens(rows, stopwords, keys), keys + ["word"], name="freq")
    ranked = top_k_per_group(counts, keys, [F.col("freq").desc(), F.col("word").asc()], k)
    return ranked.select(*keys, "rank", "word", "freq")


def category_word_bags(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Per category, its top ``k`` cleaned words folded into one text field
    ``{(w1,f1),(w2,f2),...}`` in rank order."""
    ranked = top_words_per_category(reviews, stopwords, k)
    nested = nest_ranked(ranked, ["category"], "rank", ["word", "freq"], "bag")
    return nested.select("category", format_bag("bag", "word", "freq").alias("top_words"))


def reviews_by_category(reviews: DataFrame) -> DataFrame:
    """Review rows per category as stored."""
    return reviews_by(reviews, "category")


def reviews_by_aspect(reviews: DataFrame) -> DataFrame:
    """Review rows per aspect as stored."""
    return reviews_by(reviews, "aspect")


def top_negative_aspect(reviews: DataFrame) -> DataFrame:
    """The aspect with the most 'negative' rows (a count, not a share)."""
    return top_aspect_by_sentiment(reviews, ("negative",)).select("aspect", "n_reviews")


def top_positive_aspect(reviews: DataFrame) -> DataFrame:
    """The aspect with the most 'positive' rows."""
    return top_aspect_by_sentiment(reviews, ("positive",)).select("aspect", "n_reviews")


def top_positive_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` most frequent words of cleaned positive reviews."""
    return top_words_per_category(reviews, stopwords, k, ("positive",)).drop("sentiment")


def top_negative_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` most frequent words of cleaned negative reviews."""
    return top_words_per_category(reviews, stopwords, k, ("negative",)).drop("sentiment")


def top_category_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` most frequent words of cleaned reviews."""
    return top_words_per_category(reviews, stopwords, k)


def sentiment_word_scores(reviews: DataFrame) -> DataFrame:
    """How strongly each word marks positive (ratio above 1) or negative reviews.

    A review counts once per word. ``ratio`` compares the word's share of the positive reviews with its share of
    the negative ones; one is added to each count, so that rare words stay near 1.
    """
    rows = (drop_header_rows(reviews).filter(F.col("review").isNotNull() & F.col("sentiment").isin("positive", "negative"))
            .select("review", (F.col("sentiment") == "positive").alias("positive")))
    sizes = rows.agg(F.count_if("positive").alias("positive"), F.count_if(~F.col("positive")).alias("negative")).first()
    words = rows.select("positive", F.explode(F.array_distinct(tokenize(lower_text("review")))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("positive").alias("n_positive"), F.count_if(~F.col("positive")).alias("n_negative"))
    shares = [(F.col(f"n_{side}") + 1) / (sizes[side] + 2) for side in ("positive", "negative")]
    return counts.withColumn("ratio", shares[0] / shares[1])
