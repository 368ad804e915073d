"""Learn ratings from the past, predict later ones, and measure the error.

The model is the mean rating plus how far a movie, and then a user, tends to lie from it. With few
ratings such an offset says little, so it is pulled towards 0. How strongly is chosen on the last
part of the training time, by the error that a model of the earlier part makes there.
"""

from __future__ import annotations

import calendar
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import usable_epoch
from tessera.plans.ratings import valid_ratings
from tessera.session import join_path, scratch_path
from tessera.sources import read_table, write_table

log = logging.getLogger(__name__)

#: Numbers of average ratings that an offset starts from, weakest pull first. The last leaves next to none of it.
PULLS = (3.0, 10.0, 30.0, 100.0, 1e12)
#: Ratings from this time on are predicted (2024-01-01 UTC).
CUTOFF = calendar.timegm((2024, 1, 1, 0, 0, 0))
#: Share of the training ratings, by time, that the settings are not learned from but tried on.
TRIED = 0.2


class RatingModel(NamedTuple):
    mean: float
    movies: DataFrame  #: movie_id, movie_offset
    users: DataFrame  #: user_id, user_offset
    movie_pull: float
    user_pull: float


def _offsets(train: DataFrame, mean: float, movie_pulls: tuple[float, ...], user_pulls: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Offsets of movies per movie pull, and of users per movie pull and user pull, as arrays."""
    movies = train.groupBy("movie_id").agg(F.sum(F.col("rating") - mean).alias("s"), F.count("*").alias("n")).select(
        "movie_id", F.array(*[F.col("s") / (F.col("n") + p) for p in movie_pulls]).alias("movie_offsets"))
    left = [F.sum(F.col("rating") - mean - F.col("movie_offsets")[i]).alias(f"s{i}") for i in range(len(movie_pulls))]
    users = train.join(movies, "movie_id").groupBy("user_id").agg(*left, F.count("*").alias("n")).select(
        "user_id", F.array(*[F.array(*[F.col(f"s{i}") / (F.col("n") + p) for p in user_pulls])
                             for i in range(len(movie_pulls))]).alias("user_offsets"))
    return movies, users


def _mean(ratings: DataFrame) -> float:
    """Mean rating; 0 when there are none."""
    return ratings.agg(F.avg("rating")).first()[0] or 0.0


def _best_pulls(train: DataFrame) -> tuple[float, float]:
    """Try all pairs of pulls at once on the newest training ratings. Of equals, the strongest pull wins."""
    split = train.agg(F.percentile_approx("ts", 1 - TRIED, 10_000)).first()[0]
    early, late = train.filter(F.col("ts") < F.lit(split)), train.filter(F.col("ts") >= F.lit(split))
    mean = _mean(early)
    movies, users = _offsets(early, mean, PULLS, PULLS)
    tried = late.join(movies, "movie_id", "left").join(users, "user_id", "left")

    def error(i: int, j: int) -> Column:
        guess = mean + F.coalesce(F.col("movie_offsets")[i], F.lit(0.0)) + F.coalesce(F.col("user_offsets")[i][j], F.lit(0.0))
        return F.sum((F.col("rating") - guess) ** 2)

    pairs = [(i, j) for i in range(len(PULLS)) for j in range(len(PULLS))]
    errors = tried.agg(*[error(i, j).alias(f"e{i}_{j}") for i, j in pairs]).first()
    i, j = min(reversed(pairs), key=lambda p: errors[f"e{p[0]}_{p[1]}"] or 0.0)
    return PULLS[i], PULLS[j]


def learn_ratings(train: DataFrame) -> RatingModel:
    """Learn from rows of user_id, movie_id, rating and ts."""
    movie_pull, user_pull = _best_pulls(train)
    mean = _mean(train)
    movies, users = _offsets(train, mean, (movie_pull,), (user_pull,))
    return RatingModel(mean, movies.select("movie_id", F.col("movie_offsets")[0].alias("movie_offset")),
                       users.select("user_id", F.col("user_offsets")[0][0].alias("user_offset")), movie_pull, user_pull)


def save_model(model: RatingModel, path: str) -> RatingModel:
    """Store the model in ``path``, in place of an earlier one, and return it as stored."""
    spark = model.movies.sparkSession
    write_table(spark.createDataFrame([(model.mean, model.movie_pull, model.user_pull)],
                                      "mean double, movie_pull double, user_pull double"), join_path(path, "settings"))
    write_table(model.movies, join_path(path, "movies"))
    write_table(model.users, join_path(path, "users"))
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> RatingModel:
    """Read a stored model."""
    settings = spark.read.parquet(join_path(path, "settings")).first()
    return RatingModel(settings["mean"], spark.read.parquet(join_path(path, "movies")), spark.read.parquet(join_path(path, "users")),
                       settings["movie_pull"], settings["user_pull"])


def predict_ratings(ratings: DataFrame, model: RatingModel) -> DataFrame:
    """Add ``predicted``. Users and movies that the model doesn't know count as average."""
    guess = F.lit(model.mean) + F.coalesce("movie_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
    return (ratings.join(model.movies, "movie_id", "left").join(model.users, "user_id", "left")
            .select(*ratings.columns, guess.alias("predicted")))


def prediction_errors(predictions: DataFrame, mean: float) -> DataFrame:
    """One row: number of predictions, their root mean squared error, and that of always saying ``mean``."""
    return predictions.agg(F.count("*").alias("n"), F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("error"),
                           F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("error_of_mean"))


def recommender_evaluation_job(spark: SparkSession, base: str, out: str | None = None, cutoff: int = CUTOFF) -> DataFrame:
    """Learn from valid ratings before ``cutoff`` and predict every later one.

    The model is stored in ``<out>/model`` and the errors in ``<out>/errors`` (``out``: a new folder unless given).
    Returns user_id, movie_id, ts, rating and predicted, one row per predicted rating. Ratings without a usable
    time take no part.
    """
    rows = valid_ratings(read_table(spark, base, "ratings")).filter(usable_epoch("ts")).select("user_id", "movie_id", "ts", "rating")
    root = out or scratch_path(spark, "rating_forecast")
    model = save_model(learn_ratings(rows.filter(F.col("ts") < cutoff)), join_path(root, "model"))
    predictions = predict_ratings(rows.filter(F.col("ts") >= cutoff), model).select("user_id", "movie_id", "ts", "rating", "predicted")
    write_table(prediction_errors(predictions, model.mean), join_path(root, "errors"))
    log.info("Prediction errors are in %s", join_path(root, "errors"))
    return predictions
