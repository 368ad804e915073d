"""Movie-rating analyses.

Every analysis starts from the same rules:

* a rating is valid when its text, without outer white space, is a finite
  decimal number (out-of-range values such as -1 stay valid);
* repeated rows each count;
* a movie or user listed more than once is resolved to one listing
  (``movie_dimension``, ``user_dimension``) before any lookup, so lookups
  never multiply ratings;
* aggregation happens before titles or genres are attached. Grouping by
  movie first combines map-side, so the movie that holds a tenth of all
  ratings costs one partial row per task instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import (age_group, age_pivot_band, age_years, epoch_to_timestamp,
                               epoch_utc_date, parse_decimal, split_tags, strip_whitespace,
                               usable_epoch, year_label)
from tessera.functions.bands import AGE_PIVOT_BANDS
from tessera.operators import greatest_per_key, lookup_join, mark_best, top_k_per_group

UNKNOWN = "Unknown"
UNKNOWN_OCCUPATION = "Other/Unknown"
UNLISTED_GENDER = "U"


# --------------------------------------------------------------------------
# validation and dimensions


def with_rating_value(ratings: DataFrame, name: str = "value") -> DataFrame:
    """Add the parsed rating (null when invalid) as column ``name``."""
    return ratings.withColumn(name, parse_decimal("rating"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, with ``rating`` as a double; repeats kept."""
    return (with_rating_value(ratings)
            .filter(F.col("value").isNotNull())
            .select("user_id", "movie_id", F.col("value").alias("rating"), "ts", "source_file"))


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Rows whose rating text is missing or not a number, with a reason.

    ``missing``: null, or empty once outer white space is removed;
    ``not_a_number``: any other text that is not a finite decimal number.
    """
    reason = (F.when(F.col("rating").isNull() | (strip_whitespace("rating") == ""), "missing")
              .otherwise("not_a_number"))
    return (with_rating_value(ratings)
            .filter(F.col("value").isNull())
            .select("user_id", "movie_id", "rating", "ts", "source_file", reason.alias("reason")))


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with ``rated_at``: the UTC timestamp of ``ts``, null when
    ``ts`` is null or outside years 1 to 9999."""
    return (valid_ratings(ratings)
            .select("user_id", "movie_id", "rating", "ts",
                    epoch_to_timestamp("ts").alias("rated_at"), "source_file"))


def movie_dimension(movies: DataFrame) -> DataFrame:
    """One row per movie id: the listing with the greatest title, then the
    greatest genres (nulls lowest), with its genre tags as a list."""
    best = greatest_per_key(movies.select("movie_id", "title", "genres"), "movie_id",
                            ["title", "genres"])
    return best.withColumn("genre_tags", split_tags("genres"))


def user_dimension(users: DataFrame) -> DataFrame:
    """One row per user id: the listing greatest by (gender, age,
    occupation_id, zip), nulls lowest, with parsed age and age band."""
    best = greatest_per_key(users.select("user_id", "gender", "age", "occupation_id", "zip"),
                            "user_id", ["gender", "age", "occupation_id", "zip"])
    years = age_years("age")
    return (best.withColumn("age_years", years)
                .withColumn("age_group", age_group(F.col("age_years"), UNKNOWN)))


def user_occupations(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """(user_id, occupation) for every listed user; null name on a miss.
    ``occupations`` holds one row per id."""
    occ = occupations.select("occupation_id", "occupation")
    return (user_dimension(users).select("user_id", "occupation_id")
            .join(occ, "occupation_id", "left").select("user_id", "occupation"))


def _titles(stats: DataFrame, movies: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Attach titles after aggregation; unlisted movies get ``unknown``."""
    titles = movie_dimension(movies).select("movie_id", "title")
    return lookup_join(stats, titles, "movie_id", {"title": unknown})


def _genre_rows(per_movie: DataFrame, movies: DataFrame, unknown: str | None) -> DataFrame:
    """Fan per-movie partial sums out to one row per genre of the movie.

    ``unknown=None`` drops unlisted and untagged movies; otherwise they go to
    the ``unknown`` genre.
    """
    tags = movie_dimension(movies).select("movie_id", "genre_tags")
    if unknown is None:
        joined = per_movie.join(tags, "movie_id", "inner")
        genres = F.col("genre_tags")
    else:
        joined = per_movie.join(tags, "movie_id", "left")
        genres = F.when(F.size(F.coalesce(F.col("genre_tags"), F.array())) > 0,
                        F.col("genre_tags")).otherwise(F.array(F.lit(unknown)))
    cols = [c for c in per_movie.columns if c != "movie_id"]
    return joined.select(F.explode(genres).alias("genre"), *cols)


# --------------------------------------------------------------------------
# per-movie analyses


def movie_rating_stats(ratings: DataFrame, movies: DataFrame, scale: int = 2,
                       min_ratings: int = 5, rank_on_rounded: bool = False,
                       unknown: str = UNKNOWN) -> DataFrame:
    """Mean and count of valid ratings per movie, titled, with ``is_top`` on
    the best movie having at least ``min_ratings`` ratings.

    The best movie has the highest exact mean (or rounded mean with
    ``rank_on_rounded``), ties to the smallest movie id; no row is marked
    when no movie qualifies. Unrated movies are absent.
    """
    # Only a sum and a count are aggregated; both the rows and the search for
    # the best movie derive the mean from them, so the two branches share one
    # shuffle of the ratings (exchange reuse) instead of aggregating twice.
    per_movie = (valid_ratings(ratings).groupBy("movie_id")
                 .agg(F.sum("rating").alias("_s"), F.count("rating").alias("n_ratings"))
                 .withColumn("_mean", F.col("_s") / F.col("n_ratings"))
                 .withColumn("avg_rating", F.round("_mean", scale)))
    rank_on = F.col("avg_rating") if rank_on_rounded else F.col("_mean")
    marked = mark_best(per_movie, "movie_id", [rank_on.desc(), F.col("movie_id").asc()],
                       "is_top", eligible=F.col("n_ratings") >= min_ratings)
    return (_titles(marked, movies, unknown)
            .select("movie_id", "title", "avg_rating", "n_ratings", "is_top"))


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5,
                    rank_on_rounded: bool = False, scale: int = 2) -> DataFrame:
    """The best movie among those with at least ``min_ratings`` ratings, or
    zero rows."""
    stats = movie_rating_stats(ratings, movies, scale, min_ratings, rank_on_rounded)
    return stats.filter("is_top").drop("is_top")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame, unknown: str | None = UNKNOWN,
                       scale: int = 2) -> DataFrame:
    """Rating-weighted mean and count per genre: each valid rating counts once
    for every genre of its movie (not a mean of movie means).

    Sums and counts are taken per movie first and only then fanned out to
    genres, so the explode touches one row per movie, not per rating.
    """
    per_movie = (valid_ratings(ratings).groupBy("movie_id")
                 .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n")))
    rows = _genre_rows(per_movie, movies, unknown)
    return rows.groupBy("genre").agg(
        F.round(F.sum("_s") / F.sum("_n"), scale).alias("avg_rating"),
        F.sum("_n").cast("bigint").alias("n_ratings"))


def _rated_with_users(ratings: DataFrame, users: DataFrame, cols: list[str]) -> DataFrame:
    """Valid ratings left-joined to the resolved user listing. The join
    shuffles ratings by user id; adaptive execution splits the hot user."""
    dim = user_dimension(users).select("user_id", *cols)
    return lookup_join(valid_ratings(ratings), dim, "user_id", matched_flag="_listed")


def movie_gender_pivot(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                       fill: float | None = 0.0, scale: int = 2) -> DataFrame:
    """Per rated movie, mean rating by users whose gender is exactly 'M' and
    exactly 'F', side by side; ``fill`` when a gender has none. Ratings of
    other or unknown genders enter neither mean but still make the row."""
    joined = _rated_with_users(ratings, users, ["gender"])

    def side(code: str):
        m = F.round(F.avg(F.when(F.col("gender") == code, F.col("rating"))), scale)
        return m if fill is None else F.coalesce(m, F.lit(float(fill)))

    per_movie = joined.groupBy("movie_id").agg(side("M").alias("male_avg"),
                                               side("F").alias("female_avg"))
    return _titles(per_movie, movies).select("movie_id", "title", "male_avg", "female_avg")


def movie_gender_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                       scale: int = 2) -> DataFrame:
    """Long form: mean and count per observed (movie, gender). Gender is the
    stored code (null is its own group); unlisted users are 'U'."""
    joined = _rated_with_users(ratings, users, ["gender"])
    gender = F.when(F.col("_listed"), F.col("gender")).otherwise(F.lit(UNLISTED_GENDER))
    per = (joined.groupBy("movie_id", gender.alias("gender"))
           .agg(F.round(F.avg("rating"), scale).alias("avg_rating"),
                F.count("rating").alias("n_ratings")))
    return _titles(per, movies).select("movie_id", "title", "gender", "avg_rating", "n_ratings")


def movie_age_group_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          scale: int = 2) -> DataFrame:
    """Mean and count per observed (movie, age band); unusable ages and
    unlisted users are 'Unknown'."""
    joined = _rated_with_users(ratings, users, ["age_group"])
    band = F.coalesce(F.col("age_group"), F.lit(UNKNOWN))
    per = (joined.groupBy("movie_id", band.alias("age_group"))
           .agg(F.round(F.avg("rating"), scale).alias("avg_rating"),
                F.count("rating").alias("n_ratings")))
    return _titles(per, movies).select("movie_id", "title", "age_group", "avg_rating",
                                       "n_ratings")


def movie_age_pivot(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                    scale: int = 2) -> DataFrame:
    """Per rated movie, mean rating in four age bands side by side:
    [0,18), [18,35), [35,50) and 50 and over; null for an empty band.
    Ratings with no usable age enter no band but still make the row."""
    joined = _rated_with_users(ratings, users, ["age_years"])
    band = age_pivot_band(F.col("age_years"))
    aggs = [F.round(F.avg(F.when(band == suffix, F.col("rating"))), scale).alias(f"avg_{suffix}")
            for suffix, _, _ in AGE_PIVOT_BANDS]
    per = joined.groupBy("movie_id").agg(*aggs)
    return _titles(per, movies).select("movie_id", "title",
                                       *[f"avg_{s}" for s, _, _ in AGE_PIVOT_BANDS])


# --------------------------------------------------------------------------
# rater and calendar analyses


def _rated_with_occupations(ratings: DataFrame, users: DataFrame,
                            occupations: DataFrame) -> DataFrame:
    """Valid ratings with the rater's occupation name ('Other/Unknown' for an
    unlisted user, a null id or an id missing from ``occupations``).

    Ratings meet the resolved user listing first and the occupation list
    second: each join then has one side the planner can size directly, so
    small dimensions are broadcast instead of shuffling every rating.
    """
    with_ids = lookup_join(valid_ratings(ratings),
                           user_dimension(users).select("user_id", "occupation_id"), "user_id")
    occ = occupations.select("occupation_id", "occupation")
    return lookup_join(with_ids, occ, "occupation_id", {"occupation": UNKNOWN_OCCUPATION})


def occupation_rating_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                            scale: int = 2) -> DataFrame:
    """Mean and count per occupation name; an unlisted user, a null id or an
    id missing from ``occupations`` gives 'Other/Unknown'."""
    joined = _rated_with_occupations(ratings, users, occupations)
    return joined.groupBy("occupation").agg(
        F.round(F.avg("rating"), scale).alias("avg_rating"),
        F.count("rating").alias("n_ratings"))


def yearly_rating_stats(ratings: DataFrame, scale: int = 2) -> DataFrame:
    """Mean and count per UTC calendar year of the rating time, as a
    four-digit string; null or out-of-range times are 'Unknown'."""
    return (valid_ratings(ratings).groupBy(year_label("ts", UNKNOWN).alias("year"))
            .agg(F.round(F.avg("rating"), scale).alias("avg_rating"),
                 F.count("rating").alias("n_ratings")))


def genre_year_stats(ratings: DataFrame, movies: DataFrame, scale: int = 2) -> DataFrame:
    """Mean and count per (genre, rating year); unlisted or untagged movies
    count under 'Unknown'."""
    per = (valid_ratings(ratings)
           .groupBy("movie_id", year_label("ts", UNKNOWN).alias("year"))
           .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n")))
    rows = _genre_rows(per, movies, UNKNOWN)
    return rows.groupBy("genre", "year").agg(
        F.round(F.sum("_s") / F.sum("_n"), scale).alias("avg_rating"),
        F.sum("_n").cast("bigint").alias("n_ratings"))


def occupation_genre_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                           movies: DataFrame, scale: int = 2) -> DataFrame:
    """Mean and count per (occupation, genre), each rating counting once per
    genre of its movie. Ratings are reduced to (occupation, movie) sums
    before genres are attached."""
    joined = _rated_with_occupations(ratings, users, occupations)
    per = (joined.groupBy("occupation", "movie_id")
           .agg(F.sum("rating").alias("_s"), F.count("rating").alias("_n")))
    rows = _genre_rows(per, movies, UNKNOWN)
    return rows.groupBy("occupation", "genre").agg(
        F.round(F.sum("_s") / F.sum("_n"), scale).alias("avg_rating"),
        F.sum("_n").cast("bigint").alias("n_ratings"))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                         min_ratings: int = 5, scale: int = 2) -> DataFrame:
    """Per genre, the ``k`` movies with the highest exact mean among listed,
    tagged movies with at least ``min_ratings`` ratings; ties by movie id."""
    per_movie = (valid_ratings(ratings).groupBy("movie_id")
                 .agg(F.avg("rating").alias("_mean"), F.count("rating").alias("n_ratings"))
                 .filter(F.col("n_ratings") >= min_ratings))
    dim = movie_dimension(movies).select("movie_id", "title", "genre_tags")
    rows = (per_movie.join(dim, "movie_id", "inner")
            .select(F.explode("genre_tags").alias("genre"), "movie_id", "title", "_mean",
                    "n_ratings"))
    ranked = top_k_per_group(rows, ["genre"], [F.col("_mean").desc(), F.col("movie_id").asc()],
                             k)
    return ranked.select("genre", "rank", "movie_id", "title",
                         F.round("_mean", scale).alias("avg_rating"), "n_ratings")


def user_rating_activity(ratings: DataFrame, scale: int = 2) -> DataFrame:
    """Per rater: valid ratings, distinct movies, rounded mean, and first and
    last usable rating time."""
    rated = typed_ratings(ratings)
    return rated.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.round(F.avg("rating"), scale).alias("avg_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))


def ratings_quality_report(ratings: DataFrame) -> DataFrame:
    """Per source file: rows, valid and rejected ratings, null and unusable
    times, and repeated lines (rows minus distinct rows).

    Identical rows are first collapsed with a count, so the per-file totals
    are rolled up from one row per distinct line.
    """
    cols = ["user_id", "movie_id", "rating", "ts", "source_file"]
    distinct_rows = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    valid = parse_decimal("rating").isNotNull()
    report = distinct_rows.groupBy("source_file").agg(
        F.sum(copies).cast("bigint").alias("n_rows"),
        weighted(valid).alias("n_valid"),
        weighted(F.col("ts").isNull()).alias("n_null_ts"),
        weighted(F.col("ts").isNotNull() & ~usable_epoch("ts")).alias("n_bad_ts"),
        F.sum(copies - 1).cast("bigint").alias("n_repeats"))
    return report.select("source_file", "n_rows", "n_valid",
                         (F.col("n_rows") - F.col("n_valid")).alias("n_rejected"),
                         "n_null_ts", "n_bad_ts", "n_repeats")


def rating_rejects_by_reason(ratings: DataFrame) -> DataFrame:
    """Rejected rating lines per source file and reason, to watch the quality
    of each feed."""
    return (rating_rejects(ratings).groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("n_rejected")))


def movie_rating_trend(ratings: DataFrame, movies: DataFrame, scale: int = 2) -> DataFrame:
    """Per movie and UTC month of the rating time ('YYYY-MM'), count and mean
    of valid ratings, titled; ratings without a usable time are left out."""
    month = F.date_format(epoch_utc_date("ts"), "yyyy-MM")
    per = (valid_ratings(ratings).filter(usable_epoch("ts"))
           .groupBy("movie_id", month.alias("month"))
           .agg(F.round(F.avg("rating"), scale).alias("avg_rating"),
                F.count("rating").alias("n_ratings")))
    return _titles(per, movies).select("movie_id", "title", "month", "avg_rating", "n_ratings")
