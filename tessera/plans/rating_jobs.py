"""Movie-rating jobs: each reads the input tables below a base folder and
returns its result as a DataFrame; the ``write_*`` functions also store the
result in the job's output format.

The base folder holds one Parquet table per input (``ratings``,
``movies``, ``users``, ``occupations``); ``ratings`` carries the lines of
both rating files, told apart by ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import format_row
from tessera.plans import ratings as R
from tessera.session import join_path
from tessera.sources import read_table, write_delimited, write_report, write_table
from tessera.sources.sinks import report_lines


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---- tab-separated jobs ------------------------------------------------------


def movie_avg_best_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean (1 decimal) and count of valid ratings per movie over both rating
    files, titled, with the best movie of at least five ratings marked."""
    return R.movie_rating_stats(_t(spark, base, "ratings"), _t(spark, base, "movies"), scale=1)


def write_movie_avg_best(spark: SparkSession, base: str, out: str) -> None:
    """Tab-separated title, mean and count of every movie, replacing earlier output. The
    last line repeats the best movie's, after ``best``."""
    stats = movie_avg_best_job(spark, base)
    line = format_row("%s\t%s\t%d", "title", "avg_rating", "n_ratings")
    best = stats.filter("is_top").select(
        F.concat(F.lit("best\t"), line).alias("line"), F.lit(1).alias("_part"))
    body = stats.select(line.alias("line"), F.lit(0).alias("_part"), "movie_id")
    lines = (body.unionByName(best.withColumn("movie_id", F.lit(None).cast("bigint")))
             .orderBy("_part", "movie_id").select("line"))
    write_report(lines, out, mode="overwrite")


def genre_avg_job(spark: SparkSession, base: str) -> DataFrame:
    """Rating-weighted mean and count per genre, ratings of unlisted movies
    dropped."""
    return R.genre_rating_stats(_t(spark, base, "ratings"), _t(spark, base, "movies"),
                                unknown=None)


def write_genre_avg(spark: SparkSession, base: str, out: str) -> None:
    """Store the genre means as tab-separated lines, replacing earlier output."""
    write_delimited(genre_avg_job(spark, base), out, mode="overwrite")


def movie_gender_wide_job(spark: SparkSession, base: str) -> DataFrame:
    """Per rated movie, male and female mean side by side, zero when a gender
    has no ratings."""
    return R.movie_gender_pivot(_t(spark, base, "ratings"), _t(spark, base, "users"),
                                _t(spark, base, "movies"), fill=0.0)


def write_movie_gender_wide(spark: SparkSession, base: str, out: str) -> None:
    """Fails if ``out`` already exists, so an earlier result is never lost."""
    write_delimited(movie_gender_wide_job(spark, base), out, mode="error")


# ---- report jobs ---------------------------------------------------------------


def _headings(spark: SparkSession, *lines: str) -> DataFrame:
    return spark.createDataFrame([(text, i) for i, text in enumerate(lines)], "line string, _n int")


def movie_stats_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean (2 decimals) and count per movie, titled, with the best movie of
    at least five ratings ranked on the rounded mean."""
    return R.movie_rating_stats(_t(spark, base, "ratings"), _t(spark, base, "movies"), scale=2,
                                rank_on_rounded=True)


def write_movie_stats_report(spark: SparkSession, base: str, out: str,
                             min_ratings: int = 5) -> None:
    """Fixed-width report: the best movie (or a line saying none qualifies),
    a heading, then every movie by mean descending."""
    stats = movie_stats_report_job(spark, base)
    best = stats.filter("is_top").select(
        format_row("Best movie: '%s' (ID: %d), mean %s over %d ratings", "title", "movie_id",
                   "avg_rating", "n_ratings").alias("line"), F.lit(0).alias("_n"))
    none = (stats.agg(F.max(F.col("is_top").cast("int")).alias("_any"))
            .filter(F.coalesce(F.col("_any"), F.lit(0)) == 0)
            .select(F.lit(f"No movie has at least {min_ratings} ratings.").alias("line"),
                    F.lit(0).alias("_n")))
    heads = best.unionByName(none).unionByName(_headings(
        spark, "", "ALL MOVIES:", format_row_header("%-8s | %-60s | %-8s | %s",
                                                    "ID", "Title", "Mean", "Ratings"))
        .select("line", (F.col("_n") + 1).alias("_n")))
    line = format_row("%-8d | %-60s | %-8s | %d", "movie_id", "title", "avg_rating", "n_ratings")
    write_report(report_lines(stats, line, [(F.col("avg_rating"), True), (F.col("movie_id"), False)],
                              heads), out)


def format_row_header(template: str, *labels: str) -> str:
    """A heading line laid out with the same widths as the rows."""
    return template % labels


def genre_stats_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Rating-weighted mean and count per genre, unlisted or untagged movies
    under 'Unknown'."""
    return R.genre_rating_stats(_t(spark, base, "ratings"), _t(spark, base, "movies"),
                                unknown=R.UNKNOWN)


def write_genre_stats_report(spark: SparkSession, base: str, out: str) -> None:
    """Store the genre report: heading lines, then genres by mean, best first."""
    stats = genre_stats_report_job(spark, base)
    heads = _headings(spark, "RATINGS BY GENRE",
                      format_row_header("%-30s | %-8s | %s", "Genre", "Mean", "Ratings"))
    line = format_row("%-30s | %-8s | %d", "genre", "avg_rating", "n_ratings")
    write_report(report_lines(stats, line, [(F.col("avg_rating"), True), (F.col("genre"), False)],
                              heads), out)


def movie_gender_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per movie and rater gender; unlisted raters are 'U'."""
    return R.movie_gender_stats(_t(spark, base, "ratings"), _t(spark, base, "users"),
                                _t(spark, base, "movies"))


def write_movie_gender_report(spark: SparkSession, base: str, out: str) -> None:
    """Store the movie and gender report ordered by movie, then gender."""
    stats = movie_gender_report_job(spark, base)
    heads = _headings(spark, "RATINGS BY MOVIE AND GENDER",
                      format_row_header("%-8s | %-6s | %-8s | %-7s | %s", "ID", "Gender", "Mean",
                                        "Ratings", "Title"))
    line = format_row("%-8d | %-6s | %-8s | %-7d | %s", "movie_id",
                      F.coalesce(F.col("gender"), F.lit("null")), "avg_rating", "n_ratings",
                      "title")
    write_report(report_lines(stats, line, [(F.col("movie_id"), False), (F.col("gender"), False)],
                              heads), out)


def movie_age_group_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per movie and rater age band."""
    return R.movie_age_group_stats(_t(spark, base, "ratings"), _t(spark, base, "users"),
                                   _t(spark, base, "movies"))


def write_movie_age_group_report(spark: SparkSession, base: str, out: str) -> None:
    """Store the movie and age-band report, best mean first."""
    stats = movie_age_group_report_job(spark, base)
    heads = _headings(spark, "RATINGS BY MOVIE AND AGE GROUP",
                      format_row_header("%-8s | %-10s | %-8s | %-7s | %s", "ID", "Age group",
                                        "Mean", "Ratings", "Title"))
    line = format_row("%-8d | %-10s | %-8s | %-7d | %s", "movie_id", "age_group", "avg_rating",
                      "n_ratings", "title")
    order = [(F.col("avg_rating"), True), (F.col("movie_id"), False), (F.col("age_group"), False)]
    write_report(report_lines(stats, line, order, heads), out)


def occupation_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per rater occupation; misses are 'Other/Unknown'."""
    return R.occupation_rating_stats(_t(spark, base, "ratings"), _t(spark, base, "users"),
                                     _t(spark, base, "occupations"))


def write_occupation_report(spark: SparkSession, base: str, out: str) -> None:
    """Store the occupation report, best mean first."""
    stats = occupation_report_job(spark, base)
    heads = _headings(spark, "RATINGS BY OCCUPATION",
                      format_row_header("%-25s | %-8s | %s", "Occupation", "Mean", "Ratings"))
    line = format_row("%-25s | %-8s | %d", "occupation", "avg_rating", "n_ratings")
    order = [(F.col("avg_rating"), True), (F.col("occupation"), False)]
    write_report(report_lines(stats, line, order, heads), out)


def yearly_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per UTC year of the rating time; unusable times are
    'Unknown'."""
    return R.yearly_rating_stats(_t(spark, base, "ratings"))


def write_yearly_report(spark: SparkSession, base: str, out: str) -> None:
    """Store the yearly report in year order."""
    stats = yearly_report_job(spark, base)
    heads = _headings(spark, "RATINGS BY YEAR",
                      format_row_header("%-8s | %-8s | %s", "Year", "Mean", "Ratings"))
    line = format_row("%-8s | %-8s | %d", "year", "avg_rating", "n_ratings")
    write_report(report_lines(stats, line, [(F.col("year"), False)], heads), out)


# ---- further rating analyses -------------------------------------------------


def movie_age_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per rated movie, mean rating in four age bands side by side."""
    return R.movie_age_pivot(_t(spark, base, "ratings"), _t(spark, base, "users"),
                             _t(spark, base, "movies"))


def genre_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count of valid ratings per genre and rating year."""
    return R.genre_year_stats(_t(spark, base, "ratings"), _t(spark, base, "movies"))


def occupation_genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count of valid ratings per rater occupation and movie genre."""
    return R.occupation_genre_stats(_t(spark, base, "ratings"), _t(spark, base, "users"),
                                    _t(spark, base, "occupations"), _t(spark, base, "movies"))


def top_movies_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Per genre, the ten best-rated movies with at least five valid ratings."""
    return R.top_movies_per_genre(_t(spark, base, "ratings"), _t(spark, base, "movies"))


def user_rating_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per rater: valid ratings, distinct movies, mean rating, first and last rating time."""
    return R.user_rating_activity(_t(spark, base, "ratings"))


def movie_dimension_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per movie id with its genre tags as a list."""
    return R.movie_dimension(_t(spark, base, "movies"))


def user_dimension_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per user id with parsed age and age band."""
    return R.user_dimension(_t(spark, base, "users"))


def rating_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows whose rating text is missing or not a number, with the reason."""
    return R.rating_rejects(_t(spark, base, "ratings"))


def ratings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed valid ratings of both files (see ``write_ratings_ingest``)."""
    return R.typed_ratings(_t(spark, base, "ratings"))


def write_ratings_ingest(spark: SparkSession, base: str, out: str) -> None:
    """Write the typed table to ``out/ratings`` and the rejects to
    ``out/rejects``, each replacing earlier output. Both outputs are pure
    functions of the input, so a rerun after a failure rewrites the same
    tables."""
    ratings = _t(spark, base, "ratings")
    write_table(R.typed_ratings(ratings), join_path(out, "ratings"))
    write_table(R.rating_rejects(ratings), join_path(out, "rejects"))


def ratings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per rating file: rows, valid and rejected ratings, missing or unusable times, repeated
    lines."""
    return R.ratings_quality_report(_t(spark, base, "ratings"))


def top_rated_movie(spark: SparkSession, base: str) -> DataFrame:
    """The movie with the highest exact mean among those with at least five
    valid ratings (mean rounded to 2 decimals); zero rows when none
    qualifies."""
    return R.top_rated_movie(_t(spark, base, "ratings"), _t(spark, base, "movies"))


def ingest_rating_files(spark: SparkSession, paths: list[str], out: str) -> None:
    """Read raw rating files (``user,movie,rating[,ts]`` lines) as one input,
    skipping short lines, and write the typed valid ratings to
    ``out/ratings`` and the rejected lines to ``out/rejects``, each
    replacing earlier output."""
    from tessera.sources.raw import read_rating_files
    ratings = read_rating_files(spark, paths)
    write_table(R.typed_ratings(ratings), join_path(out, "ratings"))
    write_table(R.rating_rejects(ratings), join_path(out, "rejects"))


def rating_rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected rating lines per source file and reason."""
    return R.rating_rejects_by_reason(_t(spark, base, "ratings"))


def movie_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per movie and UTC month, count and mean of valid ratings."""
    return R.movie_rating_trend(_t(spark, base, "ratings"), _t(spark, base, "movies"))
