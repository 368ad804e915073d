"""Predicted ratings: close enough, complete, and not influenced by what they predict."""

from pyspark.sql import functions as F

from tessera.plans.rating_forecast import CUTOFF, load_model, recommender_evaluation_job
from tests.conftest import sf_dir


def test_errors_and_complete_rows(spark, tmp_path):
    out = str(tmp_path / "run")
    got = recommender_evaluation_job(spark, sf_dir("sf0.01"), out)
    assert got.filter("predicted IS NULL OR isnan(predicted)").isEmpty()
    valid = spark.read.parquet(f"{sf_dir('sf0.01')}/ratings.parquet").filter(
        F.col("ts").between(CUTOFF, 253402300799) & F.trim("rating").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
    given = valid.select("user_id", "movie_id", "ts")
    assert got.select("user_id", "movie_id", "ts").exceptAll(given).isEmpty() and got.count() == given.count()
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors.n == got.count() and errors.error <= 1.03 * errors.error_of_mean


def test_later_ratings_change_nothing_that_was_learned(spark, tmp_path):
    ratings = spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet")
    models = []
    for name, rows in (("as stored", ratings), ("changed", ratings.withColumn(
            "rating", F.when(F.col("ts") >= CUTOFF, F.lit("1000")).otherwise(F.col("rating"))))):
        rows.write.parquet(str(tmp_path / name / "ratings.parquet"))
        recommender_evaluation_job(spark, str(tmp_path / name), str(tmp_path / name))
        models.append(load_model(spark, str(tmp_path / name / "model")))
    a, b = models
    assert (round(a.mean, 9), a.movie_pull, a.user_pull) == (round(b.mean, 9), b.movie_pull, b.user_pull)
    for x, y, key in ((a.movies, b.movies, "movie_id"), (a.users, b.users, "user_id")):
        offset = key.replace("_id", "_offset")
        both = x.join(y.withColumnRenamed(offset, "other"), key, "full")
        assert both.filter(f"{offset} IS NULL OR other IS NULL OR abs({offset} - other) > 1e-9").isEmpty()


def test_finds_who_and_what_is_rated_higher(spark, tmp_path):
    """Made-up ratings that only depend on the user and the movie, at times on both sides of the cutoff."""
    rows = [(u, m, str(1 + u % 3 + m % 2), CUTOFF + (u * 40 + m - 1000) * 1000, "a") for u in range(40) for m in range(40)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long, source_file string").orderBy("movie_id").write.parquet(
        str(tmp_path / "ratings.parquet"))
    recommender_evaluation_job(spark, str(tmp_path), str(tmp_path))
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.n == 600 and errors.error < 0.9 * errors.error_of_mean


def test_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([(1, 2, "4", CUTOFF, "a"), (1, 2, "x", 5, "a")], "user_id long, movie_id long, rating string, ts long, "
                          "source_file string").write.parquet(str(tmp_path / "ratings.parquet"))
    assert [tuple(r) for r in recommender_evaluation_job(spark, str(tmp_path)).collect()] == [(1, 2, CUTOFF, 4.0, 0.0)]
