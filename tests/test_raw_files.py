"""Raw text inputs read into the table columns; the lines are made up for
the tests, or written from the Parquet tables."""

import os

from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tessera.sources import read_table
from tessera.sources.raw import (read_marketplace_file, read_movie_file, read_rating_files,
                                 read_review_file, read_stopword_file, read_user_file)
from tests.conftest import sf_dir


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_rating_lines(spark, tmp_path):
    a, b = str(tmp_path / "ratings_1.txt"), str(tmp_path / "ratings_2.txt")
    write_lines(a, ["1, 2, 3.5", "1,2", "3,4,x,9"])
    write_lines(b, ["5,6,4.0,1600000000,extra", "5,6,4.0,1600000000,extra"])
    rows = sorted(tuple(r) for r in read_rating_files(spark, [a, b]).collect())
    assert rows == [(1, 2, " 3.5", None, "ratings_1.txt"), (3, 4, "x", 9, "ratings_1.txt"),
                    (5, 6, "4.0", 1600000000, "ratings_2.txt"),
                    (5, 6, "4.0", 1600000000, "ratings_2.txt")]
    valid = R.valid_ratings(read_rating_files(spark, [a, b])).count()
    assert valid == 3


def test_movie_titles_with_commas_and_reviews_with_quotes(spark, tmp_path):
    m = str(tmp_path / "movies.txt")
    write_lines(m, ['7,"Garden, The (1993)",Drama|War', "8,Plain (2001),Comedy"])
    got = {r.movie_id: (r.title, r.genres) for r in read_movie_file(spark, m).collect()}
    assert got == {7: ("Garden, The (1993)", "Drama|War"), 8: ("Plain (2001)", "Comedy")}
    u = str(tmp_path / "users.txt")
    write_lines(u, ["1, M, 42, 3, 01234"])
    assert tuple(read_user_file(spark, u).first()) == (1, "M", "42", 3, "01234")
    r = str(tmp_path / "reviews.csv")
    write_lines(r, ["id;review;aspect;category;sentiment", '1;"ok, fine;A;C;positive'])
    rows = [tuple(x) for x in read_review_file(spark, r).collect()]
    assert rows[1] == ("1", '"ok, fine', "A", "C", "positive")
    s = str(tmp_path / "stop.txt")
    write_lines(s, ["  The\t", "a"])
    assert [x.word for x in read_stopword_file(spark, s).collect()] == ["  The\t", "a"]


def test_marketplace_csv_round_trip(spark, tmp_path):
    base = sf_dir("sf0.001")
    lines = read_table(spark, base, "order_lines")
    out = str(tmp_path / "lines")
    lines.write.option("header", "true").option("sep", ";").csv(out)
    back = read_marketplace_file(spark, "order_lines", os.path.join(out, "*.csv"))
    assert sorted(back.collect()) == sorted(lines.collect())


def test_ingest_from_raw_rating_files(spark, tmp_path):
    from tessera.plans import rating_jobs
    a = str(tmp_path / "ratings_1.txt")
    write_lines(a, ["1,2,3.5,1600000000", "1,2", "3,4,x,9", "5, 6, 4 ,99999999999999"])
    out = str(tmp_path / "out")
    rating_jobs.ingest_rating_files(spark, [a], out)
    typed = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "ratings")).collect())
    assert [(r[0], r[2], r[4] is None) for r in typed] == [(1, 3.5, False), (5, 4.0, True)]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.rating, r.reason) for r in rejects] == [("x", "not_a_number")]


def test_ingested_raw_files_give_the_same_results(spark, tmp_path):
    """Write the sf0.001 tables as raw text files, ingest them, and compare
    job results on both."""
    import csv
    import pyarrow.parquet as pq
    from tessera.plans import rating_jobs
    from tessera.plans.ingest import ingest_raw_folder
    from tests.oracle import normalise

    src = sf_dir("sf0.001")
    raw = tmp_path / "raw"
    os.makedirs(raw)

    def rows_of(name):
        return pq.read_table(os.path.join(src, f"{name}.parquet")).to_pylist()

    def text(v):
        return "" if v is None else str(v)

    for source in ("ratings_1.txt", "ratings_2.txt"):
        lines = [",".join(text(r[c]) for c in ("user_id", "movie_id", "rating", "ts"))
                 for r in rows_of("ratings") if r["source_file"] == source
                 and r["rating"] is not None and "," not in r["rating"] and r["rating"] != ""]
        write_lines(str(raw / source), lines)
    with open(raw / "movies.txt", "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f)
        for r in rows_of("movies"):
            w.writerow([r["movie_id"], r["title"], text(r["genres"])])
    write_lines(str(raw / "occupation.txt"),
                [f"{r['occupation_id']},{r['occupation']}" for r in rows_of("occupations")])
    written = ingest_raw_folder(spark, str(raw), str(tmp_path / "lake"))
    assert set(written) == {"ratings", "movies", "occupations"}
    lake = str(tmp_path / "lake")
    # Only lines whose rating text survives the comma format are compared.
    kept = spark.read.parquet(os.path.join(src, "ratings.parquet")).filter(
        "rating IS NOT NULL AND rating <> '' AND NOT contains(rating, ',')")
    from tessera.plans import ratings as R
    movies = spark.read.parquet(os.path.join(src, "movies.parquet"))
    want = normalise(R.genre_rating_stats(kept, movies).collect())
    got = normalise(rating_jobs.genre_stats_report_job(spark, lake).collect())
    assert got == want
