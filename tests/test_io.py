"""Readers and writers: round trips through fresh temporary folders, and
malformed lines. Text lines are made up for the tests."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import drop_short_lines, split_invalid_numeric
from tessera.plans import rating_jobs, review_jobs
from tessera.sources import (load_stopwords, read_csv_inferred, read_delimited, read_many,
                             read_unquoted, sql_over_tables, write_delimited)
from tests.conftest import sf_dir

RATING_TEXT = T.StructType([T.StructField("user_id", T.LongType()),
                            T.StructField("movie_id", T.LongType()),
                            T.StructField("rating", T.StringType()),
                            T.StructField("ts", T.LongType())])


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def read_text_output(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_delimited_lines_with_blanks_short_and_bad_fields(spark, tmp_path):
    path = str(tmp_path / "r.txt")
    write_lines(path, ["1,2", "1,2,x,9", "1, 2, 3.5", "4,5,4.0,1600000000,extra"])
    raw = spark.read.text(path)
    kept = drop_short_lines(raw, 3)
    assert kept.count() == 3
    rows = read_delimited(spark, path, RATING_TEXT).collect()
    assert (rows[2].user_id, rows[2].movie_id, rows[2].rating, rows[2].ts) == (1, 2, "3.5", None)
    good, bad = split_invalid_numeric(read_delimited(spark, path, RATING_TEXT)
                                      .filter(F.col("rating").isNotNull()), "rating")
    assert sorted(r.rating for r in good.collect()) == [3.5, 4.0]
    assert [r.rating for r in bad.collect()] == ["x"]


def test_read_many_keeps_repeats_and_file_names(spark, tmp_path):
    a, b = str(tmp_path / "ratings_1.txt"), str(tmp_path / "ratings_2.txt")
    write_lines(a, ["1,2,4.0,10", "1,2,4.0,10"])
    write_lines(b, ["3,4,2.5,20"])
    rows = read_many(spark, [a, b], RATING_TEXT).collect()
    assert sorted(r.source_file for r in rows) == ["ratings_1.txt", "ratings_1.txt",
                                                   "ratings_2.txt"]


def test_unquoted_reviews_keep_quotes(spark, tmp_path):
    path = str(tmp_path / "reviews.csv")
    write_lines(path, ['id;review;aspect;category;sentiment', '1;"nice;A;C;positive',
                       '2;ok;B;D;negative'])
    rows = read_unquoted(spark, path, ["id", "review", "aspect", "category", "sentiment"])
    got = [tuple(r) for r in rows.filter("id <> 'id'").collect()]
    assert got == [("1", '"nice', "A", "C", "positive"), ("2", "ok", "B", "D", "negative")]


def test_csv_with_header_and_inferred_types(spark, tmp_path):
    path = str(tmp_path / "products.csv")
    write_lines(path, ["product_id;category;photos_qty", "a;toys;2", "b;;3"])
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes)["photos_qty"] == "int"
    assert df.count() == 2


def test_stopwords_file_normalised_and_missing_file_fails(spark, tmp_path):
    path = str(tmp_path / "stop.txt")
    write_lines(path, ["  The\t", "the", "", "big room", "A"])
    assert sorted(r.word for r in load_stopwords(spark, path).collect()) == ["a", "big room",
                                                                             "the"]
    with pytest.raises(Exception):
        load_stopwords(spark, str(tmp_path / "missing.txt")).collect()


def test_sql_over_named_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = sql_over_tables(spark, "WITH t AS (SELECT k AS `khóa` FROM things) "
                                 "SELECT count(*) AS n FROM t", things=df)
    assert out.first().n == 2


def test_tab_separated_round_trip(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "genres")
    rating_jobs.write_genre_avg(spark, base, out)
    back = spark.read.schema("genre string, avg_rating double, n_ratings long") \
        .option("sep", "\t").csv(out)
    want = rating_jobs.genre_avg_job(spark, base)
    assert sorted(back.collect()) == sorted(want.collect())
    # replacing earlier output is allowed for this job ...
    rating_jobs.write_genre_avg(spark, base, out)


def test_wide_gender_output_refuses_to_overwrite(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "wide")
    rating_jobs.write_movie_gender_wide(spark, base, out)
    with pytest.raises(Exception):
        rating_jobs.write_movie_gender_wide(spark, base, out)


def test_report_is_ordered_with_headings(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "report")
    rating_jobs.write_movie_stats_report(spark, base, out)
    lines = read_text_output(out)
    assert lines[0].startswith("Best movie:") or lines[0].startswith("No movie")
    body = [ln for ln in lines if ln[:1].isdigit()]
    means = [float(ln.split("|")[2]) for ln in body]
    assert means == sorted(means, reverse=True)
    assert len(body) == rating_jobs.movie_stats_report_job(spark, base).count()


def test_yearly_report_in_year_order(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "years")
    rating_jobs.write_yearly_report(spark, base, out)
    years = [ln.split("|")[0].strip() for ln in read_text_output(out)[2:]]
    assert years == sorted(years)


def test_nested_word_bags(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "bags")
    review_jobs.write_category_top_words(spark, base, out)
    lines = read_text_output(out)
    assert lines and all(ln.split("\t")[1].startswith("{(") for ln in lines)


def test_ingest_writes_typed_table_and_rejects(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "ingest")
    rating_jobs.write_ratings_ingest(spark, base, out)
    rating_jobs.write_ratings_ingest(spark, base, out)
    typed = spark.read.parquet(os.path.join(out, "ratings"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    total = spark.read.parquet(os.path.join(base, "ratings.parquet")).count()
    assert typed.count() + rejects.count() == total


def test_delimited_writer_keeps_values(spark, tmp_path):
    df = spark.createDataFrame([("ROOMS ", 1), (" b", None)], "k string, v int").coalesce(1)
    out = str(tmp_path / "one")
    write_delimited(df, out)
    assert read_text_output(out) == ["ROOMS \t1", " b\t"]


def test_report_order_holds_across_part_files(spark, tmp_path):
    """Made-up rows spread over many partitions: the concatenated part files
    list the headings first, then rows in the requested order."""
    from tessera.sources.sinks import report_lines, write_report
    rows = [(i, (i * 37) % 101 / 10.0) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(9)
    heads = spark.createDataFrame([("TITLE", 0), ("k | v", 1)], "line string, _n int")
    lines = report_lines(df, F.format_string("%d | %s", "k", "v"),
                         [(F.col("v"), True), (F.col("k"), False)], heads)
    out = str(tmp_path / "report")
    # Keep the small output in several partitions so several files appear.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_report(lines, out)
    finally:
        spark.conf.set(key, previous)
    got = read_text_output(out)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    assert got[:2] == ["TITLE", "k | v"]
    want = [f"{k} | {v}" for k, v in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert got[2:] == want
