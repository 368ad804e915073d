"""Every job writer produces its output in a fresh folder, with one line per
result row (plus its heading lines)."""

import glob
import os

import pytest

from tessera.plans import marketplace_jobs, rating_jobs, review_jobs
from tests.conftest import sf_dir


def lines_in(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


# (writer, result job, heading lines written before the rows)
REPORTS = [
    (rating_jobs.write_genre_stats_report, rating_jobs.genre_stats_report_job, 2),
    (rating_jobs.write_movie_gender_report, rating_jobs.movie_gender_report_job, 2),
    (rating_jobs.write_movie_age_group_report, rating_jobs.movie_age_group_report_job, 2),
    (rating_jobs.write_occupation_report, rating_jobs.occupation_report_job, 2),
    (rating_jobs.write_yearly_report, rating_jobs.yearly_report_job, 2),
    (rating_jobs.write_movie_stats_report, rating_jobs.movie_stats_report_job, 4),
    (rating_jobs.write_movie_avg_best, rating_jobs.movie_avg_best_job, None),
    (rating_jobs.write_genre_avg, rating_jobs.genre_avg_job, 0),
    (rating_jobs.write_movie_gender_wide, rating_jobs.movie_gender_wide_job, 0),
    (review_jobs.write_review_clean, review_jobs.review_clean_job, 0),
    (marketplace_jobs.write_shipping_performance, marketplace_jobs.shipping_performance_job, 0),
]


@pytest.mark.parametrize("writer,job,headings", REPORTS, ids=[w.__name__ for w, _, _ in REPORTS])
def test_writer_line_counts(spark, tmp_path, writer, job, headings):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "out")
    writer(spark, base, out)
    n = job(spark, base).count()
    got = len(lines_in(out))
    if headings is None:
        # one line per movie plus the best-movie line when a movie qualifies
        best = job(spark, base).filter("is_top").count()
        assert got == n + best
    else:
        assert got == n + headings


def test_review_stats_three_outputs(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "stats")
    review_jobs.write_review_stats(spark, base, out)
    stats = review_jobs.review_stats_job(spark, base)
    for name in ("top_words", "category", "aspect"):
        assert len(lines_in(os.path.join(out, name))) == stats.filter(f"output = '{name}'").count()


def test_sentiment_outputs_one_line_per_category(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "words")
    review_jobs.write_sentiment_top_words(spark, base, out)
    ranked = review_jobs.sentiment_top_words_job(spark, base)
    for sentiment in ("positive", "negative"):
        lines = lines_in(os.path.join(out, sentiment))
        cats = ranked.filter(f"sentiment = '{sentiment}'").select("category").distinct().count()
        assert len(lines) == cats
        assert all("\t{(" in ln for ln in lines)


def test_top_aspects_one_output_per_sentiment(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "aspects")
    review_jobs.write_top_aspect_by_sentiment(spark, base, out)
    for sentiment in ("negative", "positive"):
        assert len(lines_in(os.path.join(out, sentiment))) == 1


def test_product_catalog_count(spark, tmp_path):
    base = sf_dir("sf0.001")
    n = marketplace_jobs.write_product_catalog(spark, base, str(tmp_path / "catalog"))
    assert n == marketplace_jobs.product_catalog_job(spark, base).count()


def test_movie_means_as_columns(spark, tmp_path):
    base, out = sf_dir("sf0.001"), str(tmp_path / "out")
    rating_jobs.write_movie_avg_best(spark, base, out)
    rows = rating_jobs.movie_avg_best_job(spark, base).collect()
    want = [f"{r.title}\t{r.avg_rating}\t{r.n_ratings}" for r in sorted(rows, key=lambda r: r.movie_id)]
    best = [f"best\t{r.title}\t{r.avg_rating}\t{r.n_ratings}" for r in rows if r.is_top]
    assert lines_in(out) == want + best
