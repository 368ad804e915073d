"""Laws that hold between results and inputs, checked at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import marketplace as M
from tessera.plans import marketplace_jobs, rating_jobs, review_jobs
from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.sources import read_table
from tests.conftest import sf_dir
from tests.oracle import normalise

BASE = sf_dir("sf0.01")


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.mark.parametrize("job", ["movie_avg_best_job", "movie_stats_report_job",
                                 "movie_gender_report_job", "movie_age_group_report_job",
                                 "occupation_report_job", "yearly_report_job"])
def test_rating_counts_sum_to_valid_ratings(spark, job):
    valid = R.valid_ratings(read_table(spark, BASE, "ratings")).count()
    assert total(getattr(rating_jobs, job)(spark, BASE), "n_ratings") == valid


def test_genre_counts_cover_every_valid_rating(spark):
    valid = R.valid_ratings(read_table(spark, BASE, "ratings")).count()
    assert total(rating_jobs.genre_stats_report_job(spark, BASE), "n_ratings") >= valid


def test_rejects_and_valid_rows_make_all_rows(spark):
    ratings = read_table(spark, BASE, "ratings")
    assert (R.rating_rejects(ratings).count() + R.valid_ratings(ratings).count()
            == ratings.count())


def test_exactly_one_best_movie(spark):
    assert rating_jobs.movie_avg_best_job(spark, BASE).filter("is_top").count() == 1


def test_category_and_aspect_counts_match_rows(spark):
    rows = V.drop_header_rows(read_table(spark, BASE, "hotel_reviews")).count()
    assert total(review_jobs.reviews_by_category(spark, BASE), "n_reviews") == rows
    assert total(review_jobs.reviews_by_aspect(spark, BASE), "n_reviews") == rows
    assert total(review_jobs.aspect_category_sentiment_counts(spark, BASE), "n_reviews") == rows
    assert review_jobs.review_clean_job(spark, BASE).count() == rows


def test_word_frequencies_sum_to_tokens(spark):
    tokens = V.review_tokens(read_table(spark, BASE, "hotel_reviews")).count()
    assert total(review_jobs.word_frequencies(spark, BASE), "freq") == tokens


def test_marketplace_totals(spark):
    lines = read_table(spark, BASE, "order_lines")
    orders = read_table(spark, BASE, "shop_orders")
    assert total(marketplace_jobs.product_sales_ratings_per_item(spark, BASE),
                 "units_sold") == lines.count()
    assert total(marketplace_jobs.orders_by_month_job(spark, BASE), "n_orders") == orders.count()
    assert marketplace_jobs.product_catalog_job(spark, BASE).count() == \
        read_table(spark, BASE, "products").count()


def test_year_revenue_matches_category_revenue_for_each_year(spark):
    by_year = marketplace_jobs.category_year_revenue(spark, BASE)
    for year in (2021, 2024):
        one = {r.category: r.revenue for r in
               marketplace_jobs.category_revenue_job(spark, BASE, year).collect()}
        from_all = {r.category: r.revenue for r in by_year.filter(F.col("year") == year).collect()}
        assert one == pytest.approx(from_all)


def test_results_do_not_change_under_repartition(spark):
    t = {n: read_table(spark, BASE, n) for n in ("customer_list", "shop_orders", "order_lines")}
    a = normalise(M.customer_segments(t["customer_list"], t["shop_orders"], t["order_lines"])
                  .collect())
    b = normalise(M.customer_segments(t["customer_list"].repartition(5),
                                      t["shop_orders"].repartition(3),
                                      t["order_lines"].repartition(7, "seller_id")).collect())
    assert a == b
    ratings, users = read_table(spark, BASE, "ratings"), read_table(spark, BASE, "users")
    movies = read_table(spark, BASE, "movies")
    x = normalise(R.movie_gender_stats(ratings, users, movies).collect())
    y = normalise(R.movie_gender_stats(ratings.repartition(9, "movie_id"), users.repartition(2),
                                       movies.repartition(4)).collect())
    assert x == y
