"""Small hand-built inputs with the awkward rows each analysis must handle.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import clean_text, day_gap, split_tags, tokenize, year_label
from tessera.plans import marketplace as M
from tessera.plans import ratings as R
from tessera.plans import reviews as V

RATINGS = "user_id bigint, movie_id bigint, rating string, ts bigint, source_file string"
MOVIES = "movie_id bigint, title string, genres string"
USERS = "user_id bigint, gender string, age string, occupation_id bigint, zip string"
REVIEWS = "id string, review string, aspect string, category string, sentiment string"


def ratings(spark, rows):
    return spark.createDataFrame([(u, m, r, ts, "f") for u, m, r, ts in rows], RATINGS)


def test_mean_rounds_half_up(spark):
    r = ratings(spark, [(1, 1, "3", 0), (2, 1, "3", 0), (3, 1, "3", 0), (4, 1, "3.5", 0)])
    m = spark.createDataFrame([(1, "A", "X")], MOVIES)
    row = R.movie_rating_stats(r, m, scale=2).first()
    assert (row.avg_rating, row.n_ratings) == (3.13, 4)


def test_invalid_ratings_are_skipped_and_rejected(spark):
    texts = [" 3.5", "4", "x", "N/A", "NaN", "4,5", "", None, "-1", "7.5", "five"]
    r = ratings(spark, [(i, 1, t, 0) for i, t in enumerate(texts)])
    valid = sorted(x.rating for x in R.valid_ratings(r).collect())
    assert valid == [-1.0, 3.5, 4.0, 7.5]
    reasons = sorted(("<null>" if x.rating is None else x.rating, x.reason)
                     for x in R.rating_rejects(r).collect())
    assert reasons == sorted([("x", "not_a_number"), ("N/A", "not_a_number"),
                              ("NaN", "not_a_number"), ("4,5", "not_a_number"),
                              ("", "missing"), ("<null>", "missing"),
                              ("five", "not_a_number")])


def test_unlisted_movie_gets_placeholder_and_unrated_movie_is_absent(spark):
    r = ratings(spark, [(1, 9, "4", 0)])
    m = spark.createDataFrame([(1, "Listed", "X")], MOVIES)
    rows = R.movie_rating_stats(r, m).collect()
    assert [(x.movie_id, x.title) for x in rows] == [(9, "Unknown")]


def test_best_movie_needs_five_ratings(spark):
    rows = [(i, 1, "5", 0) for i in range(4)] + [(i, 2, "3", 0) for i in range(5)]
    m = spark.createDataFrame([(1, "A", "X"), (2, "B", "X")], MOVIES)
    best = R.top_rated_movie(ratings(spark, rows), m).collect()
    assert [x.movie_id for x in best] == [2]
    none = R.top_rated_movie(ratings(spark, rows[:4]), m).collect()
    assert none == []
    flags = R.movie_rating_stats(ratings(spark, rows[:4]), m).collect()
    assert not any(x.is_top for x in flags)


def test_genre_mean_is_weighted_by_ratings(spark):
    r = ratings(spark, [(1, 1, "5", 0), (1, 2, "2", 0), (2, 2, "2", 0)])
    m = spark.createDataFrame([(1, "A", "X|Y"), (2, "B", "X")], MOVIES)
    got = {x.genre: (x.avg_rating, x.n_ratings) for x in R.genre_rating_stats(r, m).collect()}
    assert got == {"X": (3.0, 3), "Y": (5.0, 1)}


def test_repeated_movie_listing_uses_greatest_title_and_never_multiplies(spark):
    r = ratings(spark, [(1, 1, "4", 0)])
    m = spark.createDataFrame([(1, "Alpha", "X"), (1, "Beta", None), (1, None, "Z")], MOVIES)
    rows = R.movie_rating_stats(r, m).collect()
    assert [(x.title, x.n_ratings) for x in rows] == [("Beta", 1)]
    # Beta has no genres, so its rating counts under Unknown, once.
    got = {x.genre: x.n_ratings for x in R.genre_rating_stats(r, m).collect()}
    assert got == {"Unknown": 1}


def test_gender_wide_and_long(spark):
    r = ratings(spark, [(1, 1, "4", 0), (9, 1, "1", 0)])
    u = spark.createDataFrame([(1, "M", "30", 1, "00001")], USERS)
    m = spark.createDataFrame([(1, "A", "X")], MOVIES)
    wide = R.movie_gender_pivot(r, u, m).first()
    assert (wide.male_avg, wide.female_avg) == (4.0, 0.0)
    long = {(x.gender, x.avg_rating) for x in R.movie_gender_stats(r, u, m).collect()}
    assert long == {("M", 4.0), ("U", 1.0)}


def test_age_bands(spark):
    ages = ["17", "18", "24", "25", "49", "50", "55", "56", " 42", "unknown", None]
    u = spark.createDataFrame([(i, "M", a, 1, "z") for i, a in enumerate(ages)], USERS)
    got = {x.user_id: x.age_group for x in R.user_dimension(u).collect()}
    assert [got[i] for i in range(len(ages))] == [
        "Under 18", "18-24", "18-24", "25-34", "45-49", "50-55", "50-55", "56+", "35-44",
        "Unknown", "Unknown"]


def test_age_pivot_bands_are_half_open(spark):
    r = ratings(spark, [(1, 1, "2", 0), (2, 1, "3", 0), (3, 1, "4", 0), (4, 1, "5", 0)])
    u = spark.createDataFrame([(1, "M", "18", 1, "z"), (2, "M", "35", 1, "z"),
                               (3, "M", "50", 1, "z"), (4, "M", "x", 1, "z")], USERS)
    m = spark.createDataFrame([(1, "A", "X")], MOVIES)
    row = R.movie_age_pivot(r, u, m).first()
    assert (row.avg_0_18, row.avg_18_35, row.avg_35_50, row.avg_50_plus) == (None, 2.0, 3.0, 4.0)


def test_unlisted_user_has_unknown_occupation(spark):
    r = ratings(spark, [(5, 1, "4", 0), (1, 1, "2", 0)])
    u = spark.createDataFrame([(1, "M", "30", 99, "z")], USERS)
    occ = spark.createDataFrame([(0, "other")], "occupation_id bigint, occupation string")
    got = {x.occupation: x.n_ratings for x in R.occupation_rating_stats(r, u, occ).collect()}
    assert got == {"Other/Unknown": 2}


def test_year_labels(spark):
    df = spark.createDataFrame([(1609459199,), (1609459200,), (None,), (99999999999999,)],
                               "ts bigint")
    got = [x.y for x in df.select(year_label("ts").alias("y")).collect()]
    assert got == ["2020", "2021", "Unknown", "Unknown"]


def test_genre_tags_are_trimmed_deduplicated_and_ordered(spark):
    df = spark.createDataFrame([("Drama | War|",), ("Comedy||Drama|Comedy",), (None,)], "g string")
    got = [x.t for x in df.select(split_tags("g").alias("t")).collect()]
    assert got == [["Drama", "War"], ["Comedy", "Drama"], []]


def test_clean_text(spark):
    df = spark.createDataFrame([("The  big big room",), ("THE",), (None,), ("the, room\tthe",)],
                               "r string")
    got = [x.c for x in df.select(clean_text("r", ["the"]).alias("c")).collect()]
    assert got == ["big big room", "", None, "the, room"]


def test_tokenize_keeps_tabs_and_full_stops(spark):
    df = spark.createDataFrame([('a "b",(c)*d. e\tf',)], "r string")
    assert df.select(tokenize("r").alias("t")).first().t == ["a", "b", "c", "d.", "e\tf"]


def test_cleaned_words_escape_multiword_stop_entries(spark):
    rev = spark.createDataFrame([("1", "the, big room room.", "A", "C", "positive"),
                                 ("id", "review", "aspect", "category", "sentiment")], REVIEWS)
    stop = spark.createDataFrame([("the",), ("big room",), ("  ",)], "word string")
    got = {(x.word, x.freq) for x in V.top_words_per_category(rev, stop).collect()}
    assert got == {("the", 1), ("big", 1), ("room", 1), ("room.", 1)}


def test_top_words_ties_take_smallest_words(spark):
    rev = spark.createDataFrame([("1", "f e d c b a", "A", "C", "positive")], REVIEWS)
    stop = spark.createDataFrame([], "word string")
    got = [x.word for x in V.top_words_per_category(rev, stop).orderBy("rank").collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_clean_reviews_drops_stop_words(spark):
    rev = spark.createDataFrame([("1", "The big  room", "A", "C", "p"), ("2", None, "A", "C", "p"),
                                 ("3", "the THE", "A", "C", "p")], REVIEWS)
    words = spark.createDataFrame([("the",)], "word string")
    got = {x.id: x.clean_review for x in V.clean_reviews(rev, words).collect()}
    assert got == {"1": "big room", "2": None, "3": ""}


def test_review_scores(spark):
    rev = spark.createDataFrame([(s,) for s in [None, 0, 1, 5, 5, 6]], "score int")
    dist = {x.score: x.n_reviews for x in M.review_score_distribution(rev).collect()}
    assert dist == {5: 2, 1: 1}
    assert M.review_score_average(rev).first().avg_score == 3.67


LINES = ("order_id string, line_no int, product_id string, seller_id string, "
         "ship_limit_ts timestamp, price decimal(18,2), freight decimal(18,2)")
ORDERS = ("order_id string, customer_trx_id string, order_status string, purchase_ts timestamp, "
          "approved_ts timestamp, carrier_ts timestamp, delivered_ts timestamp, "
          "estimated_ts timestamp")


def test_revenue_skips_null_line_values(spark):
    from decimal import Decimal as D
    ts = dt.datetime(2024, 5, 1)
    lines = spark.createDataFrame([("o1", 1, "p", "s", ts, D("10"), D("2")),
                                   ("o1", 2, "p", "s", ts, D("10"), None)], LINES)
    orders = spark.createDataFrame([("o1", "t", "delivered", ts, None, None, None, ts)], ORDERS)
    products = spark.createDataFrame([("p", "toys")], "product_id string, category string")
    row = M.category_revenue(orders, lines, products, 2024).first()
    assert (row.category, row.revenue) == ("toys", 12.0)


def test_review_fan_out(spark):
    from decimal import Decimal as D
    ts = dt.datetime(2024, 5, 1)
    lines = spark.createDataFrame([("o1", 1, "p", "s", ts, D("1"), D("1"))], LINES)
    products = spark.createDataFrame([("p", "toys")], "product_id string, category string")
    reviews = spark.createDataFrame([("o1", 4), ("o1", 9)], "order_id string, score int")
    fan = M.product_sales_ratings(lines, products, reviews).first()
    assert (fan.units_sold, fan.avg_score, fan.is_best) == (2, 6.5, True)
    once = M.product_sales_ratings(lines, products, reviews, fan_out=False).first()
    assert (once.units_sold, once.avg_score) == (1, 6.5)


def test_lateness_counts_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 0), dt.datetime(2024, 5, 1, 8, 0)),
                                (dt.datetime(2024, 5, 2, 0, 1), dt.datetime(2024, 5, 1, 8, 0))],
                               "carrier timestamp, deadline timestamp")
    got = [x.d for x in df.select(day_gap("carrier", "deadline").alias("d")).collect()]
    assert got == [0, 1]


@pytest.mark.parametrize("orders,spend,segment", [(3, "500.00", "loyal"), (3, "500.01", "VIP"),
                                                  (2, "900", "loyal"), (1, "900", "potential")])
def test_customer_segments(spark, orders, spend, segment):
    from decimal import Decimal as D
    ts = dt.datetime(2024, 5, 1)
    per_order = D(spend) / orders
    rows = [(f"o{i}", 1, "p", "s", ts, per_order.quantize(D("0.01")), D("0")) for i in range(orders)]
    cents = sum(r[5] for r in rows) - D(spend)
    rows[0] = rows[0][:5] + (rows[0][5] - cents, D("0"))
    lines = spark.createDataFrame(rows, LINES)
    orders_df = spark.createDataFrame([(f"o{i}", f"t{i}", "delivered", ts, None, None, None, ts)
                                       for i in range(orders)], ORDERS)
    customers = spark.createDataFrame([(f"t{i}", "sub", "X") for i in range(orders)],
                                      "customer_trx_id string, subscriber_id string, country string")
    row = M.customer_segments(customers, orders_df, lines).first()
    assert (row.n_orders, row.total_spend, row.segment) == (orders, float(D(spend)), segment)


def test_customer_mean_is_per_line(spark):
    from decimal import Decimal as D
    ts = dt.datetime(2024, 5, 1)
    lines = spark.createDataFrame([("o1", 1, "p", "s", ts, D("10"), D("0")),
                                   ("o1", 2, "p", "s", ts, D("30"), D("0"))], LINES)
    orders = spark.createDataFrame([("o1", "t1", "delivered", ts, None, None, None, ts)], ORDERS)
    customers = spark.createDataFrame([("t1", "sub", "X")],
                                      "customer_trx_id string, subscriber_id string, country string")
    row = M.customer_segments(customers, orders, lines).first()
    assert (row.n_orders, row.avg_line_value, row.total_spend) == (1, 20.0, 40.0)


def test_distinct_subscribers_count_null_once(spark):
    customers = spark.createDataFrame([("t1", "a", "X"), ("t2", "a", "X"), ("t3", None, "X")],
                                      "customer_trx_id string, subscriber_id string, country string")
    orders = spark.createDataFrame([], ORDERS)
    lines = spark.createDataFrame([], LINES)
    got = {x.metric: x.value for x in M.marketplace_totals(orders, customers, lines).collect()}
    assert got == {"orders": 0, "customers": 2, "sellers": 0}


def test_results_do_not_change_under_repartition(spark):
    r = ratings(spark, [(i % 7, i % 5, str(1 + i % 9 / 2), i * 1000) for i in range(200)])
    m = spark.createDataFrame([(i, f"T{i}", "A|B") for i in range(5)], MOVIES)
    a = sorted(R.genre_rating_stats(r, m).collect())
    b = sorted(R.genre_rating_stats(r.repartition(7), m.repartition(3)).collect())
    assert a == b


def test_mean_line_value_is_rounded_once(spark):
    """Made-up order lines: a mean just below half a cent rounds down."""
    customers = spark.createDataFrame([("c", "s", "X")], "customer_trx_id string, subscriber_id string, country string")
    orders = spark.createDataFrame([("o", "c")], "order_id string, customer_trx_id string")
    lines = spark.range(20001).selectExpr(
        "'o' AS order_id", "CAST(id AS INT) AS line_no", "CAST(IF(id < 10000, 0.03, 0) + IF(id = 10000, 0.01, 0) AS DECIMAL(10,2)) AS price",
        "CAST(0 AS DECIMAL(10,2)) AS freight")
    assert M.customer_segments(customers, orders, lines).first().avg_line_value == 0.01
