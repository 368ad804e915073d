"""Approximate analyses checked against exact answers."""

import math


from tessera.plans import approx as A
from tessera.sources import read_table
from tests.conftest import sf_dir
from tests.oracle import run_sql
from tessera.plans.rating_sql import _MDIM, _VALID


def test_distinct_raters_within_bounds(spark):
    base = sf_dir("sf0.01")
    got = {r.movie_id: (r.n_ratings, r.n_users_approx)
           for r in A.approx_distinct_raters(read_table(spark, base, "ratings")).collect()}
    _, exact = run_sql(base, f"WITH {_VALID} SELECT movie_id, count(*), count(DISTINCT user_id) "
                             "FROM valid GROUP BY movie_id")
    assert len(got) == len(exact)
    errors = [abs(got[m][1] - d) / d for m, n, d in exact]
    assert all(got[m][0] == n for m, n, _ in exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def genre_values(base):
    _, rows = run_sql(base, f"""WITH {_VALID}, {_MDIM}
        SELECT coalesce(g.genre, 'Unknown'), list(v.rating ORDER BY v.rating)
        FROM valid v LEFT JOIN mgen g USING (movie_id) GROUP BY 1""")
    return dict(rows)


def assert_ranked(values, v, q):
    """``v`` is present and its rank is within 1% of n from ceil(q * n)."""
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
    assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def check_genre_quantiles(result, base):
    got = {r.genre: r for r in result.collect()}
    values = genre_values(base)
    assert set(got) == set(values)
    for genre, vals in values.items():
        assert got[genre].n_ratings == len(vals)
        assert_ranked(vals, got[genre].median, 0.5)
        assert_ranked(vals, got[genre].p90, 0.9)


def test_genre_quantiles_are_ranked_values(spark):
    base = sf_dir("sf0.01")
    check_genre_quantiles(A.approx_genre_rating_quantiles(
        read_table(spark, base, "ratings"), read_table(spark, base, "movies")), base)


def test_small_groups_are_counted_exactly(spark):
    """Made-up ratings: thousands of movies with five raters each stay within 5%."""
    rows = spark.range(20000).selectExpr("id DIV 5 AS movie_id", "id * 7919 AS user_id", "'4' AS rating", "id AS ts", "'a' AS source_file")
    got = A.approx_distinct_raters(rows)
    assert got.count() == 4000
    assert got.filter("abs(n_users_approx - 5) > 0.25").count() == 0


def test_category_value_quartiles_are_ranked_values(spark):
    base = sf_dir("sf0.01")
    got = {r.category: r for r in A.approx_category_value_quantiles(
        read_table(spark, base, "order_lines"), read_table(spark, base, "products")).collect()}
    _, rows = run_sql(base, """SELECT p.category, list(CAST(l.price + l.freight AS DOUBLE)
                                 ORDER BY l.price + l.freight)
                               FROM order_lines l JOIN products p USING (product_id)
                               WHERE l.price IS NOT NULL AND l.freight IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for category, values in rows:
        n = len(values)
        r = got[category]
        assert r.n_lines == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_top_words_within_bounds(spark):
    base = sf_dir("sf0.01")
    got = {r.word: r.freq_approx for r in
           A.approx_top_words(read_table(spark, base, "hotel_reviews")).collect()}
    _, exact = run_sql(base, """SELECT word, count(*) FROM (SELECT unnest(string_split_regex(
        lower(review), '[ ",()*]+')) AS word FROM hotel_reviews WHERE id <> 'id')
        WHERE word <> '' GROUP BY word ORDER BY 2 DESC""")
    counts = dict(exact)
    total = sum(counts.values())
    assert len(got) <= 20
    assert all(abs(got[w] - counts[w]) <= 0.001 * total for w in got)
    twentieth = exact[19][1]
    assert all(w in got for w, c in exact if c > twentieth + 0.002 * total)


def test_country_subscribers_within_bounds(spark):
    base = sf_dir("sf0.01")
    got = {r.country: r for r in A.approx_country_subscribers(
        read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_list")).collect()}
    _, exact = run_sql(base, """SELECT c.country, count(*), count(DISTINCT c.subscriber_id)
        FROM shop_orders o JOIN customer_list c USING (customer_trx_id) GROUP BY 1""")
    assert len(got) == len(exact)
    for country, n, d in exact:
        assert got[country].n_orders == n
        assert abs(got[country].n_subscribers_approx - d) <= 0.15 * max(d, 1)
