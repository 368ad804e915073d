"""Learned analyses checked against brute force and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import learning as L
from tessera.plans import ratings as R
from tessera.sources import read_table
from tests.conftest import sf_dir


def exact_biases(rows, reg):
    """Dense solve of the normal equations of the regularised bias model."""
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: i + len(users) for i, m in enumerate(movies)}
    size = len(users) + len(movies)
    a = np.eye(size) * reg
    b = np.zeros(size)
    mu = float(np.mean([r for _, _, r in rows]))
    for u, m, r in rows:
        i, j = ui[u], mi[m]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    out = {("user", u): mu + x[i] for u, i in ui.items()}
    out.update({("movie", m): mu + x[i] for m, i in mi.items()})
    return out


def test_baseline_biases_match_exact_minimiser(spark):
    ratings = read_table(spark, sf_dir("sf0.001"), "ratings")
    rows = [(r.user_id, r.movie_id, r.rating) for r in R.valid_ratings(ratings).collect()]
    want = exact_biases(rows, 10.0)
    got = L.rating_baseline_biases(ratings).collect()
    assert len(got) == len(want)
    assert max(abs(r.baseline - want[(r.entity, r.id)]) for r in got) < 1e-8
    counts = {("user", u): 0 for u, _, _ in rows}
    for u, _, _ in rows:
        counts[("user", u)] += 1
    assert all(r.n_ratings == counts[("user", r.id)] for r in got if r.entity == "user")


@pytest.mark.parametrize("limit", [0, 500_000])
def test_user_biases_are_never_broadcast(spark, monkeypatch, limit):
    """Users outnumber movies, so their biases would fill the driver; beyond the limit movies stay out of it too."""
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df.columns[0]) or broadcast(df))
    monkeypatch.setattr(L, "BIAS_BROADCAST_MAX_ROWS", limit)
    rows = [(u, u * m % 11, 1.0 + (u + m) % 5) for u in range(30) for m in range(1, 5)]
    ratings = spark.createDataFrame([(u, m, str(r), 0, "a") for u, m, r in rows],
                                    "user_id long, movie_id long, rating string, ts long, source_file string")
    want = exact_biases(rows, 10.0)
    got = {(r.entity, r.id): r.baseline for r in L.rating_baseline_biases(ratings).collect()}
    assert got == pytest.approx(want, abs=1e-8)
    assert set(sent) == ({"movie_id"} if limit else set())


def test_sentiment_classifier_held_out_accuracy(spark):
    reviews = read_table(spark, sf_dir("sf0.01"), "hotel_reviews")
    model = L.train_sentiment_model(reviews)
    acc = L.held_out_accuracy(model, reviews).first()
    assert acc.n_held_out >= 100
    assert acc.accuracy >= 0.8


def test_sentiment_ignores_letter_case(spark):
    reviews = read_table(spark, sf_dir("sf0.001"), "hotel_reviews")
    model = L.train_sentiment_model(reviews)
    upper = reviews.withColumn("review", F.upper("review"))
    a = {(r.id, r.predicted) for r in L.predict_sentiment(model, reviews).collect()}
    b = {(r.id, r.predicted) for r in L.predict_sentiment(model, upper).collect()}
    assert a == b


def test_held_out_rows_do_not_influence_training(spark):
    reviews = read_table(spark, sf_dir("sf0.001"), "hotel_reviews")
    flipped = reviews.withColumn("sentiment", F.when(
        F.col("id").endswith("0") & (F.col("sentiment") == "positive"), "negative")
        .otherwise(F.col("sentiment")))
    a = L.train_sentiment_model(reviews).stages[-1].coefficients.toArray()
    b = L.train_sentiment_model(flipped).stages[-1].coefficients.toArray()
    assert np.allclose(a, b)


def test_recommendations_are_unseen_and_at_most_ten(spark):
    base = sf_dir("sf0.001")
    ratings = read_table(spark, base, "ratings")
    recs = L.movie_recommendations(ratings, read_table(spark, base, "movies"))
    seen = R.valid_ratings(ratings).select("user_id", "movie_id").distinct()
    assert recs.join(seen, ["user_id", "movie_id"]).count() == 0
    per_user = recs.groupBy("user_id").count().agg(F.max("count")).first()[0]
    assert per_user <= 10


def test_subscriber_clusters_cover_every_subscriber(spark):
    base = sf_dir("sf0.001")
    out = L.subscriber_clusters(read_table(spark, base, "customer_list"),
                                read_table(spark, base, "shop_orders"),
                                read_table(spark, base, "order_lines"))
    rows = out.collect()
    assert len({r.subscriber_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))


def test_topic_mixtures_sum_to_one(spark):
    base = sf_dir("sf0.001")
    out = L.review_topics(read_table(spark, base, "hotel_reviews"),
                          read_table(spark, base, "stopwords"))
    # Ids repeat when rows repeat, so each id's weights sum to its row count.
    rows = (read_table(spark, base, "hotel_reviews").filter("id <> 'id' AND review IS NOT NULL")
            .groupBy("id").count())
    sums = out.groupBy("id").agg(F.sum("weight").alias("s")).join(rows, "id", "full").collect()
    assert sums and all(abs(r.s - r["count"]) < 1e-6 for r in sums)


def test_dense_index_is_a_bijection(spark):
    from tessera.operators.indexing import dense_index
    keys = spark.createDataFrame([(k,) for k in [5, 2**40, -3, 5, 7, 2**40 + 1]] * 3, "k long")
    rows = dense_index(keys.repartition(3), "k").collect()
    assert sorted(r.idx for r in rows) == list(range(5))
    assert sorted(r.k for r in rows) == sorted({5, 2**40, -3, 7, 2**40 + 1})


def test_recommendations_with_ids_beyond_the_int_range(spark):
    """Made-up ratings whose ids exceed the int range keep their ids."""
    big = 2 ** 40
    rows = [(big + u, big + m, str(1 + (u * m) % 5), 0, "f")
            for u in range(12) for m in range(15) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating string,"
                                          " ts bigint, source_file string")
    movies = spark.createDataFrame([(big + m, f"M{m}", "X") for m in range(15)],
                                   "movie_id bigint, title string, genres string")
    recs = L.movie_recommendations(ratings, movies).collect()
    seen = {(u, m) for u, m, *_ in rows}
    assert recs and all(r.user_id >= big and r.movie_id >= big for r in recs)
    assert not any((r.user_id, r.movie_id) in seen for r in recs)
    assert all(r.title.startswith("M") for r in recs)


def test_recommendations_match_brute_force_scores(spark):
    """Every user's list equals the ten best unseen movies scored from the
    fitted factors directly."""
    base = sf_dir("sf0.001")
    ratings, movies = read_table(spark, base, "ratings"), read_table(spark, base, "movies")
    fitted = L.fit_rating_factors(ratings)
    model, pairs, _ = fitted
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen = {(r.user_id, r.movie_id) for r in pairs.select("user_id", "movie_id").collect()}
    got = {}
    for r in L.movie_recommendations(ratings, movies, fitted=fitted).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.score))
    item_ids = sorted(items)
    matrix = np.array([items[i] for i in item_ids], dtype=np.float32)
    for user, vec in users.items():
        scores = matrix @ np.array(vec, dtype=np.float32)
        ranked = sorted((-float(s), m) for s, m in zip(scores, item_ids) if (user, m) not in seen)
        want = [m for _, m in ranked[:10]]
        mine = [m for _, m, _ in sorted(got.get(user, []))]
        # Scores equal to float precision may swap; compare the score lists.
        want_scores = [-s for s, _ in ranked[:10]]
        mine_scores = [s for _, _, s in sorted(got.get(user, []))]
        assert len(mine) == len(want)
        assert np.allclose(mine_scores, want_scores, atol=1e-4), (user, mine, want)


def test_one_heavy_user_does_not_add_candidates_for_others(spark):
    """Made-up ratings: one user rated nearly all movies, the others three each."""
    rows = [(0, m, "3", 0, "f") for m in range(190)]
    rows += [(u, (u * 7 + m) % 200, str(1 + m), 0, "f") for u in range(1, 60) for m in range(3)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating string, ts bigint, source_file string")
    model, pairs, _ = L.fit_rating_factors(ratings, rank=2, iterations=2)
    counts = {r.user_id: r["count"] for r in
              L.recommendation_candidates(model, pairs.select("user_id", "movie_id"), 5).groupBy("user_id").count().collect()}
    assert counts[0] >= 190 and len(counts) == 60
    assert all(n == 8 for user, n in counts.items() if user)


def test_each_user_gets_as_many_candidates_as_needed(spark, monkeypatch):
    """Made-up ratings: users who rated 4 to 7 movies, in several blocks of users and movies."""
    monkeypatch.setattr(L, "USER_BLOCK", 10)
    monkeypatch.setattr(L, "MOVIE_BLOCK", 30)
    rows = [(u, (u * 7 + m * 5) % 100, str(1 + m % 5), 0, "f") for u in range(40) for m in range(4 + u % 4)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating string, ts bigint, source_file string")
    model, pairs, _ = L.fit_rating_factors(ratings, rank=3, iterations=2)
    users, movies = ({r.id: np.array(r.features) for r in t.collect()} for t in (model.userFactors, model.itemFactors))
    got = {}
    for r in L.recommendation_candidates(model, pairs.select("user_id", "movie_id"), 5).collect():
        got.setdefault(r.user_id, []).append(r.score)
    for user, factors in users.items():
        best = sorted((float(factors @ m) for m in movies.values()), reverse=True)[:5 + 4 + user % 4]
        assert np.allclose(sorted(got[user], reverse=True), best, atol=1e-5) and len(got[user]) == len(best)


def test_subscriber_features_match_sql(spark):
    from tests.oracle import compare
    base = sf_dir("sf0.01")
    feats = L.subscriber_features(read_table(spark, base, "customer_list"),
                                  read_table(spark, base, "shop_orders"),
                                  read_table(spark, base, "order_lines"))
    sql = """
    WITH per_order AS (
      SELECT l.order_id, sum(l.price + l.freight) AS value FROM order_lines l GROUP BY 1
    ), newest AS (SELECT max(purchase_ts) AS t FROM shop_orders)
    SELECT c.subscriber_id, count(*) AS n_orders,
           CAST(coalesce(sum(p.value), 0) AS DOUBLE) AS spend,
           (epoch((SELECT t FROM newest)) - epoch(max(o.purchase_ts))) / 86400.0 AS recency_days
    FROM per_order p JOIN shop_orders o USING (order_id)
    JOIN customer_list c USING (customer_trx_id)
    GROUP BY c.subscriber_id
    """
    compare(feats.select("subscriber_id", "n_orders", "spend", "recency_days"), base, sql)


def test_learned_analyses_return_empty_results_on_empty_input(spark):
    from tessera.sources.tables import SCHEMAS

    def empty(name):
        return spark.createDataFrame([], SCHEMAS[name])

    outs = [
        L.review_sentiment_classifier(empty("hotel_reviews")),
        L.movie_recommendations(empty("ratings"), empty("movies")),
        L.subscriber_clusters(empty("customer_list"), empty("shop_orders"), empty("order_lines")),
        L.review_topics(empty("hotel_reviews"), empty("stopwords")),
        L.rating_baseline_biases(empty("ratings")),
    ]
    assert [o.count() for o in outs] == [0, 0, 0, 0, 0]
    assert outs[0].columns == ["id", "predicted"]
