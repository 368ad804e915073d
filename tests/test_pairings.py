"""Pairs within groups, similar movies and product pairs, against brute force on made-up rows."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tessera.operators.pairs import pairs_within
from tessera.plans import pairings
from tessera.plans.pairings import product_pair_rules, similar_movies
from tests.conftest import sf_dir


@pytest.mark.parametrize("block", [3, 16, 1000])
def test_every_pair_once(spark, block):
    rows = [("big", i, -i) for i in range(100)] + [("small", i, i) for i in range(4)] + [("one", 1, 1)]
    got = pairs_within(spark.createDataFrame(rows, "g string, i int, v int"), "g", "i", ["v"], block).collect()
    want = [((a, -a), (b, -b)) for a, b in combinations(range(100), 2)] + [((a, a), (b, b)) for a, b in combinations(range(4), 2)]
    assert sorted((tuple(r.a), tuple(r.b)) for r in got) == sorted(want)


def exact_similarities(rows):
    scores, counts = defaultdict(list), defaultdict(int)
    for user, movie, text in rows:
        try:
            value = float(text) if text and text.strip() not in ("NaN", "inf") else None
        except ValueError:
            value = None
        if value is not None:
            scores[user, movie].append(value)
            counts[movie] += 1
    means = defaultdict(list)
    for (user, _), values in scores.items():
        means[user].append(sum(values) / len(values))
    vectors = defaultdict(dict)
    for (user, movie), values in scores.items():
        vectors[movie][user] = sum(values) / len(values) - sum(means[user]) / len(means[user])
    taking_part = [m for m in vectors if counts[m] >= 5]
    norms = {m: math.sqrt(sum(x * x for x in vectors[m].values())) for m in taking_part}
    out = {m: {} for m in taking_part}
    for a, b in combinations(taking_part, 2):
        small, large = sorted((vectors[a], vectors[b]), key=len)
        dot = sum(x * large[u] for u, x in small.items() if u in large)
        out[a][b] = out[b][a] = dot / (norms[a] * norms[b]) if norms[a] * norms[b] > 1e-12 else 0.0
    return out


def assert_close(got, exact, missed=0.01):
    listed = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.movie_id, r.rank)):
        listed[r.movie_id].append(r)
    for movie, others in exact.items():
        rows = listed.pop(movie, [])
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(abs(r.similarity - others[r.other_id]) <= 1e-6 for r in rows)
        bar = rows[-1].similarity if len(rows) == 10 else 0
        shown = {r.other_id for r in rows}
        assert all(s <= bar + missed + 1e-6 for m, s in others.items() if m not in shown)
    assert not listed


def test_similar_movies_with_one_very_heavy_rater(spark):
    rng = random.Random(9)
    rows = [(1, m, str(rng.choice((1, 2, 4, 5)))) for m in range(900)]
    rows += [(rng.randrange(2, 300), int(rng.random() ** 2 * 900), rng.choice(("1", "2.5", " 4 ", "5", "x", None, "4,5", "NaN")))
             for _ in range(12_000)]
    rows += [(500 + u, m, str(1 + m * u % 5)) for u in range(3) for m in range(u, 2000, 3)]  # movies that few others rate
    rows += [(600 + m % 7, m, "3") for m in range(900, 2000) for _ in range(5)]
    rows += rows[:50]  # repeats
    table = spark.createDataFrame([(*r, 0, "a") for r in rows], "user_id long, movie_id long, rating string, ts long, source_file string")
    assert_close(similar_movies(table).collect(), exact_similarities(rows))


def test_slight_similarities_through_busy_raters_are_listed(spark, monkeypatch):
    """Made-up ratings in several blocks: one person alone links the movies, which many others rate."""
    monkeypatch.setattr(pairings, "SMALL_BLOCK", 500)
    monkeypatch.setattr(pairings, "HELD_BLOCKS", 2)
    rows = [(1, m, str(1 + m % 2 * 4)) for m in range(12)]
    rows += [(100 + 300 * m + u, other, score) for m in range(12) for u in range(300)
             for other, score in ((m, "15"[u % 2]), (50 + m, "51"[u % 2]))]
    table = spark.createDataFrame([(*r, 0, "a") for r in rows], "user_id long, movie_id long, rating string, ts long, source_file string")
    got = similar_movies(table).collect()
    assert_close(got, exact_similarities(rows), missed=0)
    assert any(r.similarity < 0.01 for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_movies_on_tables(spark, scale):
    ratings = spark.read.parquet(f"{sf_dir(scale)}/ratings.parquet")
    rows = [tuple(r) for r in ratings.select("user_id", "movie_id", "rating").collect()]
    assert_close(similar_movies(ratings).collect(), exact_similarities(rows))


def test_a_basket_with_thousands_of_products(spark):
    baskets = {"bulk": set(range(2000))} | {f"o{i}": {i % 7, i % 11, 3000 + i % 3} for i in range(200)} | {"single": {5}}
    rows = [(o, str(p)) for o, items in baskets.items() for p in items] * 2
    got = product_pair_rules(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert got.count() == 2000 * 1999 + 2 * len({(a, b) for i in range(200) for a in (i % 7, i % 11) for b in [3000 + i % 3]})
    for r in got.filter("cast(product_id AS int) % 97 = 3 OR other_id = '3001'").sample(0.05, 1).collect():
        a, b = int(r.product_id), int(r.other_id)
        both, n, m = (sum(need <= items for items in baskets.values()) for need in ({a, b}, {a}, {b}))
        assert (r.n_together, r.n_product) == (both, n)
        assert r.confidence == pytest.approx(both / n) and r.lift == pytest.approx(both / n / (m / len(baskets)))
