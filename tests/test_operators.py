"""Operators compared with plain-Python versions on random frames that hold
nulls, repeated keys and ties (all rows made up for the tests)."""

import random

from pyspark.sql import functions as F

from tessera.functions import bucketize, classify
from tessera.operators import (count_by, greatest_per_key, lookup_join, mark_best, nest_ranked,
                               pivot_mean, stack_metrics, top_k_per_group, union_all)

SCHEMA = "k int, a string, b int, v double"


def random_rows(seed, n=300):
    rng = random.Random(seed)
    pick = rng.choice
    return [(pick([1, 2, 3, 4, 5]), pick(["x", "y", "z", None]), pick([1, 2, None]),
             pick([0.5, 1.0, 2.5, 4.0])) for _ in range(n)]


def nulls_low(value):
    return (value is not None, value if value is not None else 0)


def test_greatest_per_key(spark):
    rows = random_rows(1)
    got = {r.k: (r.a, r.b) for r in
           greatest_per_key(spark.createDataFrame(rows, SCHEMA), "k", ["a", "b"]).collect()}
    want = {}
    for k, a, b, v in rows:
        best = want.get(k)
        cand = (a, b)
        if best is None or (nulls_low(cand[0]), nulls_low(cand[1])) > (nulls_low(best[0]),
                                                                       nulls_low(best[1])):
            want[k] = cand
    assert got == want


def test_top_k_per_group(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(4), f"w{i:03d}", rng.randrange(6)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, w string, c int")
    got = {(r.g, r.rank): r.w for r in
           top_k_per_group(df, ["g"], [F.col("c").desc(), F.col("w").asc()], 3).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for i, r in enumerate(ranked, 1):
            want[(g, i)] = r[1]
    assert got == want


def test_mark_best_on_ties_and_empty_candidates(spark):
    df = spark.createDataFrame([(1, 5.0, 9), (2, 5.0, 9), (3, 7.0, 2)], "k int, m double, n int")
    marked = {r.k: r.top for r in
              mark_best(df, "k", [F.col("m").desc()], "top", F.col("n") >= 5).collect()}
    assert marked == {1: True, 2: False, 3: False}
    none = mark_best(df, "k", [F.col("m").desc()], "top", F.col("n") > 100).collect()
    assert not any(r.top for r in none)


def test_lookup_join_fills_defaults_and_keeps_listed_nulls(spark):
    fact = spark.createDataFrame([(1,), (2,), (3,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (2, None)], "k int, label string")
    rows = sorted(tuple(r) for r in lookup_join(fact, dim, "k", {"label": "?"},
                                                matched_flag="listed").collect())
    assert rows == [(1, "a", True), (2, "?", True), (3, "?", False), (3, "?", False)]


def test_counts_pivots_and_nesting(spark):
    rows = random_rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    counts = {(r.a,): r.n for r in count_by(df, ["a"]).collect()}
    for key in {(r[1],) for r in rows}:
        assert counts[key] == sum(1 for r in rows if (r[1],) == key)
    piv = {r.k: (r.avg_x, r.avg_y) for r in pivot_mean(df, ["k"], "a", ["x", "y"], "v",
                                                        fill=0.0).collect()}
    for k in {r[0] for r in rows}:
        for i, label in enumerate(["x", "y"]):
            vals = [r[3] for r in rows if r[0] == k and r[1] == label]
            want = round(sum(vals) / len(vals), 2) if vals else 0.0
            assert abs(piv[k][i] - want) < 1e-9
    ranked = spark.createDataFrame([(1, 2, "b", 5), (1, 1, "a", 9), (2, 1, "c", 1)],
                                   "g int, rank int, w string, f int")
    nested = {r.g: [(i.w, i.f) for i in r["items"]] for r in
              nest_ranked(ranked, ["g"], "rank", ["w", "f"]).collect()}
    assert nested == {1: [("a", 9), ("b", 5)], 2: [("c", 1)]}


def test_stack_and_union(spark):
    one = spark.createDataFrame([(3,)], "x long")
    two = spark.createDataFrame([(4,)], "y long")
    rows = [tuple(r) for r in stack_metrics([("a", one), ("b", two)]).collect()]
    assert rows == [("a", 3), ("b", 4)]
    u = union_all(one, one, spark.createDataFrame([(5,)], "x long"))
    assert sorted(r.x for r in u.collect()) == [3, 3, 5]


def test_bucketize_and_classify(spark):
    df = spark.createDataFrame([(v,) for v in [None, -1.0, 0.0, 17.9, 18.0, 35.0, 99.0]],
                               "v double")
    bands = [r.b for r in df.select(bucketize("v", [18, 35], ["young", "mid", "old"])
                                    .alias("b")).collect()]
    assert bands == [None, "young", "young", "young", "mid", "old", "old"]
    labels = [r.c for r in df.select(classify([(F.col("v") > 50, "high"), (F.col("v") > 10, "mid")],
                                              "low").alias("c")).collect()]
    assert labels == ["low", "low", "low", "mid", "mid", "mid", "high"]


def test_grouped_helpers_match_python(spark):
    from tessera.operators import (chained_lookup, count_distinct_by, distinct_count,
                                   global_stats, mean_count_by, mean_count_by_tag, sum_mean_by)
    rows = random_rows(4)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.avg, r.n) for r in mean_count_by(df, ["k"], "v").collect()}
    for k in {r[0] for r in rows}:
        vals = [r[3] for r in rows if r[0] == k]
        assert got[k] == (round(sum(vals) / len(vals), 2), len(vals))
    sums = {r.a: (r.total, r.mean) for r in sum_mean_by(df, ["a"], F.col("b") * 2).collect()}
    for a in {r[1] for r in rows}:
        vals = [r[2] * 2 for r in rows if r[1] == a and r[2] is not None]
        assert sums[a][0] == (sum(vals) if vals else None)
    dist = {r.k: r.n_distinct for r in count_distinct_by(df, ["k"], "a").collect()}
    assert dist == {k: len({r[1] for r in rows if r[0] == k and r[1] is not None})
                    for k in {r[0] for r in rows}}
    assert distinct_count(df, "a").first().n_distinct == len({r[1] for r in rows})
    g = global_stats(df, "v").first()
    assert g.n_rows == len(rows) and abs(g.mean - sum(r[3] for r in rows) / len(rows)) < 1e-12
    tagged = spark.createDataFrame([(1, ["X", "Y"], 5.0), (2, ["X"], 2.0), (2, ["X"], 2.0)],
                                   "m int, tags array<string>, v double")
    per_tag = {r.tag: (r.avg, r.n) for r in mean_count_by_tag(tagged, ["m"], "tags", "v")
               .collect()}
    assert per_tag == {"X": (3.0, 3), "Y": (5.0, 1)}
    fact = spark.createDataFrame([(1,), (2,), (3,)], "u int")
    users = spark.createDataFrame([(1, 10), (2, 99)], "u int, occ int")
    occ = spark.createDataFrame([(10, "pilot")], "occ int, name string")
    names = {r.u: r.name for r in chained_lookup(fact, [(users, "u"), (occ, "occ")], "name",
                                                  "Other").collect()}
    assert names == {1: "pilot", 2: "Other", 3: "Other"}
