"""Session merging checked against a direct sessionisation of made-up
rating times, including a hot user whose sessions cross range slices."""

import random

from tessera.streaming import sessions
from tessera.streaming.sessions import INTERVALS, merge_intervals


def brute_force(points, gap):
    out = []
    for user in sorted({u for u, _ in points}):
        times = sorted(t for u, t in points if u == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return sorted(out)


def test_two_pass_merge_matches_direct_sessions(spark):
    rng = random.Random(5)
    points = []
    for user in range(6):
        t = rng.randrange(0, 3 * 86400)
        for _ in range(rng.randrange(1, 400 if user == 0 else 40)):
            t += rng.choice([0, 1, 60, 1799, 1800, 1801, 5000, 40000])
            points.append((user, t))
    rows = spark.createDataFrame([(u, t, t, 1) for u, t in points], INTERVALS)
    got = sorted(tuple(r) for r in merge_intervals(rows.repartition(7), 1800).collect())
    assert got == brute_force(points, 1800)


def test_more_rows_need_more_tasks(spark, monkeypatch):
    """Made-up points, a third of them of one user: tasks stay small whatever the session's partition count."""
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 100)
    points = [(0 if i % 3 else i % 50, i * 700 % 999_983) for i in range(3000)]
    merged = merge_intervals(spark.createDataFrame([(u, t, t, 1) for u, t in points], INTERVALS), 1800)
    assert merged.rdd.getNumPartitions() == 30
    assert sorted(tuple(r) for r in merged.collect()) == brute_force(points, 1800)
