"""Periodic runs of words, against brute force on made-up texts."""

import random

import numpy as np
import pytest

from tessera.llm.matching import TextIndex, WaveletTree
from tessera.llm.periods import periodic_runs, runs


def brute_force(words, least=24, times=3):
    out = {}
    for period in range(len(words) // times, 0, -1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least, times * period):
                    out[start, length] = period  # smaller periods come last
                start = i + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def made_up(rng):
    """Symbols with nested repetition: few values, and parts repeated up to seven times."""
    out = []
    while len(out) < rng.randrange(30, 300):
        part = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.choice((1, 2, 5, 9, 17, 33)))]
        if rng.random() < 0.5:
            part = part * rng.randrange(2, 5) + [rng.randrange(3)] * rng.randrange(12)
        size = int(len(part) * rng.uniform(1, 7))
        out += (part * 8)[:size]
    return out


def test_runs_equal_brute_force():
    rng = random.Random(11)
    n = 0
    for _ in range(600):
        text = made_up(rng)
        want = brute_force(text)
        n += len(want)
        assert [tuple(r) for r in runs(np.array([*text, 99]))] == want, text
    assert n > 600


def test_long_run_beside_a_short_one():
    for before, after in ((200, 20), (20, 200), (31, 30)):
        text = [1] * before + [2] + [1] * after
        assert [tuple(r) for r in runs(np.array([*text, 99]))] == brute_force(text)


def test_range_successor():
    rng = np.random.default_rng(1)
    values = rng.permutation(77)
    first = rng.integers(0, 76, 200)
    last = first + rng.integers(1, 78 - first)
    bound = rng.integers(0, 78, 200)
    below = WaveletTree(values).less(first, last, bound)
    assert below.tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(first, last, bound)]
    n = rng.integers(0, last - first)
    assert WaveletTree(values).nth(first, last, n).tolist() == [sorted(values[a:b])[i] for a, b, i in zip(first, last, n)]


def test_occurrences():
    text = np.array([1, 2, 1, 2, 1, 2, 3, 1, 2, 9])
    count, one, two = TextIndex(text).occurrences(1, np.array([0, 0, 5]), np.array([1, 3, 0]), np.array([8, 8, 5]))
    assert count.tolist() == [3, 2, 0] and one[:2].tolist() == [2, 4] and two[:2].tolist() == [4, 7]


def test_documents(spark, docs, texts):
    rng = random.Random(4)
    loop = [f"w{i}" for i in range(5000)] + ["la", "li", "lo"] * 4000 + ["end"]
    rows = dict(texts) | {200: " ".join(loop), 201: "a " * 24, 202: "a\t" * 23, 203: " b " * 30 + "c"}
    rows |= {300 + i: " ".join(map(str, made_up(rng))) for i in range(30)}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows.items(), (None, "a " * 30), (201, "a " * 24)]],
                                  "doc_id long, text string, id string, runs int").repartition(3)
    got = periodic_runs(table).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        words = (rows[r.doc_id] if r.doc_id is not None else "a " * 30) or ""
        words = words.encode().split()
        want = [(5000, 12000, 3)] if r.doc_id == 200 else brute_force(words)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_limits(spark, no_docs):
    assert periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(no_docs, least=10)
