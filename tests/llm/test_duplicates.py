"""Duplicate search against brute force over made-up documents and vectors."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.bwt import build, merge
from tessera.llm.minhash import near_duplicates
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.substrings import remove_repeated_substrings
from tessera.llm.vectors import near_vectors

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class Groups:
    """Union-find with the smallest member as root."""

    def __init__(self, items):
        self.up = {i: i for i in items}

    def root(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def covered(flags, width, length):
    out = [False] * length
    for at in flags:
        out[at:at + width] = [True] * width
    return out


def assert_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    groups = Groups(sets)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                groups.link(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), groups.root(i), groups.root(i) == i) for i in sets}
    return groups


def test_near_duplicates(docs, texts):
    assert_near_duplicates(docs, texts)


@pytest.mark.parametrize("length", [120, 250, 600])
def test_families_of_drifting_copies(spark, length, monkeypatch):
    """Made-up families in which each text is an edited copy of any earlier one, so
    that many members share bands but are not similar enough, and no single
    member is close to all. The short lengths are compared as a whole."""
    monkeypatch.setattr("tessera.llm.minhash.CELL", 16)
    rng = random.Random(length)
    family = [[f"w{rng.randrange(10**6)}" for _ in range(length)]]
    for _ in range(59):
        words = list(rng.choice(family))
        for _ in range(length // rng.choice([20, 28, 36])):
            words[rng.randrange(length)] = f"w{rng.randrange(10**6)}"
        family.append(words)
    rng.shuffle(family)
    texts = {i: " ".join(words) for i, words in enumerate(family)}
    groups = assert_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)
    assert 1 < len({groups.root(i) for i in texts}) < len(texts)


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall((t or "").encode()) for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        w = words[row.doc_id]
        gone = covered([k for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1], 35, len(w))
        assert row.kept_text == b" ".join(x for x, cut in zip(w, gone, strict=True) if not cut).decode()
        assert (row.n_words, row.n_removed) == (len(w), sum(gone))
        assert sum(s.end - s.start for s in row.spans) == row.n_removed


def test_repeated_substrings(docs, texts):
    data, first = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k:k + 50], i)
    rows = remove_repeated_substrings(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        gone = covered([k for k in range(len(text) - 49) if first[text[k:k + 50]] < row.doc_id], 50, len(text))
        assert bytes(row.kept) == bytes(x for x, cut in zip(text, gone, strict=True) if not cut)
        assert row.n_bytes == len(text)


def test_merged_transforms_sort_all_suffixes():
    rng = np.random.default_rng(3)
    strings = [rng.integers(0, 3, rng.integers(1, 40)).astype(np.uint16) for _ in range(30)]
    shards, parts = [], []
    for at in range(0, 30, 10):
        part = strings[at:at + 10]
        ends = np.cumsum([len(s) + 1 for s in part]) - 1
        symbols = np.concatenate([np.append(s, 0).astype(np.uint16) for s in part])
        shards.append(build(symbols, ends))
        parts.append([tuple(symbols[i:ends[np.searchsorted(ends, i)]].tolist()) for i in range(len(symbols))])
    source, place, block = merge(shards, 6)
    suffixes = [parts[s][p] for s, p in zip(source, place, strict=True)]
    heads = [x[:6] for x in suffixes]
    assert heads == sorted(heads)
    for i in range(1, len(heads)):
        assert (block[i] == block[i - 1]) == (len(heads[i]) == 6 and heads[i] == heads[i - 1])


def test_near_vectors(spark):
    """Made-up vectors: loose ones, pairs, a dense group, equal ones and unusable ones."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i] + rng.normal(0, 0.05, 16)).tolist(), i % 2) for i in range(20)]
    rows += [(200 + i, (base[7] + rng.normal(0, 0.12, 16)).tolist(), 1) for i in range(60)]
    rows += [(300 + i, base[9].tolist(), 1) for i in range(30)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, base[9].tolist(), None),
             (404, [None] + [1.0] * 15, 1), (405, [1.0], 1), (406, [], 1), (407, (base[9] * 1e-200).tolist(), 1)]
    good = [(i, np.array(v), y) for i, v, y in rows if i < 400 or i == 405]
    good.append((407, base[9], 1))
    groups, links = Groups([r[0] for r in rows]), Counter()
    for i, v, y in good:
        for j, w, z in good:
            if i < j and y == z and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                groups.link(i, j)
                links.update((i, j))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert got == {i: (links[i], groups.root(i)) for i, *_ in rows}


def test_linked_groups_with_full_lists(spark, monkeypatch):
    """Made-up tight groups of 12, linked in a chain, whose members fill each other's lists. No audit helps."""
    monkeypatch.setattr("tessera.llm.vectors.AUDITED", 0)
    rng, angle = np.random.default_rng(6), np.arccos(0.985)
    rows = []
    for i in range(48):
        turn = angle * (i // 12) + (i >= 36)  # the last group stands apart
        vector = np.array([np.cos(turn), np.sin(turn), *[0.0] * 14]) + rng.normal(0, 0.001, 16)
        rows.append((i, vector.tolist(), 1))
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in got} == {
        i: (36, 11) if i >= 36 else (0, 35 if 12 <= i < 24 else 23) for i in range(48)}


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, remove_repeated_substrings])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
