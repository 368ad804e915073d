"""Runs of windows around a passage that very many made-up documents share."""

import numpy as np

from tessera.llm.repeats import RUN, _from_planes, _planes, _runs, _settle


def test_only_the_shared_passage_is_repeated():
    rng = np.random.default_rng(8)
    docs, side, passage, window = 300_000, 4, 40, 35
    length = passage + 2 * side
    shared = rng.integers(0, 1 << 63, passage, dtype=np.uint64)
    parts = []
    for first in range(0, docs, 20_000):
        texts = rng.integers(0, 1 << 63, (20_000, length), dtype=np.uint64)
        texts[:, side:-side] = shared
        part = _runs(texts.ravel(), np.arange(20_001) * length, window, 8)
        parts.append(part | {"doc": part["doc"] + first})
    runs, repeated, _ = _settle({c: np.concatenate([p[c] for p in parts]) for c in RUN}, "anywhere")
    start, last = runs["start"][repeated], runs["start"][repeated] + runs["size"][repeated] - 1
    assert (start >= side).all() and (last + window <= side + passage).all()


def test_packed_columns():
    for kind in set(RUN.values()):
        values = np.array([0, 1, 1, 0]).astype(kind)
        assert _from_planes(_planes(values, kind), kind).tolist() == values.tolist()
