"""Best partners over blocks, against brute force on made-up numbers."""

import numpy as np
import pytest

from tessera.operators import nearest
from tessera.operators.nearest import Best, Sparse


@pytest.mark.parametrize("dense, piece", [(0, 7), (500, 1000), (10 ** 9, 1000)])
def test_sparse_products(monkeypatch, dense, piece):
    monkeypatch.setattr(nearest, "DENSE", dense)
    monkeypatch.setattr(nearest, "SLICE", piece)
    rng = np.random.default_rng(4)
    tables = [rng.normal(size=(n, 60)) * (rng.random((n, 60)) < np.linspace(0, 0.9, 60)) for n in (17, 30)]
    sides = []
    for table in tables:
        keys, lines = np.nonzero(table.T)
        sides.append(Sparse(keys, lines, table[lines, keys], len(table)))
    assert np.allclose(sides[0].products(sides[1]), tables[0] @ tables[1].T)


def test_best_scores_with_ties_and_unequal_numbers():
    scores = np.random.default_rng(5).integers(-3, 9, (20, 90)).astype(float)
    wanted = np.arange(20) * 5 + 1
    best = Best(wanted, 1)
    for part in np.split(np.random.default_rng(6).permutation(90), [4, 30, 31]):
        for rows in (np.arange(0, 20, 2), np.arange(1, 20, 2)):
            best.add(rows, part, scores[np.ix_(rows, part)])
    for row in range(20):
        want = sorted((-s, i) for i, s in enumerate(scores[row]) if s >= 1)[:wanted[row]]
        assert sorted(zip(-best.scores[best.rows == row], best.ids[best.rows == row])) == want
