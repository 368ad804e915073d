"""The best-scored partners of many rows, where every row may meet every other one.

Rows lie in blocks. Each two blocks meet in one task at a time, so no list of pairs is ever stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs of entries that are multiplied in one go.
SLICE = 4_000_000
#: How many products of a matrix multiplication take as long as one product of two looked-up entries.
DENSE = 500


class Best:
    """The ``wanted[i]`` best partners of each row i of a block, of those that score at least ``least``.

    Equal scores go to the smaller id.
    """

    def __init__(self, wanted: np.ndarray, least: float = -np.inf):
        self.wanted, self.least, self.bar = wanted, least, np.full(len(wanted), least)
        self.rows, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``: a line for each of ``rows`` and a column for each of ``ids``."""
        columns = len(ids)
        new = np.flatnonzero((self.bar[rows] == self.least) & (self.wanted[rows] <= columns))
        if len(new):  # the scores themselves show what is surely too low
            last = np.sort(scores[new], axis=1)[np.arange(len(new)), columns - self.wanted[rows[new]]]
            self.bar[rows[new]] = np.maximum(last, self.least)
        lines, hits = np.divmod(np.flatnonzero(scores >= self.bar[rows].astype(scores.dtype)[:, None]), columns)
        if not len(hits):
            return
        found = np.concatenate([self.rows, rows[lines]])
        ids, scores = np.concatenate([self.ids, ids[hits]]), np.concatenate([self.scores, scores[lines, hits]])
        order = np.lexsort((ids, -scores, found))
        found = found[order]
        rank = np.arange(1, len(found) + 1) - np.searchsorted(found, found)
        kept = order[rank <= self.wanted[found]]
        last = order[rank == self.wanted[found]]
        found[order] = found.copy()
        self.bar[found[last]] = scores[last]
        self.rows, self.ids, self.scores = found[kept], ids[kept], scores[kept]


def best_partners(blocks: DataFrame, others: DataFrame, start: Callable, meet: Callable) -> DataFrame:
    """The best partners of the rows in ``blocks`` among those in ``others``: columns id, other_id and score.

    Each row of either table is a block: its number ``block`` and its ``rows``, an array of structs. ``start`` turns
    a block's rows into their ids, a ``Best`` and what else ``meet`` needs. ``meet`` gets these three and the rows of another
    block, and adds their scores. Each partition of ``others`` gives its own best partners, so several give more than wanted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            block, rows, other_rows = batch.columns
            for i in range(batch.num_rows):
                if block[i].as_py() != current:
                    if state:
                        yield _listed(*state)
                    current, state = block[i].as_py(), start(rows[i].values)
                meet(*state, other_rows[i].values)
        if state:
            yield _listed(*state)

    pairs = blocks.select("block", "rows").join(others.select(F.col("rows").alias("other_rows")).hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(run, "id long, other_id long, score double")


def _listed(ids: np.ndarray, best: Best, _) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[best.rows].astype(np.int64)), pa.array(best.ids.astype(np.int64)),
                                       pa.array(best.scores.astype(np.float64))], ["id", "other_id", "score"])


def dealt(rows: DataFrame, key: str, blocks: int) -> DataFrame:
    """``rows`` with the number of their ``block``, by the hash of ``key``. A block's rows lie together."""
    return rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).repartition(blocks, "block")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Each ``block`` as one row: its number and its sorted ``rows``."""
    row = F.struct(*(c for c in rows.columns if c != "block"))
    return rows.groupBy("block").agg(F.sort_array(F.collect_list(row)).alias("rows"))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Sparse:
    """Lines of a sparse matrix: the entries' ``keys`` (columns, in ascending order), ``lines`` and ``weights``."""

    def __init__(self, keys: np.ndarray, lines: np.ndarray, weights: np.ndarray, size: int):
        self.lines, self.weights, self.size = lines, weights, size
        self.starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        self.keys, self.counts = keys[self.starts], np.diff(self.starts, append=len(keys))

    def dense(self, at: np.ndarray) -> np.ndarray:
        """The columns at these places, each as a line of numbers."""
        out = np.zeros((len(at), self.size))
        entries = _ranges(self.starts[at], self.counts[at])
        out[np.repeat(np.arange(len(at)), self.counts[at]), self.lines[entries]] = self.weights[entries]
        return out

    def products(self, other: Sparse) -> np.ndarray:
        """The scalar product of every line with every line of ``other``."""
        _, mine, theirs = np.intersect1d(self.keys, other.keys, assume_unique=True, return_indices=True)
        often = DENSE * self.counts[mine] * other.counts[theirs] > self.size * other.size
        out = self.dense(mine[often]).T @ other.dense(theirs[often])
        mine, theirs = mine[~often], theirs[~often]
        entries = _ranges(self.starts[mine], self.counts[mine])
        starts, counts = (np.repeat(x[theirs], self.counts[mine]) for x in (other.starts, other.counts))
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // SLICE)) + 1
        for part in np.split(np.arange(len(entries)), cuts):
            a, b = np.repeat(entries[part], counts[part]), _ranges(starts[part], counts[part])
            out += np.bincount(self.lines[a] * other.size + other.lines[b], self.weights[a] * other.weights[b],
                               out.size).reshape(out.shape)
        return out
