"""Burrows-Wheeler transforms of string shards, merged by interleave refinement.

Each shard sorts its own suffixes once. Merging never compares suffixes again:
it starts from "all of shard 0, then all of shard 1, ..." and refines that
interleave one symbol at a time. Reading the shards' transforms in the present
order and dealing the entries out by symbol sorts all suffixes by one symbol
more. Entries that are still in one block after ``depth`` rounds have a common
prefix of ``depth`` symbols.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Shard(NamedTuple):
    """Sorted suffixes of some strings. Every string ends in a terminator that
    sorts before all symbols, in the order of the strings."""

    order: np.ndarray  #: places of the suffixes, in sorted order
    before: np.ndarray  #: the symbol before each suffix (the transform)
    opens: np.ndarray  #: whether a suffix is a whole string, with no symbol before it
    strings: int


def build(symbols: np.ndarray, ends: np.ndarray) -> Shard:
    """Sort the suffixes of strings by rank doubling.

    ``symbols`` (uint16) holds all strings; ``ends`` are the places of their
    terminators, whose own values don't count.
    """
    n, m = len(symbols), len(ends)
    rank = symbols.astype(np.int64) + m
    rank[ends] = np.arange(m)
    size = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-size] = rank[size:]
        key = (rank << 32) | after
        order = np.argsort(key)
        key = key[order]
        new = np.zeros(n, dtype=np.int64)
        new[1:] = key[1:] != key[:-1]
        new = np.cumsum(new)
        rank[order] = new
        size *= 2
        if new[-1] == n - 1 or size >= n:
            break
    opens = np.zeros(n, dtype=bool)
    opens[np.concatenate([[0], ends[:-1] + 1])] = True
    return Shard(order, symbols[order - 1], opens[order], m)


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interleave shards until suffixes are sorted by their first ``depth`` symbols.

    Returns, in merged order, each suffix's shard, its place there, and the
    number of its block. Suffixes of one block have ``depth`` symbols in common.
    """
    kind = np.uint8 if len(shards) < 256 else np.uint16
    source = np.repeat(np.arange(len(shards), dtype=kind), [len(s.order) for s in shards])
    ends = np.repeat(np.arange(len(shards), dtype=kind), [s.strings for s in shards])
    before = np.concatenate([s.before for s in shards])
    opens = np.concatenate([s.opens for s in shards])
    block = np.zeros(len(source), dtype=np.int32)
    for _ in range(depth):
        slots = np.argsort(source, kind="stable")
        symbol, first = np.empty_like(before), np.empty_like(opens)
        symbol[slots], first[slots] = before, opens
        inner = np.flatnonzero(~first)
        symbol = symbol[inner]
        dealt = np.argsort(symbol, kind="stable")
        symbol, inner = symbol[dealt], inner[dealt]
        block = block[inner]
        new = np.ones(len(source), dtype=bool)
        new[len(ends) + 1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(new, dtype=np.int32)
        source = np.concatenate([ends, source[inner]])
    place = np.empty(len(source), dtype=np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate([s.order for s in shards])
    return source, place, block
