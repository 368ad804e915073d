"""Find stretches of text that repeat with a fixed period, such as a looping phrase.

Most texts hold none: only stretches in which every eight words occur again in the
same text are looked at. These are cut into blocks of 8, 16, 32, ... words. A
run with a period between the block's length and twice that holds a block which
occurs again one period later, so each block asks an index where it occurs in the window next to it. These
occurrences form an arithmetic progression, from which at most two periods are
possible; both are tried by extending the match both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import mix, text_slices, window_hashes, words
from tessera.llm.matching import TextIndex
from tessera.llm.repeats import covered, stretches

#: Words of the smallest block. A run must hold three of them.
BLOCK = 8


def _candidates(index: TextIndex, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that a run may have there."""
    for k in range(BLOCK.bit_length() - 1, len(index.names)):
        size = 1 << k
        at = np.arange(0, n - size + 1, size)
        at = at[index.stops[k][at] - index.names[k][at] > 1]
        if size == BLOCK:  # shorter periods: a block is longer than they are, so it next occurs one period later
            count, one, _ = index.occurrences(k, at, at + 1, at + size)
            yield at[count > 0], (one - at)[count > 0]
        count, one, two = index.occurrences(k, at, at + size, at + 2 * size)
        yield at[count > 0], (one - at)[count > 0]
        yield at[count == 2], (two - at)[count == 2]
        # Three or more: the block has a period itself, and lies in a stretch with it. The
        # run's period takes one such stretch to the next, and one end of it at least lies within the run.
        many = count > 2
        at, one, step = at[many], one[many], (two - one)[many]
        for period in (one - index.common_before(one, one + step) - at + index.common_before(at, at + step),
                       one + index.common_after(one, one + step) - at - index.common_after(at, at + step)):
            near = (period >= size) & (period < 2 * size)
            yield at[near], period[near]


def runs(symbols: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All longest stretches of ``least`` or more symbols that hold their smallest period ``times`` times.

    The last symbol must be unique. Returns rows of start, length and period, by start, then period.
    """
    index, n = TextIndex(symbols), len(symbols)
    at, period = (np.concatenate(x) for x in zip(*_candidates(index, n), strict=True))
    start = at - index.common_before(at, at + period)
    length = at + index.common_after(at, at + period) + period - start
    good = length >= np.maximum(least, times * period)
    found = np.unique(np.stack([start, length, period], axis=1)[good], axis=0)
    # Multiples of a run's smallest period give the same stretch.
    found = found[np.concatenate([[True], (np.diff(found[:, :2], axis=0) != 0).any(axis=1)])[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _text_runs(hashes: np.ndarray, bounds: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number, and start, length and period, of all runs in several texts."""
    none = np.empty(0, dtype=np.int64), np.empty((0, 3), dtype=np.int64)
    grams = window_hashes(hashes, BLOCK)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(text[:len(grams)] == text[BLOCK - 1:]) if len(grams) else grams
    # Equal within one text only.
    keys = mix(grams[first] ^ mix(text[first].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = first[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(order) else first
    # One more flag between texts keeps their stretches apart.
    open_words = covered(again + text[again], np.ones(len(again), dtype=np.int64), BLOCK, len(hashes) + len(bounds))
    begin, end = stretches(open_words)
    long = end - begin >= least
    begin, end = begin[long], end[long]
    if not len(begin):
        return none
    sizes = end - begin + 1  # with a symbol of its own at each end
    offset = np.cumsum(sizes) - sizes
    inner = np.arange(sizes.sum()) - np.repeat(offset, sizes)
    close = np.repeat(end - begin, sizes) == inner
    own = text[np.searchsorted(np.arange(len(hashes)) + text, begin)]
    symbols = np.empty(len(inner), dtype=np.int64)
    symbols[~close] = np.unique(hashes[(np.repeat(begin - own, sizes) + inner)[~close]], return_inverse=True)[1]
    symbols[close] = len(hashes) + np.arange(len(begin))
    found = runs(symbols, least, times)
    stretch = np.searchsorted(offset, found[:, 0], "right") - 1
    found[:, 0] += (begin - own - bounds[own])[stretch] - offset[stretch]
    return own[stretch], found


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch], least: int, times: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch, "text"):
            hashes, bounds, spans = words(texts)
            own, found = _text_runs(hashes, bounds, least, times)
            ends = np.searchsorted(own, np.arange(len(texts) + 1))
            kept = []
            for i, text in enumerate(texts):
                if ends[i] == ends[i + 1]:
                    kept.append(b" ".join(text.split()).decode())
                    continue
                start, length, period = found[ends[i]:ends[i + 1]].T
                span = spans[bounds[i]:bounds[i + 1]]
                gone = covered(start + period, length - period, 1, len(span))
                kept.append(" ".join(text[a:b].decode() for a, b in span[~gone].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, len(texts)), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(found[:, c]) for c in range(3)], fields=list(_RUNS.value_type))),
                 pa.array(kept, pa.string())], ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                  times: int = 3) -> DataFrame:
    """Runs of words that repeat with a fixed period, and the texts with each run cut to its first period.

    A run is a stretch of at least ``least`` consecutive words (24 or more) in which
    words one period apart are equal, at least ``times`` (3 or more) periods long, and which can't be
    extended. Its period is the smallest one. Words are separated by ASCII white
    space and compared unchanged.

    Returns id_col, n_words, runs (start, length and period in words, by start,
    then period) and collapsed: the words outside runs and those of each run's first
    period, joined by one blank. A word goes if any run repeats it there. Null, empty and blank texts
    have no words. Every row is judged on its own, so ids may repeat or be null,
    and other columns are not looked at. A text is held whole by one task, with
    about 200 bytes for each word in parts that repeat.
    """
    if least < 3 * BLOCK or times < 3:
        raise ValueError("runs shorter than 24 words or three periods are not found")
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_scan, least=least, times=times),
        f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
