"""Find passages that occur more than once, without comparing document pairs.

A passage is a window of consecutive units: bytes or words. Every window is
filed under the *seed* that winnowing picks in it (the short run of units with
the smallest hash, the last one in a tie), so equal windows always share a
seed. Neighbouring windows with the same seed form a *run*, and only runs
travel: a hash of the seed, a signature of all text that the run covers, and
its place.

1. ``seed_runs`` reads every document once. Runs repeated inside one batch are
   settled there, so a passage that a third of all documents share sends a few
   rows per batch, not one per document.
2. The runs meet by seed. Equal signatures settle whole runs. Runs that share a
   seed and the text on one side of it, but differ further out, are left over.
3. The caller extends those few around their seed (``pending_runs``) and
   settles them window by window, with its own method.
4. ``with_cuts`` brings all repeated windows back to their documents.

Two rules say what counts as repeated: ``"anywhere"`` (another place in any
document, the same one included) and ``"earlier"`` (a document with a smaller
id). Runs move as packed arrays, one row per batch and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import mix, sliding_min, text_slices, window_hashes
from tessera.session import scratch_path

#: Columns of a run: seed hash, signature, document, first window, distance from
#: there to the seed, number of windows, whether it is known to be repeated, and
#: hashes of the seed with what stands to its left and to its right.
#: Runs with equal signatures count as equal text, so these are long. A seed that
#: meets another by chance only makes work, so 32 bits beside the bucket do.
RUN = {"seed": np.uint32, "sig": np.uint64, "doc": np.int64, "start": np.int32,
       "shift": np.uint8, "size": np.uint8, "known": np.bool_, "left": np.uint16, "right": np.uint16}
_PACKED = "bucket int, settled boolean, " + ", ".join(f"{c} binary" for c in RUN)
_LOW = np.uint64(0xFFFFFFFF)
#: Text whose runs are settled among themselves before they are sent.
SHARED_BYTES = 1 << 23


def _runs(units: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of the windows of several texts; ``doc`` is the text's index."""
    n = len(units) - window + 1
    if n <= 0:
        return {c: np.empty(0, t) for c, t in RUN.items()}
    grams = window_hashes(units, gram)
    # The hash decides, then the later place; the place comes back out of the low half.
    code = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    place = _LOW - (sliding_min(code, window - gram + 1)[:n] & _LOW)
    inside = np.zeros(len(units) + 1, dtype=np.int8)
    long = np.diff(bounds) >= window
    inside[bounds[:-1][long]] = 1
    inside[bounds[1:][long] - window + 1] -= 1
    inside = np.cumsum(inside[:n], dtype=np.int8).astype(bool)
    begins = np.ones(n, dtype=bool)
    begins[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    # A text's last window and the next text's first are never neighbours: window >= 2.
    ends = np.ones(n, dtype=bool)
    ends[:-1] = begins[1:] | ~inside[1:]
    first, last = np.flatnonzero(begins & inside), np.flatnonzero(ends & inside)
    whole = window_hashes(units, window)
    sig = mix(whole[first] * np.uint64(3) + whole[last] * np.uint64(5) + (last - first).astype(np.uint64))
    doc = np.searchsorted(bounds, first, "right") - 1
    seed = place[first].astype(np.int64)
    # A window reaches at least this far beyond its seed on one side.
    half = (window - gram + 1) // 2
    sides = window_hashes(units, gram + half)
    left, right = (sides[np.clip(seed - x, 0, len(sides) - 1)].astype(np.uint16) for x in (half, 0))
    return {"seed": mix(grams[seed]), "sig": sig, "doc": doc, "start": (first - bounds[doc]).astype(np.int32), "shift": (seed - first).astype(np.uint8),
            "size": (last - first + 1).astype(np.uint8), "known": np.zeros(len(first), dtype=bool),
            "left": left, "right": right}


def _settle(runs: dict[str, np.ndarray], rule: str) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Sort runs by seed and signature; say which are repeated as a whole, and
    which still stand for their signature (one of the repeated, or all others)."""
    order = np.lexsort((runs["doc"], runs["sig"], runs["seed"]))
    runs = {c: v[order] for c, v in runs.items()}
    n = len(order)
    new = np.ones(n, dtype=bool)
    new[1:] = (runs["seed"][1:] != runs["seed"][:-1]) | (runs["sig"][1:] != runs["sig"][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    if rule == "earlier":
        hit = runs["doc"] > np.repeat(runs["doc"][first], size)
        return runs, hit, ~hit
    known = np.add.reduceat(runs["known"], first) > 0 if n else np.empty(0, dtype=bool)
    hit = np.repeat((size > 1) | known, size)
    return runs, hit, ~hit | new


def _planes(values: np.ndarray, kind: type) -> bytes:
    """All first bytes, all second bytes, ...: the empty high ones compress to nothing."""
    return np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack(runs: dict[str, np.ndarray], bucket: np.ndarray, settled: bool) -> list[dict]:
    """One row per bucket; documents are stored as steps from the one before."""
    order = np.lexsort((runs["start"], runs["doc"], bucket))
    runs, bucket = {c: v[order] for c, v in runs.items()}, bucket[order]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    steps = np.diff(runs["doc"], prepend=0)
    steps[cuts[:-1]] = runs["doc"][cuts[:-1]]
    runs["doc"] = steps
    return [{"bucket": int(bucket[a]), "settled": settled, **{c: _planes(v[a:b], RUN[c]) for c, v in runs.items()}}
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _unpack(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    columns = {c: [_from_planes(v, t) for v in rows.column(c).to_pylist()] for c, t in RUN.items()}
    columns["doc"] = [np.cumsum(v) for v in columns["doc"]]
    columns["seed"] = [v.astype(np.uint64) | np.uint64(bucket << 32)
                       for v, bucket in zip(columns["seed"], rows.column("bucket").to_pylist(), strict=True)]
    return {c: np.concatenate([np.empty(0, np.uint64 if c == "seed" else t), *columns[c]]) for c, t in RUN.items()}


def _share(parts: list[dict[str, np.ndarray]], rule: str, buckets: int) -> pa.RecordBatch:
    """Settle what these runs tell already, and pack the rest by seed."""
    runs, hit, stands = _settle({c: np.concatenate([p[c] for p in parts]) for c in RUN}, rule)
    # Only their places matter from here on, and zeros compress to nothing.
    done = {c: v[hit] if c in ("doc", "start", "size") else np.zeros(hit.sum(), v.dtype) for c, v in runs.items()}
    rest = {c: v[stands] for c, v in runs.items()} | {"known": hit[stands]}
    rows = _pack(rest, ((rest["seed"] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), False)
    rows += _pack(done, done["doc"] % buckets, True)
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("bucket", pa.int32()), ("settled", pa.bool_()), *((c, pa.binary()) for c in RUN)]))


def _scan(batches: Iterator[pa.RecordBatch], units: Callable, window: int, gram: int, rule: str,
          buckets: int) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, texts in text_slices(batch, batch.schema.names[1]):
            values, bounds = units(texts)[:2]
            part = _runs(values, bounds, window, gram)
            parts.append(part | {"doc": ids[first + part["doc"].astype(np.int64)]})
            size += sum(map(len, texts))
            if size >= SHARED_BYTES:
                yield _share(parts, rule, buckets)
                parts, size = [], 0
    if parts:
        yield _share(parts, rule, buckets)


def _places(runs: dict[str, np.ndarray], pending: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(runs["doc"], pa.int64()), pa.array(runs["start"], pa.int32()),
         pa.array(runs["size"].astype(np.int32)), pa.array(runs["shift"].astype(np.int32)),
         pa.array(runs["seed"].view(np.int64)) if pending else pa.nulls(len(runs["doc"]), pa.int64())],
        ["doc_id", "start", "size", "shift", "seed"])


def _alike(seeds: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Whether a run's surroundings on one side also stand around another place of its seed.
    ``seeds`` numbers the seeds. Chance matches only make work."""
    _, inverse, counts = np.unique(seeds << 16 | side, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _meet(batches: Iterator[pa.RecordBatch], rule: str) -> Iterator[pa.RecordBatch]:
    """Settle what one partition holds of the runs. Its size is that of a shuffle partition."""
    parts = []
    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        yield _places(_unpack(batch.filter(pa.array(settled))), False)
        parts.append(_unpack(batch.filter(pa.array(~settled))))
    if not parts:
        return
    runs, hit, stands = _settle({c: np.concatenate([p[c] for p in parts]) for c in RUN}, rule)
    if not len(hit):
        return
    fresh = hit & ~runs["known"]
    yield _places({c: v[fresh] for c, v in runs.items()}, False)
    # A seed with several signatures: windows of different runs may still be equal.
    new = np.diff(runs["seed"], prepend=~runs["seed"][:1]) != 0
    first = np.flatnonzero(new)
    several = np.repeat(np.minimum.reduceat(runs["sig"], first) != np.maximum.reduceat(runs["sig"], first),
                        np.diff(np.append(first, len(new))))
    left = np.flatnonzero(several & stands)
    seeds = np.cumsum(new)[left]
    left = left[_alike(seeds, runs["left"][left]) | _alike(seeds, runs["right"][left])]
    yield _places({c: v[left] for c, v in runs.items()}, True)


def seed_runs(docs: DataFrame, id_col: str, text_col: str, units: Callable, window: int, gram: int,
              rule: str) -> DataFrame:
    """Places of repeated runs, and of runs still to be settled.

    Returns doc_id, start (first window), size (windows), shift (from the first
    window to the seed) and seed (null where the run is settled: repeated as a whole), as a table written below the
    shared checkpoint folder.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        partial(_scan, units=units, window=window, gram=gram, rule=rule, buckets=4 * parts), _PACKED)
    path = scratch_path(spark, "repeats")
    (packed.repartition(parts, "bucket")
     .mapInArrow(partial(_meet, rule=rule), "doc_id long, start int, size int, shift int, seed long")
     .write.parquet(path))
    return spark.read.parquet(path)


def pending_runs(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every text with its runs still to be settled: doc_id, text, runs (start, size, shift, seed; null if none).

    Texts without runs stay, so that ``with_cuts`` finds the same texts already shuffled.
    """
    runs = (places.filter("seed IS NOT NULL").groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "size", "shift", "seed")).alias("runs")))
    return _texts(docs, id_col, text_col).join(runs, "doc_id", "left")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def with_cuts(docs: DataFrame, places: DataFrame, found: DataFrame, id_col: str,
              text_col: str) -> DataFrame:
    """Every text with its repeated windows: doc_id, text, runs (start, size; null if none)."""
    runs = (places.filter("seed IS NULL").select("doc_id", "start", "size")
            .unionByName(found.select("doc_id", "start", "size"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    return _texts(docs, id_col, text_col).join(runs, "doc_id", "left")


def run_lists(batch: pa.RecordBatch) -> list[tuple[np.ndarray, ...]]:
    """The fields of the ``runs`` column, as one array each per row."""
    column = batch.column("runs")
    fields = [f.to_numpy(zero_copy_only=False) for f in column.flatten().flatten()]
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
    return [tuple(f[a:b] for f in fields) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def covered(starts: np.ndarray, sizes: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which units of a text the given windows cover."""
    edge = np.zeros(length + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + sizes + window - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end index of each unbroken stretch of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]
