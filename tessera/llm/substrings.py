"""Remove bytes that an earlier document already has (suffix-array deduplication).

Texts are cut into shards around shared seeds, each shard gets a
Burrows-Wheeler transform, and the transforms are merged by interleave
refinement (see ``bwt``). Suffixes that stay together for the full length are
the repeated substrings; in each such interval the smallest document id keeps
its copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bwt import build, merge
from tessera.llm.hashing import byte_units, text_slices, window_hashes
from tessera.llm.repeats import covered, pending_runs, run_lists, seed_runs, stretches, with_cuts
from tessera.session import join_path

#: Bytes of a seed.
SEED = 16
#: Symbols of one shard, and shards merged at a time: what a task holds in memory.
SHARD_SYMBOLS, SHARDS = 1 << 17, 8


def _excerpts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes under each run left to settle, and hashes of its seed with half
    of what a window can reach beyond it, to the left and to the right."""
    half = (length - SEED + 1) // 2
    for batch in batches:
        batch = batch.filter(batch.column("runs").is_valid())
        runs = run_lists(batch)
        ids = batch.column("doc_id").to_numpy()
        parts: list[pa.RecordBatch] = []
        for first, texts in text_slices(batch, "text"):
            units, bounds = byte_units(texts)
            wide = window_hashes(units, SEED + half).view(np.int64)
            own = runs[first:first + len(texts)]
            count = [len(r[0]) for r in own]
            starts, sizes, shifts, seeds = (np.concatenate(x) for x in zip(*own, strict=True))
            base = np.repeat(bounds[:-1], count) + starts
            data = b"".join(texts)
            left, right = (np.clip(base + shifts - x, 0, len(wide) - 1) for x in (half, 0))
            parts.append(pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[first:first + len(texts)], count)), pa.array(starts, pa.int32()),
                 pa.array(seeds.astype(np.int64)), pa.array(wide[left]), pa.array(wide[right]),
                 pa.array([data[a:a + n + length - 1] for a, n in zip(base.tolist(), sizes.tolist(), strict=True)],
                          pa.binary())], ["doc_id", "start", "seed", "left", "right", "excerpt"]))
        yield from parts


def _repeated(docs: np.ndarray, excerpts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the excerpts that a smaller document also has: excerpt, offset.

    Symbols are pairs of bytes, so that one round of merging adds two bytes.
    An excerpt gives two strings: the pairs from its first byte on, and those
    from its second.
    """
    sizes = np.array([len(e) for e in excerpts])
    stops = np.cumsum(sizes + 1)  # an excerpt of n bytes has n - 1 pairs and two terminators
    data = np.frombuffer(b"".join(excerpts), dtype=np.uint8).astype(np.uint16)
    owner = np.repeat(np.arange(len(excerpts)), sizes)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    odd = offset & 1
    slot = (stops - sizes - 1)[owner] + odd * (sizes // 2 + 1)[owner] + offset // 2
    pair = offset < sizes[owner] - 1
    symbols = np.zeros(stops[-1], dtype=np.uint16)
    symbols[slot[pair]] = data[:-1][pair[:-1]] * 256 + data[1:][pair[:-1]]
    origin = np.full(stops[-1], -1, dtype=np.int64)
    whole = offset <= sizes[owner] - length
    origin[slot[whole]] = np.flatnonzero(whole)
    ends = np.sort(np.concatenate([stops - sizes - 1 + sizes // 2, stops - 1]))

    cuts = np.unique(np.searchsorted(stops, np.arange(0, stops[-1], SHARD_SYMBOLS)))
    edges = np.unique([0, *stops[cuts[cuts < len(stops)]], stops[-1]])
    shards = [build(symbols[a:b], ends[(ends >= a) & (ends < b)] - a)
              for a, b in zip(edges[:-1], edges[1:], strict=True)]
    source, place, block = merge(shards, length // 2)
    at = origin[place + edges[source]]
    at, block = at[at >= 0], block[at >= 0]
    doc = docs[owner[at]]
    first = np.flatnonzero(np.diff(block, prepend=-1))
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(at))))
    at = at[doc > least]
    return owner[at], offset[at]


def _recurs(keys: pa.ChunkedArray) -> np.ndarray:
    _, inverse, counts = np.unique(keys.to_numpy(), return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the shards of whole seed groups; rows come sorted by seed."""

    def flush(rows: pa.Table) -> pa.RecordBatch:
        # A window takes in at least one of the two halves around its seed.
        rows = rows.filter(pa.array(_recurs(rows["left"]) | _recurs(rows["right"])))
        docs, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        owner, offset = _repeated(docs, rows["excerpt"].to_pylist(), length) if len(docs) else (docs, starts)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[owner]), pa.array((starts[owner] + offset).astype(np.int32)),
             pa.array(np.ones(len(owner), dtype=np.int32))], ["doc_id", "start", "size"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < SHARD_SYMBOLS * SHARDS:
            continue
        rows = pa.Table.from_batches(held)
        seeds = rows["seed"].to_numpy()
        whole = int(np.searchsorted(seeds, seeds[-1]))  # the last seed may go on
        if whole:
            yield flush(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield flush(pa.Table.from_batches(held))


_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = run_lists(batch)
        ids = batch.column("doc_id").to_pylist()
        for first, texts in text_slices(batch, "text"):
            rows = []
            for i, text in enumerate(texts, first):
                cuts = np.stack(stretches(covered(*runs[i], length, len(text))), 1).tolist() if len(runs[i][0]) else []
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                rows.append({"doc_id": ids[i], "n_bytes": len(text),
                             "kept": b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]),
                             "spans": [{"start": a, "end": b} for a, b in cuts]})
            yield pa.RecordBatch.from_pylist(rows, schema=_CUT)


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               length: int = 50) -> DataFrame:
    """Cut every byte covered by a ``length`` bytes long string that also starts
    in a document with a smaller id.

    Texts count as UTF-8 bytes and strings never cross documents. They are
    judged on the texts as given, so chains of copies all go back to the first.
    ``length`` must be even, at least 34 and at most 200.

    Returns one row per document: doc_id, n_bytes, kept (the remaining bytes,
    which can end inside a character) and spans (removed byte ranges, longest
    possible). Null counts as an empty text, and texts shorter than ``length``
    stay. Other columns of ``docs`` are not looked at. Ids must be unique.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = seed_runs(docs, id_col, text_col, byte_units, length, SEED, "earlier")
    found = (pending_runs(docs, places, id_col, text_col)
             .mapInArrow(partial(_excerpts, length=length),
                         "doc_id long, start int, seed long, left long, right long, excerpt binary")
             .repartition(parts, "seed").sortWithinPartitions("seed")
             .mapInArrow(partial(_settle, length=length), "doc_id long, start int, size int"))
    return with_cuts(docs, places, found, id_col, text_col).mapInArrow(
        partial(_cut, length=length),
        "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes kept and removed per document, with a digest of the kept bytes."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
