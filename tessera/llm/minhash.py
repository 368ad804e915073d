"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles. Their hashes are dealt into
256 buckets; each bucket keeps only the leading-zero count and ten mantissa
bits of its smallest hash, 16 bits in all. Documents that agree in a whole band
of registers are candidates. An estimate from the registers, corrected for
chance collisions, drops the hopeless ones; the rest are compared by their full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import mix, text_slices, window_hashes, words
from tessera.llm.tables import rows_of, saved
from tessera.session import join_path

SHINGLE = 5
#: A pair is linked when 100 * common shingles >= PERCENT * all shingles of both.
PERCENT = 75
BUCKETS, MANTISSA = 256, 10
#: Registers per band. 51 bands of five miss a pair at similarity 0.75 once in a million.
BAND = 5
#: Sets of up to this many shingles are compared as a whole where members of several groups share a band.
SMALL = 256
#: Members of a band that are compared with each other at a time.
CELL = 2048
_EMPTY = 0xFFFF
#: Chance that two registers with different smallest hashes agree: same
#: leading-zero count (1/3) and same mantissa.
_COLLISION = 2.0 ** -MANTISSA / 3
#: For each register, the order in which it borrows from others when its bucket is empty.
_BORROW = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64).reshape(BUCKETS, BUCKETS)), axis=0)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text (A-Z lower-cased). Up to four
    words count as one shingle; without words the set is empty."""
    hashes, bounds, _ = words([t.lower() for t in texts])
    grams = window_hashes(hashes, SHINGLE)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(grams[a:b - SHINGLE + 1]))
        else:
            out.append(mix(window_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, one row per set. Empty buckets borrow from others
    in a fixed order, so that small sets are comparable too."""
    out = np.full((len(sets), BUCKETS), _EMPTY, dtype=np.uint16)
    hashes = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    cell = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * BUCKETS + (hashes >> np.uint64(56)).astype(int)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted: the smallest of each bucket
    rest = (hashes[first] << np.uint64(8)) >> np.uint64(11)
    share, bits = np.frexp(rest.astype(np.float64))
    mantissa = np.maximum((share * 2 - 1) * (1 << MANTISSA), 0).astype(np.uint16)
    out.reshape(-1)[cell[first]] = ((53 - bits) << MANTISSA).astype(np.uint16) + mantissa
    row, column = np.nonzero((out == _EMPTY) & np.array([len(s) > 0 for s in sets])[:, None])
    own = out.copy()
    for turn in range(BUCKETS):
        if not len(row):
            break
        value = own[row, _BORROW[turn, column]]
        found = value != _EMPTY
        out[row[found], column[found]] = value[found]
        row, column = row[~found], column[~found]
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch, batch.schema.names[1]):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                ["doc_id", "n_shingles", "digest", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = BUCKETS // BAND
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype=np.uint16)
        rows = rows.reshape(-1, BUCKETS)[:, :count * BAND].reshape(-1, count, BAND).astype(np.uint64)
        key = np.broadcast_to(np.arange(count, dtype=np.uint64), rows.shape[:2])
        for i in range(BAND):
            key = mix(key * np.uint64(0x10001) + rows[:, :, i])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.reshape(-1).view(np.int64)),
             pa.array(np.repeat(batch.column("doc_id").to_numpy(), count))], ["band", "doc_id"])


def _promising(same: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the share of equal registers leaves a similarity at the threshold
    within four standard errors; ``left`` and ``right`` are the sizes of the sets."""
    jaccard = (same - _COLLISION) / (1 - _COLLISION)
    aim, least = PERCENT / 100, np.minimum(left, right)
    near = jaccard >= aim - 4 * np.sqrt(aim * (1 - aim) / np.minimum(least, BUCKETS))
    return near & (100 * least >= PERCENT * np.maximum(left, right))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What `_apart` compares: short hashes of all shingles of a small set, registers of others.

    Sets close to the limit have both: they can be linked to sets on either side of it.
    """
    for batch in batches:
        for first, texts in text_slices(batch, "text"):
            part = batch.slice(first, len(texts))
            sets = shingle_sets(texts)
            small = [(s >> np.uint64(32)).astype(np.uint32).tobytes() if len(s) <= SMALL else None for s in sets]
            large = [r if 100 * len(s) > PERCENT * SMALL else None
                     for r, s in zip(part.column("registers").to_pylist(), sets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_shingles"), pa.array(small, pa.binary()),
                 pa.array(large, pa.binary())], ["doc_id", "n_shingles", "hashes", "registers"])


def _common(hashes: list[bytes], probes: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """Common shingles of each probe with each base; both are row numbers of ``hashes``."""
    row = np.repeat(np.arange(len(hashes)), [len(h) // 4 for h in hashes])
    _, column, times = np.unique(np.frombuffer(b"".join(hashes), dtype=np.uint32), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.cumsum(np.diff(column[order], prepend=column[order][:1]) > 0)
    out = np.zeros((len(probes), len(bases)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, CELL):
        a, b = np.searchsorted(column, [first, first + CELL])
        width = int(column[b - 1]) - first + 1
        held = np.bincount(row[a:b] * width + column[a:b] - first, minlength=len(hashes) * width)
        held = held.reshape(-1, width).astype(np.float32)
        out += held[probes] @ held[bases].T
    return out


def _forest(left: np.ndarray, right: np.ndarray, score: np.ndarray) -> list[int]:
    """Numbers of the pairs that join all groups which any pair joins, best scores first."""
    order = np.argsort(-score, kind="stable")
    _, first = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)])[:, order], axis=1, return_index=True)
    root: dict[int, int] = {}

    def find(group: int) -> int:
        while (up := root.get(group, group)) != group:
            root[group] = group = root.get(up, up)
        return group

    out = []
    for k in order[np.sort(first)].tolist():
        a, b = find(int(left[k])), find(int(right[k]))
        if a != b:
            root[a] = b
            out.append(k)
    return out


def _apart(batches: Iterator[pa.RecordBatch], forest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups that look similar enough, within each cell; rows come sorted by cell.

    Each row marked as probe is compared with each row marked as base. Small
    sets are compared as a whole, others by their registers. With ``forest``,
    only as many pairs are returned as it takes to join their groups.
    """
    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cells = rows["cell"].to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)), len(cells))
        ids, groups, sizes, probe, base = (
            rows[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "probe", "base"))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            for column in ("hashes", "registers"):
                codes = rows[column].slice(a, b - a).to_pylist()
                known = np.array([c is not None for c in codes])
                x, y = np.flatnonzero(known & probe[a:b]), np.flatnonzero(known & base[a:b])
                if not len(x) or not len(np.unique(groups[a:b][known])) > 1:
                    continue
                left, right = sizes[a:b][x][:, None], sizes[a:b][y][None]
                if column == "hashes":
                    common = _common([c or b"" for c in codes], x, y)
                    score = common / (left + right - common)
                    good = 100 * common >= PERCENT * (left + right - common)
                else:
                    marks = np.frombuffer(b"".join(c or bytes(2 * BUCKETS) for c in codes), dtype=np.uint16)
                    marks = marks.reshape(-1, BUCKETS)
                    step = max(1, (1 << 17) // len(y))
                    score = np.concatenate([(marks[x[i:i + step]][:, None] == marks[y][None]).mean(axis=2, dtype=np.float32)
                                            for i in range(0, len(x), step)])
                    good = _promising(score, left, right) & (np.maximum(left, right) > SMALL)
                i, j = np.nonzero(good & (groups[a:b][x][:, None] != groups[a:b][y][None]))
                if forest and len(i):
                    few = _forest(groups[a:b][x[i]], groups[a:b][y[j]], score[i, j])
                    i, j = i[few], j[few]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][x[i]]), pa.array(ids[a:b][y[j]])], ["x", "y"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        whole = int(np.flatnonzero(rows["cell"].to_numpy() == batch.column("cell")[-1].as_py())[0])  # the last cell may go on
        if whole:
            yield from pairs(rows.slice(0, whole))
        held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield from pairs(pa.Table.from_batches(held))


def _cells(members: DataFrame) -> DataFrame:
    """Deal the members of each band into cells of bounded size.

    In every band, members outside its largest group (probes) meet all members
    (bases). Both are cut into blocks, and each block of probes meets each block
    of bases in one cell, so no task has to hold a whole band.
    """
    groups = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = groups.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).select(
        "band", F.col("main.component").alias("main"), F.ceil(F.col("n") / CELL).alias("bases"),
        F.ceil((F.col("n") - F.col("main.n")) / CELL).alias("probes"))
    return (members.join(bands, "band")
            .withColumns({"outside": F.expr("component <> main"),
                          "i": F.expr("pmod(xxhash64(doc_id), bases)"), "j": F.expr("pmod(xxhash64(doc_id), probes)")})
            .withColumn("at", F.explode(F.expr("""array_union(
                transform(sequence(0L, probes - 1), c -> struct(i AS i, c AS j)),
                if(outside, transform(sequence(0L, bases - 1), c -> struct(c AS i, j AS j)), array()))""")))
            .select(F.xxhash64("band", "at.i", "at.j").alias("cell"), "doc_id", "component",
                    F.expr("outside AND at.j = j").alias("probe"), F.expr("at.i = i").alias("base")))


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that can still be similar enough by their registers."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
                       for c in ("left_registers", "right_registers"))
        keep = _promising((left == right).mean(axis=1), batch.column("left_n_shingles").to_numpy(),
                          batch.column("right_n_shingles").to_numpy())
        yield batch.filter(pa.array(keep)).select(["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = np.zeros(len(batch), dtype=bool)
        size = 256
        for at in range(0, len(batch), size):
            part = batch.slice(at, size)
            left, right = (shingle_sets([t.encode() for t in part.column(c).to_pylist()])
                           for c in ("left_text", "right_text"))
            for i, (x, y) in enumerate(zip(left, right, strict=True)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep[at + i] = 100 * common >= PERCENT * (len(x) + len(y) - common)
        yield batch.filter(pa.array(keep)).select(["a", "b"])


def _verified(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) that are near duplicates; ``known`` has text and registers of each document."""
    def side(name: str, *columns: str) -> DataFrame:
        return known.select(F.col("doc_id").alias("a" if name == "left" else "b"),
                            *(F.col(c).alias(f"{name}_{c}") for c in columns))

    hopeful = (pairs.join(side("left", "registers", "n_shingles"), "a")
               .join(side("right", "registers", "n_shingles"), "b")
               .mapInArrow(_hopeful, "a long, b long"))
    return (hopeful.join(side("left", "text"), "a").join(side("right", "text"), "b")
            .mapInArrow(_linked, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets overlap by three quarters or more.

    Returns one row per document: doc_id, n_shingles, component_id (smallest id
    reachable over links) and kept (whether that is the document itself).
    Documents without words (null, empty or blank) have no shingles and stay
    alone. Other columns of ``docs`` are not looked at. Ids must be unique.

    Documents with equal sets stand behind their smallest id. Inside a band,
    each is first compared with one hub; only members of still separate groups
    are compared further, in cells of bounded size that give back links between
    groups, so a large group of copies never makes all of its pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, registers binary"), "sketches")
    equal = saved(sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "equal")
    bands = (rows_of(sketches.select("doc_id", "registers"), equal.select(F.col("first").alias("doc_id")))
             .mapInArrow(_bands, "band long, doc_id long"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = saved(bands.join(shared, "band"), "bands")
    ids = saved(members.select("doc_id").distinct(), "candidates")
    known = saved(rows_of(texts, ids).join(rows_of(sketches.drop("digest"), ids), "doc_id"), "candidates")

    # The hub of a band is the member that shares the most bands with others: the
    # original among its copies, as a rule. All members are compared with it.
    degree = members.groupBy("doc_id").agg(F.sum("size").alias("degree"))
    hubs = members.join(degree, "doc_id").groupBy("band").agg(
        F.max(F.struct("degree", (-F.col("doc_id")).alias("id"))).alias("hub"))
    members = saved(members.join(hubs, "band").select("band", "doc_id", (-F.col("hub.id")).alias("hub"))
                    .filter("doc_id <> hub"), "bands")
    pairs = members.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    links = saved(_verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                            known), "links")
    groups = connected_components(links)

    # What is left are bands with members of several groups. First only as many
    # pairs as could join these groups are verified; if some fail, all others are.
    for forest in (True, False):
        placed = members.select("band", "doc_id").join(groups, "doc_id", "left").select(
            "band", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
        split = placed.groupBy("band").agg(F.min("component").alias("p"), F.max("component").alias("q"))
        members = saved(placed.join(split.filter("p < q").select("band"), "band"), "bands")
        left = saved(members.select("doc_id").distinct(), "candidates")
        codes = saved(rows_of(known, left).select("doc_id", "n_shingles", "text", "registers").mapInArrow(
            _codes, "doc_id long, n_shingles long, hashes binary, registers binary"), "codes")
        pairs = (_cells(members).join(codes, "doc_id").repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(partial(_apart, forest=forest), "x long, y long"))
        pairs = saved(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "pairs")
        found = saved(_verified(pairs, known), "links")
        n_pairs, n_found = pairs.count(), found.count()
        if n_found:
            links = links.union(found)
            groups = connected_components(links)
        if n_found == n_pairs:
            break

    found = equal.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "digest", F.coalesce("component_id", "first").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0, digest, null)").alias("digest"))
            .join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(join_path(sf_dir, "documents.parquet")))
