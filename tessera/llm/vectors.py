"""Link near-identical embeddings through a neighbour graph (NN-descent).

Every vector keeps a short list of its nearest neighbours. The lists start from
small random cells of space and are then refined: two neighbours of one vector
are likely neighbours of each other. Links above the threshold give connected
groups. Where a list is full of links it can't show them all, so such vectors are
compared across groups, and links are counted exactly, block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import saved
from tessera.session import join_path

THRESHOLD = 0.98
#: Neighbours per list.
NEIGHBOURS = 8
#: Vectors compared with each other at a time.
CELL = 512
#: Rounds of refinement end when fewer than this share of lists changes.
SETTLED = 0.01
#: Vectors whose true links the audit looks up, and the share of them that must miss none.
AUDITED, LEAST_RECALL = 200, 0.999


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors (double precision) with a digest of the vector as given."""
    for batch in batches:
        rows = []
        for vec_id, label, values in zip(*(batch.column(i) for i in range(3)), strict=True):
            vector = np.array([] if not values.is_valid else values.values.to_numpy(zero_copy_only=False), dtype=np.float64)
            peak = np.abs(vector).max(initial=0)
            unit = None
            if label.is_valid and np.isfinite(peak) and peak > 0:
                vector = vector / peak  # squares of extreme values would overflow or vanish
                unit = (vector / np.linalg.norm(vector)).tobytes()
            group = f"{label.as_py()}/{len(vector)}"
            rows.append({"vec_id": vec_id.as_py(), "group": group, "unit": unit,
                         "digest": unit and hashlib.blake2b(unit + group.encode(), digest_size=16).digest()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("vec_id", pa.int64()), ("group", pa.string()), ("unit", pa.binary()), ("digest", pa.binary())]))


def _units(column) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def _cells(batches: Iterator[pa.RecordBatch], trees: int, seed: int) -> Iterator[pa.RecordBatch]:
    """A cell per vector and tree: the sides of ``bits`` random planes it lies on."""
    for batch in batches:
        for group in set(zip(batch.column("group").to_pylist(), batch.column("bits").to_pylist(), strict=True)):
            part = batch.filter(pc.equal(batch.column("group"), group[0]))
            units, bits = _units(part.column("unit")), group[1]
            planes = np.random.default_rng(seed).standard_normal((trees, 40, units.shape[1]))[:, :bits]
            for tree in range(trees):
                side = (units @ planes[tree].T > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("group"), part.column("unit"),
                     pa.array(np.full(len(part), tree, dtype=np.int32)), pa.array(side, pa.int64())],
                    ["vec_id", "group", "unit", "tree", "side"])


_NEAR = "vec_id long, other long, cosine double"


def _near(ids: np.ndarray, cosine: np.ndarray, keep: np.ndarray) -> pa.Table:
    row, column = np.nonzero(keep)
    return pa.table({"vec_id": ids[row], "other": ids[column], "cosine": cosine[row, column]})


def _compare_cell(cell: pa.Table, count: int) -> pa.Table:
    """Nearest neighbours within one cell."""
    ids, units = cell["vec_id"].to_numpy(), _units(cell["unit"])
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    keep = np.zeros(cosine.shape, dtype=bool)
    best = np.argpartition(-cosine, min(count, len(ids) - 1), axis=1)[:, :count]
    np.put_along_axis(keep, best, True, axis=1)
    np.fill_diagonal(keep, False)
    return _near(ids, cosine, keep)


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector with each other; keep pairs that beat a
    list's last entry. Each row holds one vector's neighbours."""
    for batch in batches:
        parts = []
        for row in batch.column("near"):
            near = row.values
            ids = near.field("vec_id").to_numpy(zero_copy_only=False)
            units = _units(near.field("unit"))
            cosine = units @ units.T
            better = cosine > near.field("last").to_numpy(zero_copy_only=False)[:, None]
            np.fill_diagonal(better, False)
            parts.append(_near(ids, cosine, better))
        if parts:
            yield from pa.concat_tables(parts).combine_chunks().to_batches()


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of each vector."""
    order = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")
    return (pairs.groupBy("vec_id", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count))


def _in_cells(vectors: DataFrame, seed: int) -> DataFrame:
    """Each vector's cells in several random trees: vec_id, group, unit, tree, side."""
    sizes = vectors.groupBy("group").agg(F.count("*").alias("n")).withColumn(
        "bits", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / CELL))).cast("int"))
    bits = sizes.agg(F.max("bits")).first()[0] or 0
    # A plane parts two vectors at the threshold with chance angle / pi.
    together = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    trees = 1 if together == 1 else max(4, math.ceil(math.log(1e-5) / math.log(1 - together)))
    cells = vectors.join(sizes.select("group", "bits"), "group").select("vec_id", "group", "bits", "unit").mapInArrow(
        partial(_cells, trees=trees, seed=seed), "vec_id long, group string, unit binary, tree int, side long")
    return saved(cells, "cells")


def neighbour_lists(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Approximate nearest neighbours: vec_id, other, cosine, place.

    ``vectors`` has vec_id, group and unit; only vectors of one group are compared.
    """
    cells = _in_cells(vectors, seed)
    # Dense cells are dealt out at random; other trees and the refinement join what that parts.
    key = ["group", "tree", "side"]
    full = cells.groupBy(key).agg(F.ceil(F.count("*") / (2 * CELL)).alias("deals"))
    dealt = cells.join(full, key).withColumn("deal", F.pmod(F.xxhash64("vec_id", "tree", F.lit(seed)), "deals"))
    lists = saved(_best(dealt.groupBy(*key, "deal").applyInArrow(
        lambda cell: _compare_cell(cell, count), _NEAR), count), "lists")

    while True:
        last = lists.groupBy("vec_id").agg(F.when(F.count("*") >= count, F.min("cosine")).otherwise(-2.0).alias("last"))
        known = vectors.select("vec_id", "unit").join(last, "vec_id")
        # A vector meets its own list, and the first few that list it.
        order = Window.partitionBy("other").orderBy(F.desc("cosine"), "vec_id")
        back = lists.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= count)
        links = lists.select(F.col("vec_id").alias("hub"), F.col("other").alias("vec_id")).union(
            back.select(F.col("other").alias("hub"), "vec_id")).distinct()
        near = links.join(known, "vec_id").groupBy("hub").agg(
            F.collect_list(F.struct("vec_id", "unit", "last")).alias("near"))
        found = near.select("near").mapInArrow(_introduce, _NEAR)
        better = saved(_best(lists.select("vec_id", "other", "cosine").union(found), count), "lists")
        changed = better.join(lists, ["vec_id", "other"], "left_anti").select("vec_id").distinct().count()
        lists = better
        if changed <= SETTLED * vectors.count():
            return lists


def _link_block(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Each vector's nearest of another component, if they are linked."""
    if not len(left) or not len(right):
        return pa.table({"vec_id": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
    cosine = _units(left["unit"]) @ _units(right["unit"]).T
    cosine[left["component_id"].to_numpy()[:, None] == right["component_id"].to_numpy()] = -2
    best = cosine.argmax(axis=1)
    keep = cosine[np.arange(len(best)), best] >= threshold
    return pa.table({"vec_id": left["vec_id"].to_numpy()[keep], "other": right["vec_id"].to_numpy()[best[keep]]})


def _links_across(cells: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links between vectors of different components that share a cell: vec_id, other.

    A cell is compared in blocks. Large components have blocks of their own, which
    are not compared with each other.
    """
    key = ["group", "tree", "side"]
    cells = cells.join(groups.withColumnRenamed("doc_id", "vec_id"), "vec_id")
    sizes = cells.groupBy(*key, "component_id").agg(F.count("*").alias("own"))
    mixed = sizes.groupBy(key).agg(F.sum("own").alias("all"), F.count("*").alias("components")).filter("components > 1")

    def deal(column: str, size: str) -> Column:
        return F.pmod(F.xxhash64(column), F.ceil(F.col(size) / (2 * CELL)))

    alone = F.when(F.col("own") > 2 * CELL, F.col("component_id"))
    placed = saved(cells.join(sizes.join(mixed, key), [*key, "component_id"]).withColumn("alone", alone).withColumn(
        "block", F.when(F.col("alone").isNull(), F.xxhash64(deal("component_id", "all")))
        .otherwise(F.xxhash64("alone", deal("vec_id", "own"))))
        .select(*key, "block", "alone", "vec_id", "component_id", "unit"), "blocks")
    blocks = placed.select(*key, "block", "alone").distinct()
    pairs = saved(blocks.withColumnsRenamed({"block": "a", "alone": "of_a"}).join(
        blocks.withColumnsRenamed({"block": "b", "alone": "of_b"}), key)
        .filter("a <= b AND coalesce(of_a <> of_b, true)").select(*key, "a", "b"), "pairs")
    columns = [*key, "a", "b", "vec_id", "component_id", "unit"]
    left, right = (placed.withColumnRenamed("block", x).join(pairs, [*key, x])
                   .select(*(F.col(c).alias(c) for c in columns)).groupBy(*key, "a", "b") for x in "ab")
    return left.cogroup(right).applyInArrow(lambda x, y: _link_block(x, y, threshold), "vec_id long, other long")


def _joined(vectors: DataFrame, lists: DataFrame, links: DataFrame, count: int, threshold: float,
            seed: int) -> tuple[DataFrame, DataFrame]:
    """All links known, and the components they give.

    A list full of links can hide others. A link is hidden only if the lists of
    both its ends are full, so those vectors are compared across components
    until no two components are linked any more.
    """
    full = lists.groupBy("vec_id").agg(F.count("*").alias("n"), F.min("cosine").alias("last")).filter(
        (F.col("n") >= count) & (F.col("last") >= threshold))
    cells = _in_cells(vectors.join(full.select("vec_id"), "vec_id", "left_semi"), seed)
    while True:
        groups = connected_components(links)
        more = saved(_links_across(cells, groups, threshold), "links")
        if more.isEmpty():
            return links, groups
        links = links.union(more)


def _count_block(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """How many vectors (copies included) of one block each vector of another links with."""
    ids = left["vec_id"].to_numpy()
    cosine = _units(left["unit"]) @ _units(right["unit"]).T
    linked = (cosine >= threshold) & (ids[:, None] != right["vec_id"].to_numpy())
    return pa.table({"vec_id": ids, "n": linked @ right["copies"].to_numpy()})


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links of each vector inside its group: vec_id, n.

    ``members`` has vec_id, component_id, unit and copies. Large groups are
    compared in blocks, each with all others, so that no task holds a group.
    """
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / (4 * CELL)).alias("blocks"))
    placed = saved(members.join(sizes, "component_id").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = placed.select("component_id", "vec_id", "unit", F.col("block").alias("a"), every.alias("b"))
    right = placed.select("component_id", "vec_id", "unit", "copies", F.col("block").alias("b"), every.alias("a"))
    key = ["component_id", "a", "b"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(
        lambda x, y: _count_block(x, y, threshold) if len(x) and len(y) else
        pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}),
        "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def _true_links(batches: Iterator[pa.RecordBatch], sample: list[tuple[int, str, bytes]],
                threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, ids = np.array(batch.column("group").to_pylist()), batch.column("vec_id").to_numpy()
        for vec_id, group, unit in sample:
            same = np.flatnonzero((groups == group) & (ids != vec_id))
            if len(same):
                cosine = _units(batch.column("unit").take(pa.array(same))) @ np.frombuffer(unit)
                other = ids[same[cosine >= threshold]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(other), vec_id)), pa.array(other)], ["a", "b"])


def _recall(vectors: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of sampled vectors whose true links all lie inside their component.

    Half of the sample are members of different components, so that a large one
    counts no more than others; half are vectors without a known link.
    """
    of = vectors.join(groups.withColumnRenamed("doc_id", "vec_id"), "vec_id", "left")
    member = of.filter("component_id IS NOT NULL").groupBy("component_id").agg(
        F.min(F.struct(F.xxhash64("vec_id"), "vec_id")).alias("least")).select("least.vec_id")
    single = of.filter("component_id IS NULL").select("vec_id")
    chosen = [r.vec_id for part in (member, single)
              for r in part.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED // 2).collect()]
    sample = [tuple(r) for r in vectors.filter(F.col("vec_id").isin(chosen)).select("vec_id", "group", "unit").collect()]
    links = vectors.mapInArrow(partial(_true_links, sample=sample, threshold=threshold), "a long, b long")
    a, b = (groups.select(F.col("doc_id").alias(x), F.col("component_id").alias(f"of_{x}")) for x in "ab")
    missed = links.join(a, "a", "left").join(b, "b", "left").filter("NOT coalesce(of_a = of_b, false)")
    return 1 - missed.select("a").distinct().count() / max(len(sample), 1)


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable) and kept (whether that is the vector
    itself). Vectors that are null, zero or not finite throughout, or have no
    label, link with nothing; neither do vectors of different length. Equal
    vectors stand behind the smallest of their ids. Ids must be unique; other
    columns are not looked at.

    After each build, the true links of a few vectors are looked up in all rows;
    if any were missed, longer lists are built from other cells and add to what is known.
    """
    clean = saved(rows.select(F.col(id_col).cast("long"), label_col, vector_col).mapInArrow(
        _clean, "vec_id long, group string, unit binary, digest binary"), "vectors")
    equal = saved(clean.filter("unit IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    vectors = saved(clean.select("vec_id", "group", "unit").join(
        equal.select(F.col("first").alias("vec_id"), "copies"), "vec_id"), "vectors")
    count, seed, known = NEIGHBOURS, 1, None
    while True:
        lists = neighbour_lists(vectors, count, seed)
        near = lists.filter(F.col("cosine") >= threshold).select("vec_id", "other")
        known, groups = _joined(vectors, lists, known.union(near) if known else near, count, threshold, seed)
        # Products of other shapes round differently; a link at the very threshold doesn't count here.
        if _recall(vectors, groups, threshold + 1e-12) >= LEAST_RECALL:
            break
        count, seed = min(count * 2, CELL), seed + 1

    links = _links_within(vectors.join(groups.withColumnRenamed("doc_id", "vec_id"), "vec_id"), threshold)
    found = (equal.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
             .join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
             .select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    return (clean.select("vec_id", "digest").join(found, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_vectors(spark.read.parquet(join_path(sf_dir, "embeddings.parquet")))
