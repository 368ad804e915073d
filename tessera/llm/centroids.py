"""Group vectors around centroids (k-means in exact whole numbers).

The first rounds read every vector, as the centroids still travel far. Then the
vectors are written once with their distance to every centroid. From there on a
round only reads the vectors whose nearest centroid is in doubt: a group's
vectors lie in a sphere, and plane geometry tells how much nearer a moved
centroid can have come to any point of that sphere. This is less than the way it
moved, unless it moved straight towards the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.session import join_path

#: Rounds that read all vectors before their distances are written.
OPENING_ROUNDS = 3
#: Scaled components stay below this, so that squared distances of up to 64 components fit into 64 bits.
LARGEST = 1 << 27
#: Allowance for rounding in distances and bounds.
ROUNDING = 1e-9


class Anchor(NamedTuple):
    """Vectors with their distances to the centroids of one moment."""

    rows: DataFrame  #: id, point, cluster, gap (to the second nearest centroid), distances
    centres: np.ndarray
    totals: np.ndarray  #: per cluster the sum of its points, then their number
    radii: np.ndarray


def grid_points(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """Usable vectors as whole numbers: id, point (floor of ``scale`` times each component)."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * F.lit(float(scale)))
    usable = (F.size(vector_col) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.filter(usable).select(
        F.col(id_col).alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("point"))


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    out = np.empty((len(points), len(centres)), dtype=np.int64)
    for j, centre in enumerate(centres):
        away = points - centre
        np.einsum("ij,ij->i", away, away, out=out[:, j])
    return out


def _moves(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each point to its nearest centroid's total, and take it out of the cluster it was in."""
    totals = np.zeros((len(centres), centres.shape[1] + 1), dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            points = np.pad(_points(batch), ((0, 0), (0, 1)), constant_values=1)
            np.add.at(totals, _squares(points[:, :-1], centres).argmin(1), points)
            if "cluster" in batch.schema.names:
                np.subtract.at(totals, batch.column("cluster").to_numpy(), points)
    cluster, slot = np.nonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(slot), pa.array(totals[cluster, slot])],
                                     ["cluster", "slot", "total"])


def _sum_moves(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Totals over all tasks. A task sends at most one row per centroid and component."""
    moves = rows.mapInArrow(partial(_moves, centres=centres), "cluster long, slot long, total long")
    out = np.zeros((len(centres), centres.shape[1] + 1), dtype=np.int64)
    for row in moves.groupBy("cluster", "slot").agg(F.sum("total").alias("total")).collect():
        out[row.cluster, row.slot] = row.total
    return out


def _measured(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = np.sqrt(_squares(_points(batch), centres))
        nearest = np.sort(distances, axis=1)
        gap = nearest[:, 1] - nearest[:, 0] if len(centres) > 1 else np.full(len(nearest), np.inf)
        ends = np.arange(len(distances) + 1, dtype=np.int32) * len(centres)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(distances.argmin(1).astype(np.int32)), pa.array(gap),
             pa.ListArray.from_arrays(ends, distances.ravel())], ["id", "point", "cluster", "gap", "distances"])


def _drop_anchor(points: DataFrame, centres: np.ndarray) -> Anchor:
    """Write all points with their distances, those in most doubt first, so that later rounds skip the rest of a file."""
    kind = points.schema["id"].dataType.simpleString()
    rows = saved(points.mapInArrow(
        partial(_measured, centres=centres), f"id {kind}, point array<int>, cluster int, gap double, distances array<double>")
        .sortWithinPartitions("cluster", "gap"), "centroids")
    radii = np.zeros(len(centres))
    for row in rows.groupBy("cluster").agg(F.max(F.get("distances", F.col("cluster"))).alias("radius")).collect():
        radii[row.cluster] = row.radius
    return Anchor(rows, centres, _sum_moves(rows.select("point"), centres), radii)


def loosening(sphere: np.ndarray, radius: float, before: np.ndarray, after: np.ndarray) -> float:
    """The most by which a centroid that moved can have come nearer to any point of a sphere.

    Points that came nearer by more than d lie within a branch of a hyperbola
    whose foci are the centroid's two places, so within its asymptotes: a cone from the
    point half-way, as wide as the angle whose cosine is d / (way moved). The widest
    d is that of the cone which just touches the sphere.
    """
    way = after - before
    moved = float(np.linalg.norm(way))
    aside = sphere - (before + after) / 2
    distance = float(np.linalg.norm(aside))
    if moved == 0 or distance <= radius:
        return moved
    angle = np.arccos(np.clip(aside @ way / (distance * moved), -1, 1)) - np.arcsin(radius / distance)
    return moved * max(0.0, float(np.cos(max(angle, 0.0))))


def _in_doubt(anchor: Anchor, centres: np.ndarray) -> Column:
    """Whether another centroid may now be the nearest, or as near."""
    k = range(len(centres))
    old, new = anchor.centres.astype(float), centres.astype(float)
    away = np.linalg.norm(new - old, axis=1)
    # What a point of cluster a may have lost of its lead over centroid j.
    lost = [[float(away[a] + loosening(old[a], anchor.radii[a], old[j], new[j])) if a != j else -1.0 for j in k] for a in k]
    slack = ROUNDING * float(1 + anchor.radii.max() + np.abs(old).max() * len(old[0]))
    # Simple enough to reach the files, where it skips row groups that no centroid came near.
    near = F.lit(False)
    for a in k:
        near = near | ((F.col("cluster") == a) & (F.col("gap") <= max(lost[a]) + slack))
    own = F.get("distances", F.col("cluster"))
    lead = F.zip_with("distances", F.get(F.lit(lost), F.col("cluster")),
                      lambda other, loss: (loss >= 0) & (other - own <= loss + slack))
    return near & F.exists(lead, lambda doubt: doubt)


def _nearest(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        squares = _squares(_points(batch), centres)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(squares.argmin(1).astype(np.int32)),
                                          pa.array(squares.min(1, initial=np.iinfo(np.int64).max))], ["id", "cluster", "distance"])


def _moved_to(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Means rounded down; a centroid without points stays."""
    filled = totals[:, -1:] > 0
    return np.where(filled, totals[:, :-1] // np.where(filled, totals[:, -1:], 1), centres)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids.

    A component x counts as the whole number floor(``scale`` * x), and all results
    are exact. The first centroids are the vectors whose SHA-256 of
    ``<seed>:<id>`` is smallest. A round assigns every vector (ties: the smaller
    centroid number) and moves each centroid to its vectors' mean, rounded down.

    Vectors that are null, have another number of components than ``size`` (at most
    64), or hold one that is null, not finite or beyond 2**27 when scaled, give no row. Repeated
    rows and ids count as vectors of their own, and those without an id are never
    first centroids unless there are too few others. With fewer vectors than ``clusters`` each starts a
    centroid. Other columns are not looked at.

    Returns id_col, cluster, distance (squared), centroid (of that cluster),
    cluster_inertia and inertia (distances summed over the cluster and over all).
    """
    points = grid_points(vectors, id_col, vector_col, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    centres = np.array([row.point for row in first], dtype=np.int64).reshape(len(first), size)
    anchor = None
    for done in range(rounds if first else 0):
        if done < OPENING_ROUNDS:
            centres = _moved_to(centres, _sum_moves(points.select("point"), centres))
            continue
        anchor = anchor or _drop_anchor(points, centres)
        doubtful = anchor.rows.filter(_in_doubt(anchor, centres)).select("point", "cluster")
        centres = _moved_to(centres, anchor.totals + _sum_moves(doubtful, centres))

    spark = vectors.sparkSession
    kind = points.schema["id"].dataType.simpleString()
    placed = saved(points.mapInArrow(partial(_nearest, centres=centres), f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame(
        [(j, centres[j].tolist(), total, sum(inertia.values())) for j, total in inertia.items()],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return placed.join(F.broadcast(about), "cluster").select(  # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest centroid of every embedding, with a digest of that centroid."""
    found = cluster_vectors(spark.read.parquet(join_path(sf_dir, "embeddings.parquet")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
