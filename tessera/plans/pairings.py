"""What goes together: movies that the same people rate alike, and products in the same orders."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import top_k_per_group
from tessera.operators.nearest import Best, Sparse, best_partners, dealt, in_blocks
from tessera.operators.pairs import pairs_within
from tessera.plans.ratings import valid_ratings
from tessera.session import join_path, scratch_path
from tessera.sources import read_table, write_table

#: Ratings in a block of movies, at most and (for fewer tasks over small tables) at least.
BLOCK, SMALL_BLOCK = 1_000_000, 20_000
#: Blocks that a task holds to compare others with.
HELD_BLOCKS = 8


def _both_ways(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Each pair from either side: ``first``, ``second`` and the other columns."""
    rest = [c for c in pairs.columns if c not in ("a", "b")]
    sides = F.array(F.struct(F.col("a").alias(first), F.col("b").alias(second)),
                    F.struct(F.col("b").alias(first), F.col("a").alias(second)))
    return pairs.select(F.explode(sides).alias("_pair"), *rest).select("_pair.*", *rest)


def movie_offsets(ratings: DataFrame, least: int = 5, blocks: int = 1) -> DataFrame:
    """How far each user's score for a movie lies from their mean score: user_id, movie_id, weight, and the movie's block.

    Repeated ratings of a movie are averaged first. Weights are scaled so that a
    movie's squares sum to 1. Offsets of 0 and movies with fewer than ``least`` valid ratings are left out,
    though those movies count towards a user's mean.
    """
    scores = (valid_ratings(ratings).select("user_id", "movie_id", "rating").repartition("user_id")
              .groupBy("user_id", "movie_id").agg(F.avg("rating").alias("score"), F.count("*").alias("n")))
    offset = F.col("score") - F.avg("score").over(Window.partitionBy("user_id"))
    movie = Window.partitionBy("block", "movie_id")
    offsets = dealt(scores.select("user_id", "movie_id", F.col("n").cast("int").alias("n"), offset.alias("offset")), "movie_id", blocks)
    return (offsets.withColumn("raters", F.sum("n").over(movie)).withColumn("norm", F.sqrt(F.sum(F.col("offset") ** 2).over(movie)))
            .filter((F.col("raters") >= least) & (F.col("norm") > 0) & (F.abs("offset") > 1e-12))
            .select("block", "user_id", "movie_id", (F.col("offset") / F.col("norm")).alias("weight")))


def _tiles(rows: pa.StructArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, Sparse]]:
    """The offsets of a block, at most ``size`` movies at a time: their places in the block, ids and offsets by user."""
    users, movies, weights = (rows.field(c).to_numpy() for c in ("user_id", "movie_id", "weight"))
    ids, lines = np.unique(movies, return_inverse=True)
    for first in range(0, len(ids), size):
        places = np.arange(first, min(first + size, len(ids)))
        mine = slice(None) if len(places) == len(ids) else np.flatnonzero(lines // size == first // size)
        yield places, ids[places], Sparse(users[mine], lines[mine] - first, weights[mine], len(places))


def _first(rows: pa.StructArray, k: int) -> tuple[np.ndarray, Best, list]:
    tiles = list(_tiles(rows, 2048))
    ids = np.concatenate([ids for _, ids, _ in tiles])
    return ids, Best(np.full(len(ids), k), 1e-9), tiles


def _meet(_, best: Best, tiles: list, rows: pa.StructArray) -> None:
    """Add the similarities of the movies in ``tiles`` and those of another block."""
    for _, others, theirs in _tiles(rows, 4096):
        for places, ids, offsets in tiles:
            similarities = np.round(offsets.products(theirs), 12)
            _, same, itself = np.intersect1d(ids, others, assume_unique=True, return_indices=True)
            similarities[same, itself] = 0
            best.add(places, others, similarities)


def similar_movies(ratings: DataFrame, k: int = 10, least: int = 5) -> DataFrame:
    """For each movie, up to ``k`` others that the same people rate alike, most similar first.

    The similarity is the cosine of the two movies' offsets (see ``movie_offsets``), so it is 1 when all
    raters of either agree on both. Only movies with a similarity above 0 are listed; ties go to the
    smaller id. Lists are exact up to rounding.

    Busy raters link nearly every two movies. So pairs are never stored: blocks of movies meet in memory, and
    only each movie's best partners leave a task.
    """
    spark = ratings.sparkSession
    path = scratch_path(spark, "similar_movies")
    n = valid_ratings(ratings).count()
    blocks = max(math.ceil(n / BLOCK), min(3 * spark.sparkContext.defaultParallelism, math.ceil(n / SMALL_BLOCK)), 1)
    write_table(in_blocks(movie_offsets(ratings, least, blocks)), join_path(path, "blocks"))
    movies = spark.read.parquet(join_path(path, "blocks"))
    found = best_partners(movies, movies.coalesce(math.ceil(blocks / HELD_BLOCKS)), partial(_first, k=k), _meet)
    return top_k_per_group(found.toDF("movie_id", "other_id", "similarity"), ["movie_id"],
                           [F.col("similarity").desc(), F.col("other_id")], k).select(
                               "movie_id", "rank", "other_id", "similarity")


def product_pair_rules(lines: DataFrame) -> DataFrame:
    """Products ordered together, from either side, and how much more often than by chance.

    An order's basket is its set of products. ``confidence`` is the share of the
    product's baskets that hold the other one too; ``lift`` compares it with the other's share of all baskets, so 1 means
    chance.
    """
    items = lines.select("order_id", "product_id").distinct()
    baskets = items.select("order_id").distinct().count()
    sizes = items.groupBy("product_id").agg(F.count("*").alias("n_product"))
    pairs = pairs_within(items, "order_id", "product_id")
    together = pairs.groupBy(F.col("a.product_id").alias("a"), F.col("b.product_id").alias("b")).agg(
        F.count("*").alias("n_together"))
    others = sizes.select(F.col("product_id").alias("other_id"), F.col("n_product").alias("n_other"))
    rules = _both_ways(together, "product_id", "other_id").join(sizes, "product_id").join(others, "other_id")
    by_chance = F.col("n_product").cast("double") * F.col("n_other")
    return rules.select("product_id", "other_id", "n_together", "n_product",
                        (F.col("n_together") / F.col("n_product")).alias("confidence"),
                        (F.col("n_together").cast("double") * baskets / by_chance).alias("lift"))


def similar_movies_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most similar movies of each movie with at least five ratings, for 'more like this' lists."""
    return similar_movies(read_table(spark, base, "ratings"))


def product_pair_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share orders, for 'bought together' offers."""
    return product_pair_rules(read_table(spark, base, "order_lines"))
