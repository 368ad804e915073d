"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: doc_id, component_id.

    ``links`` has two columns of ids. Alternates two steps until nothing
    changes: every id hands its larger neighbours, then its smaller ones, to
    the smallest id it knows. Rounds grow with the logarithm of the longest
    path. Only minima are grouped, so an id with very many links is combined
    before it is shuffled. An empty input gives an empty result.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                  .filter("node <> to").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("to", "node"))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (both.join(low, "node").filter("to > node")
                 .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        edges = saved(large.join(low, "node")
                      .select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                                F.struct(F.col("to").alias("node"), F.col("low").alias("to"))))
                              .alias("e")).select("e.*").filter("node <> to").distinct(), "links")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if seen == state:
            return edges.select(F.col("node").alias("doc_id"), F.col("to").alias("component_id")).union(
                edges.select("to", "to").distinct())
        state = seen
