"""Cross-table quality jobs: each reads the input tables below a base folder
and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import quality as Q
from tessera.sources import read_table

_ALL = ["ratings", "movies", "users", "occupations", "shop_orders", "customer_list",
        "order_lines", "products", "order_reviews"]


def orphan_references_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose reference to another table finds no match, per check."""
    return Q.orphan_references_report({n: read_table(spark, base, n) for n in _ALL})
