"""Data-quality checks across the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import stack_metrics


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` (repeats counted) whose non-null ``child_col`` value
    matches no ``parent_col`` value, as a one-row, one-column frame.

    References are counted per value before the anti join, so a value held
    by a third of the rows reaches the join as one row.
    """
    per_value = (child.filter(F.col(child_col).isNotNull())
                 .groupBy(F.col(child_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = per_value.join(keys, "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"))


def orphan_references_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference check: rows whose reference finds no match.

    ``tables`` maps the input table names (ratings, movies, users,
    occupations, shop_orders, customer_list, order_lines, products,
    order_reviews) to frames.
    """
    t = tables
    checks = [
        ("ratings_movie", t["ratings"], "movie_id", t["movies"], "movie_id"),
        ("ratings_user", t["ratings"], "user_id", t["users"], "user_id"),
        ("users_occupation", t["users"], "occupation_id", t["occupations"], "occupation_id"),
        ("orders_customer", t["shop_orders"], "customer_trx_id", t["customer_list"],
         "customer_trx_id"),
        ("lines_order", t["order_lines"], "order_id", t["shop_orders"], "order_id"),
        ("lines_product", t["order_lines"], "product_id", t["products"], "product_id"),
        ("reviews_order", t["order_reviews"], "order_id", t["shop_orders"], "order_id"),
    ]
    frames = [(name, orphan_count(c, cc, p, pc)) for name, c, cc, p, pc in checks]
    return stack_metrics(frames, value="n", label="check")
