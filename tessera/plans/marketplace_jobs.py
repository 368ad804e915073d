"""Marketplace jobs: each reads the input tables below a base folder
(``shop_orders``, ``customer_list``, ``order_lines``, ``products``,
``order_reviews``) and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import marketplace as M
from tessera.session import join_path
from tessera.sources import read_csv_inferred, read_table, write_delimited, write_table
from tessera.sources.raw import read_marketplace_file


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def product_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Every product row with typed columns."""
    return M.product_catalog(_t(spark, base, "products"))


def product_catalog_from_csv(spark: SparkSession, path: str, sep: str = ";",
                             infer: bool = False) -> DataFrame:
    """The product file as delimited text with a header row, typed by the
    fixed product schema (or by inference with ``infer``)."""
    if infer:
        return M.product_catalog(read_csv_inferred(spark, path, sep))
    return M.product_catalog(read_marketplace_file(spark, "products", path, sep))


def write_product_catalog(spark: SparkSession, base: str, out: str) -> int:
    """Store every product row as Parquet and return the row count, read
    back from the written table."""
    write_table(product_catalog_job(spark, base), out)
    return spark.read.parquet(out).count()


def marketplace_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts: orders, distinct subscribers and distinct sellers."""
    return M.marketplace_totals(_t(spark, base, "shop_orders"), _t(spark, base, "customer_list"),
                                _t(spark, base, "order_lines"))


def orders_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders per customer country as stored, most first."""
    return M.orders_by_country(_t(spark, base, "shop_orders"), _t(spark, base, "customer_list"))


def orders_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders per UTC purchase year and month; year ascending, month descending."""
    return M.orders_by_month(_t(spark, base, "shop_orders"))


def review_score_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Order reviews per valid score (1 to 5), highest score first."""
    return M.review_score_distribution(_t(spark, base, "order_reviews"))


def review_score_average_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean of all valid review scores as one row labelled 'All'."""
    return M.review_score_average(_t(spark, base, "order_reviews"))


def category_revenue_job(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Revenue per product category for orders purchased in one UTC year, most first."""
    return M.category_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"),
                              _t(spark, base, "products"), year)


def product_sales_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    """Units sold (review fan-out counted) and mean review score per product, best seller
    marked."""
    return M.product_sales_ratings(_t(spark, base, "order_lines"), _t(spark, base, "products"),
                                   _t(spark, base, "order_reviews"), fan_out=True)


def product_sales_ratings_per_item(spark: SparkSession, base: str) -> DataFrame:
    """Units sold (each line once) and mean review score per product."""
    return M.product_sales_ratings(_t(spark, base, "order_lines"), _t(spark, base, "products"),
                                   _t(spark, base, "order_reviews"),
                                   fan_out=False).drop("is_best")


def shipping_performance_job(spark: SparkSession, base: str) -> DataFrame:
    """Per shipped line: handed to the carrier early or late against the deadline day, and by
    how many days."""
    return M.shipping_performance(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    """Per subscriber: orders, mean line value, total spend and a VIP, loyal or potential
    segment."""
    return M.customer_segments(_t(spark, base, "customer_list"), _t(spark, base, "shop_orders"),
                               _t(spark, base, "order_lines"))


def seller_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders and revenue per seller, by revenue then orders."""
    return M.seller_ranking(_t(spark, base, "order_lines"))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, distinct orders and line rows per UTC purchase month."""
    return M.monthly_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def country_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, distinct orders and distinct subscribers per customer country."""
    return M.country_revenue(_t(spark, base, "customer_list"), _t(spark, base, "shop_orders"),
                             _t(spark, base, "order_lines"))


def seller_late_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: shipped lines, lines handed over after the deadline day, and their share."""
    return M.seller_late_shipments(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def category_revenue_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per product category: revenue, units and mean valid review score over all years."""
    return M.category_revenue_scores(_t(spark, base, "order_lines"), _t(spark, base, "products"),
                                     _t(spark, base, "order_reviews"))


def review_score_by_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Mean valid review score of orders handed over late versus on time."""
    return M.review_score_by_lateness(_t(spark, base, "shop_orders"),
                                      _t(spark, base, "order_lines"),
                                      _t(spark, base, "order_reviews"))


def seller_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct orders per seller and UTC purchase month."""
    return M.seller_monthly_revenue(_t(spark, base, "order_lines"), _t(spark, base, "shop_orders"))


def category_year_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per product category and UTC purchase year."""
    return M.category_year_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"),
                                   _t(spark, base, "products"))


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Per product category, the five products with the most units sold."""
    return M.top_products_per_category(_t(spark, base, "order_lines"),
                                       _t(spark, base, "products"))


def write_shipping_performance(spark: SparkSession, base: str, out: str) -> None:
    """Tab-separated shipping rows in presentation order."""
    write_delimited(shipping_performance_job(spark, base).select(
        "order_id", F.col("carrier_ts").cast("string"), F.col("ship_limit_ts").cast("string"),
        "status", "gap_days"), out)


def best_selling_product(spark: SparkSession, base: str) -> DataFrame:
    """The product with the most units sold (review fan-out counted), ties
    to the smallest id."""
    return M.best_selling_product(_t(spark, base, "order_lines"), _t(spark, base, "products"),
                                  _t(spark, base, "order_reviews"))


def seller_review_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: orders, valid review rows, mean score and late share."""
    return M.seller_review_scores(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"),
                                  _t(spark, base, "order_reviews"))


def write_product_sales(spark: SparkSession, base: str, out: str) -> None:
    """Tab-separated outputs: ``best_seller`` (one product) and ``products`` (all of them)."""
    write_delimited(best_selling_product(spark, base), join_path(out, "best_seller"))
    write_delimited(product_sales_ratings_job(spark, base), join_path(out, "products"))


def write_customer_segments(spark: SparkSession, base: str, out: str) -> None:
    """Tab-separated subscribers in report order: most orders first, then highest spend."""
    write_delimited(customer_segments_job(spark, base), out)


def write_seller_ranking(spark: SparkSession, base: str, out: str) -> None:
    """Tab-separated sellers in report order: highest revenue first."""
    write_delimited(seller_ranking_job(spark, base), out)
