"""The wide sales table: every order line with all that is known about its sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import line_value, utc_date
from tessera.session import scratch_path
from tessera.sources import read_table

#: The table is stored by purchase month (``2024-03``); lines without a purchase time have none.
MONTH = "purchase_month"


def sales_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order line with its order, customer, product, shipping and review facts.

    Lines with the same order and number are copies and count once. What isn't
    listed is null, and no line is lost. ``handed_over_late`` compares UTC days; ``order_score`` is the
    mean of the order's scores from 1 to 5.
    """
    scores = reviews.filter("score BETWEEN 1 AND 5").groupBy("order_id").agg(F.avg("score").alias("order_score"))
    # All that belongs to an order is gathered first, so lines are joined by order only once.
    sales = (orders.select("order_id", "customer_trx_id", "order_status", "purchase_ts", "carrier_ts")
             .join(customers.select("customer_trx_id", "subscriber_id", "country"), "customer_trx_id", "left"))
    wide = (lines.dropDuplicates(["order_id", "line_no"]).join(sales, "order_id", "left").join(scores, "order_id", "left")
            .join(products.select("product_id", "category"), "product_id", "left"))
    return wide.select(
        "order_id", "line_no", "product_id", "seller_id", "order_status", "purchase_ts", "subscriber_id", "country", "category",
        line_value().cast("double").alias("line_value"),
        (utc_date("carrier_ts") > utc_date("ship_limit_ts")).alias("handed_over_late"), "order_score")


def write_sales_mart(sales: DataFrame, path: str) -> None:
    """Store the sales table by purchase month, in place of an earlier one."""
    month = F.substring(utc_date("purchase_ts").cast("string"), 1, 7)
    # By range, so that a busy month is shared by several tasks and a quiet one gets a single file.
    (sales.withColumn(MONTH, month).repartitionByRange(MONTH, "order_id").write.mode("overwrite").partitionBy(MONTH).parquet(path))


def read_sales_mart(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored sales table. A filter on ``purchase_month`` reads only that month's files."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(path)


def sales_mart_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build and store the sales table (in ``out``, or a new folder), and return it as stored."""
    sales = sales_lines(*(read_table(spark, base, t) for t in ("order_lines", "shop_orders", "customer_list", "products", "order_reviews")))
    path = out or scratch_path(spark, "sales_mart")
    write_sales_mart(sales, path)
    return read_sales_mart(spark, path, sales.schema).drop(MONTH)
