"""Marketplace analyses over orders, customers, order lines, products and
order reviews.

Conventions shared by every analysis:

* a line's value is ``price + freight`` (null if either is null); sums and
  means skip nulls and are exact decimal arithmetic, returned as doubles;
* repeated line rows each count;
* months and years are UTC calendar fields of ``purchase_ts``.

Plans reduce order lines to one row per order (or per product) before they
meet the order, customer or product tables. Those reductions combine
map-side, so a product that takes 3% of all lines or a customer with very
many orders never becomes one oversized join partition, and the joins that
remain are one-to-one on unique keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import day_gap, line_value, round_half_up, utc_month, utc_year, utc_year_range
from tessera.operators import mark_best, stack_metrics, top_k_per_group


def _money(c: Column) -> Column:
    return c.cast("double")


def _valid_score(lo: int = 1, hi: int = 5) -> Column:
    return F.col("score").isNotNull() & F.col("score").between(lo, hi)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """One row per order: summed line value (null when no line has one),
    valued lines and line rows."""
    return lines.groupBy("order_id").agg(
        F.sum(line_value()).alias("value"),
        F.count(line_value()).alias("n_valued"),
        F.count(F.lit(1)).alias("n_lines"))


def reviews_per_order(reviews: DataFrame, valid_only: bool = False) -> DataFrame:
    """One row per reviewed order: review rows, and the sum and count of
    non-null scores (or of scores 1 to 5 with ``valid_only``)."""
    score = F.when(_valid_score(), F.col("score")) if valid_only else F.col("score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"))


# ---- headline counts ---------------------------------------------------------


def product_catalog(products: DataFrame) -> DataFrame:
    """Every product row, columns unchanged."""
    return products


def marketplace_totals(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Three rows: order rows, distinct subscribers and distinct sellers; a
    null id counts as one value."""
    n_orders = orders.agg(F.count(F.lit(1)).alias("v"))
    n_customers = customers.select("subscriber_id").distinct().agg(F.count(F.lit(1)).alias("v"))
    n_sellers = lines.select("seller_id").distinct().agg(F.count(F.lit(1)).alias("v"))
    return stack_metrics([("orders", n_orders), ("customers", n_customers),
                          ("sellers", n_sellers)])


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer country as stored, most first."""
    joined = orders.select("order_id", "customer_trx_id").join(
        customers.select("customer_trx_id", "country"), "customer_trx_id", "inner")
    return (joined.groupBy("country").agg(F.count("order_id").alias("n_orders"))
            .orderBy(F.col("n_orders").desc(), F.col("country").asc_nulls_last()))


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Orders per UTC purchase (year, month); year ascending, month
    descending. Null purchase times form one row."""
    return (orders.groupBy(utc_year("purchase_ts").alias("year"),
                           utc_month("purchase_ts").alias("month"))
            .agg(F.count("order_id").alias("n_orders"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").desc_nulls_last()))


def review_score_distribution(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Reviews per valid score, highest first."""
    return (reviews.filter(_valid_score(lo, hi)).groupBy("score")
            .agg(F.count(F.lit(1)).alias("n_reviews")).orderBy(F.col("score").desc()))


def review_score_average(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """One row 'All': mean of valid scores to 2 decimals; null if none."""
    return (reviews.filter(_valid_score(lo, hi))
            .agg(round_half_up(F.avg("score")).alias("avg_score"))
            .select(F.lit("All").alias("scope"), "avg_score"))


# ---- revenue -----------------------------------------------------------------


def _product_totals(lines: DataFrame, orders: DataFrame | None = None,
                    order_filter: Column | None = None,
                    extra_keys: list[Column] | None = None) -> DataFrame:
    """Line value and line rows per product (and ``extra_keys`` computed on
    the joined order), optionally restricted to orders passing
    ``order_filter``."""
    rows = lines
    if orders is not None:
        o = orders.select("order_id", "purchase_ts")
        if order_filter is not None:
            o = o.filter(order_filter)
        rows = lines.join(o, "order_id", "inner")
    keys = [F.col("product_id")] + list(extra_keys or [])
    return rows.groupBy(*keys).agg(F.sum(line_value()).alias("value"),
                                   F.count(F.lit(1)).alias("n_lines"))


def category_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     year: int = 2024) -> DataFrame:
    """Revenue per product category for orders purchased in one UTC calendar
    year, most first. Unlisted products drop out; null category is a group."""
    per_product = _product_totals(lines, orders, utc_year_range("purchase_ts", year))
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    return (joined.groupBy("category").agg(_money(F.sum("value")).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


def category_year_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category and UTC purchase year, over every year."""
    per_product = _product_totals(lines, orders, None, [utc_year("purchase_ts").alias("year")])
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", "year").agg(_money(F.sum("value")).alias("revenue"))


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and line rows per UTC purchase month."""
    per_order = lines_per_order(lines).join(orders.select("order_id", "purchase_ts"),
                                            "order_id", "inner")
    return per_order.groupBy(utc_year("purchase_ts").alias("year"),
                             utc_month("purchase_ts").alias("month")).agg(
        _money(F.sum("value")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").cast("bigint").alias("n_lines"))


def _orders_with_customers(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = lines_per_order(lines).join(orders.select("order_id", "customer_trx_id"),
                                            "order_id", "inner")
    return per_order.join(customers.select("customer_trx_id", "subscriber_id", "country"),
                          "customer_trx_id", "inner")


def country_revenue(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct non-null subscribers per
    country as stored."""
    rows = _orders_with_customers(orders, customers, lines)
    return rows.groupBy("country").agg(
        _money(F.sum("value")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("subscriber_id").alias("n_subscribers"))


def customer_segments(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                      vip_orders: int = 3, vip_spend: float = 500, loyal_orders: int = 2
                      ) -> DataFrame:
    """Per subscriber with at least one line: distinct orders, mean line
    value, total spend and a segment: 'VIP' (orders >= ``vip_orders`` and
    spend > ``vip_spend``), else 'loyal' (orders >= ``loyal_orders``), else
    'potential'. Sorted by orders, then spend, descending."""
    rows = _orders_with_customers(orders, customers, lines)
    total = F.sum("value")
    mean = F.round(F.try_divide(total.cast("decimal(20,2)"), F.sum("n_valued").cast("decimal(20,0)")), 2)
    per = rows.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _money(mean).alias("avg_line_value"),
        _money(F.round(total, 2)).alias("total_spend"))
    segment = (F.when((F.col("n_orders") >= vip_orders) & (F.col("total_spend") > vip_spend), "VIP")
               .when(F.col("n_orders") >= loyal_orders, "loyal").otherwise("potential"))
    return (per.withColumn("segment", segment)
            .orderBy(F.col("n_orders").desc(), F.col("total_spend").desc_nulls_last(),
                     F.col("subscriber_id").asc_nulls_last()))


def seller_ranking(lines: DataFrame) -> DataFrame:
    """Distinct orders and revenue per seller, by revenue then orders,
    descending."""
    per = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        _money(F.sum(line_value())).alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("n_orders").desc(),
                       F.col("seller_id").asc())


def seller_monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders per seller and UTC purchase month."""
    per_order_seller = lines.groupBy("order_id", "seller_id").agg(
        F.sum(line_value()).alias("value"))
    rows = per_order_seller.join(orders.select("order_id", "purchase_ts"), "order_id", "inner")
    return rows.groupBy("seller_id", utc_year("purchase_ts").alias("year"),
                        utc_month("purchase_ts").alias("month")).agg(
        _money(F.sum("value")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"))


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` products with the most line rows, ties by
    product id."""
    per_product = _product_totals(lines)
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    ranked = top_k_per_group(joined, ["category"],
                             [F.col("n_lines").desc(), F.col("product_id").asc()], k)
    return ranked.select("category", "rank", "product_id", F.col("n_lines").alias("units"),
                         _money(F.col("value")).alias("revenue"))


# ---- products and reviews ----------------------------------------------------


def product_sales_ratings(lines: DataFrame, products: DataFrame, reviews: DataFrame,
                          fan_out: bool = True) -> DataFrame:
    """Units sold and mean review score per sold product, with ``is_best`` on
    the product with most units (ties to the smallest id).

    With ``fan_out`` (the default) a line whose order has k review rows
    counts k times, as a left join of lines to reviews would; otherwise
    each line counts once. The score mean is over every non-null score of
    the line's order, without a range check.
    """
    per_order = reviews_per_order(reviews)
    rows = lines.select("order_id", "product_id").join(per_order, "order_id", "left")
    weight = (F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1)) if fan_out
              else F.lit(1))
    per_product = rows.groupBy("product_id").agg(
        F.sum(weight).cast("bigint").alias("units_sold"),
        F.round(F.try_divide(F.sum("score_sum"), F.sum("score_n")), 2).alias("avg_score"))
    titled = per_product.join(products.select("product_id", "category"), "product_id", "left")
    marked = mark_best(titled, "product_id",
                       [F.col("units_sold").desc(), F.col("product_id").asc()], "is_best")
    return marked.select("product_id", "category", "units_sold", "avg_score", "is_best")


def best_selling_product(lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The first row of ``product_sales_ratings``."""
    return product_sales_ratings(lines, products, reviews).filter("is_best").drop("is_best")


def category_revenue_scores(lines: DataFrame, products: DataFrame,
                            reviews: DataFrame) -> DataFrame:
    """Per category over all years: revenue, line rows and the mean of valid
    scores over (line, review row of its order) pairs."""
    per_order = reviews_per_order(reviews, valid_only=True)
    per_product = (lines.join(per_order, "order_id", "left").groupBy("product_id").agg(
        F.sum(line_value()).alias("value"), F.count(F.lit(1)).alias("units"),
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")))
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category").agg(
        _money(F.sum("value")).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.round(F.try_divide(F.sum("score_sum"), F.sum("score_n")), 2).alias("avg_score"))


# ---- shipping ----------------------------------------------------------------


def _shipped_lines(orders: DataFrame, lines: DataFrame, cols: list[str]) -> DataFrame:
    o = orders.select("order_id", "carrier_ts").filter(F.col("carrier_ts").isNotNull())
    return (lines.select("order_id", "ship_limit_ts", *cols)
            .filter(F.col("ship_limit_ts").isNotNull())
            .join(o, "order_id", "inner")
            .withColumn("_d", day_gap("carrier_ts", "ship_limit_ts")))


def shipping_performance(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line with both times: 'late' when handed to the carrier on a later
    UTC day than the deadline, else 'early', with the absolute day gap.
    Early rows first, then larger gaps."""
    rows = _shipped_lines(orders, lines, [])
    out = rows.select("order_id", "carrier_ts", "ship_limit_ts",
                      F.when(F.col("_d") > 0, "late").otherwise("early").alias("status"),
                      F.abs("_d").alias("gap_days"))
    return out.orderBy(F.col("status").asc(), F.col("gap_days").desc(), F.col("order_id").asc())


def seller_late_shipments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: shipped lines, lines handed over after the deadline day,
    and their share."""
    rows = _shipped_lines(orders, lines, ["seller_id"])
    per = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_d") > 0, 1)).alias("n_late"))
    return per.withColumn("late_share", F.col("n_late") / F.col("n_lines"))


def review_score_by_lateness(orders: DataFrame, lines: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Mean valid review score of orders handed over late versus on time.
    An order is late when any of its lines missed the deadline day."""
    status = (_shipped_lines(orders, lines, []).groupBy("order_id")
              .agg(F.max(F.col("_d") > 0).alias("_late")))
    used = reviews.filter(_valid_score()).select("order_id", "score")
    rows = used.join(status, "order_id", "inner")
    return (rows.groupBy(F.when(F.col("_late"), "late").otherwise("early").alias("status"))
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_reviews"),
                 F.round(F.avg("score"), 2).alias("avg_score")))


def seller_review_scores(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders it shipped lines in, valid review rows of those
    orders (each order counted once per seller), their mean score, and the
    share of its shipped lines handed to the carrier after the deadline day.

    Lines are reduced to distinct (order, seller) pairs and reviews to one
    row per order before they meet, so neither a busy seller nor a busy
    order concentrates rows.
    """
    pairs = lines.select("order_id", "seller_id").distinct()
    scored = pairs.join(reviews_per_order(reviews, valid_only=True), "order_id", "left")
    per_seller = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("score_n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.round(F.try_divide(F.sum("score_sum"), F.sum("score_n")), 2).alias("avg_score"))
    late = seller_late_shipments(orders, lines).select("seller_id", "late_share")
    return per_seller.join(late, "seller_id", "left")
