"""Analyses along time: earlier ratings, returning subscribers, open orders and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import day_gap, line_value, safe_ratio, usable_epoch, utc_date
from tessera.functions.time import SECONDS_PER_DAY
from tessera.operators.running import running_sums
from tessera.plans.ratings import valid_ratings
from tessera.sources import read_table


def utc_month_start(ts: Column | str) -> Column:
    """First day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def rating_prior_means(ratings: DataFrame) -> DataFrame:
    """Each valid rating with a usable time, beside the number and mean of the movie's earlier ones.

    Ratings of the same second don't count for each other; repeated rows each
    count. ``mean_before`` is null for a movie's first ratings.
    """
    rows = valid_ratings(ratings).filter(usable_epoch("ts")).select("user_id", "movie_id", "ts", "rating")
    day = F.floor(F.col("ts") / SECONDS_PER_DAY)
    before = running_sums(rows, ["movie_id"], "ts", day, {"n_before": F.lit(1), "_sum": F.col("rating")})
    return before.select("user_id", "movie_id", "ts", "rating", "n_before",
                         safe_ratio("_sum", "n_before").alias("mean_before"))


def _placed_orders(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Orders with a listed customer: subscriber_id, country and the given order columns."""
    return orders.select("customer_trx_id", *columns).join(
        customers.select("customer_trx_id", "subscriber_id", "country"), "customer_trx_id").drop("customer_trx_id")


def peak_open_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country, the most orders under way at one moment, and the first such moment.

    An order is under way from its purchase until its delivery or, without one, until the
    promised time; at that moment it no longer counts. Orders without a
    purchase time or with an end at or before it take no part.
    """
    end = F.coalesce("delivered_ts", "estimated_ts")
    rows = (_placed_orders(orders, customers, "purchase_ts", "delivered_ts", "estimated_ts")
            .filter(F.col("purchase_ts") < end)
            .select(F.col("country").isNull().alias("unknown"), F.coalesce("country", F.lit("")).alias("country"),
                    F.explode(F.array(F.struct(F.unix_micros("purchase_ts").alias("at"), F.lit(1).alias("step")),
                                      F.struct(F.unix_micros(end).alias("at"), F.lit(-1).alias("step")))).alias("event")))
    steps = rows.groupBy("unknown", "country", "event.at").agg(F.sum("event.step").alias("step"))
    day = F.floor(F.col("at") / (SECONDS_PER_DAY * 1_000_000))
    under_way = running_sums(steps, ["unknown", "country"], "at", day, {"n_open": F.col("step")}, inclusive=True)
    peaks = under_way.groupBy("unknown", "country").agg(F.max(F.struct("n_open", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select(F.when(~F.col("unknown"), F.col("country")).alias("country"), F.col("peak.n_open").alias("max_open"),
                        F.timestamp_micros(-F.col("peak.before")).alias("first_at"))


def subscriber_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the subscribers who first ordered in a month, how many ordered in each month from then on.

    Orders of any status count; those without a purchase time, customer or subscriber don't.
    """
    months = (_placed_orders(orders, customers, "purchase_ts").filter("purchase_ts IS NOT NULL AND subscriber_id IS NOT NULL")
              .select("subscriber_id", utc_month_start("purchase_ts").alias("month")).distinct())
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("subscriber_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    active = joined.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("n_active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def next_order_categories(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Which category subscribers buy from in the purchase after one from a given category.

    A purchase is all that a subscriber ordered at one moment. ``share`` is out of
    the purchases from ``category`` that have a next one. A null category is one of its own.
    """
    # An order's categories first, so that a product with many lines is joined to no customer.
    held = (lines.select("order_id", "product_id").join(products.select("product_id", "category"), "product_id")
            .select("order_id", "category").distinct())
    placed = (_placed_orders(orders, customers, "order_id", "purchase_ts").drop("country")
              .filter("purchase_ts IS NOT NULL AND subscriber_id IS NOT NULL"))
    purchases = placed.join(held, "order_id").groupBy("subscriber_id", "purchase_ts").agg(
        F.collect_set(F.struct("category")).alias("categories"))
    # Looked up within a month, then in the next month with a purchase: a busy subscriber's history is never sorted whole.
    monthly = purchases.withColumn("month", utc_month_start("purchase_ts"))
    firsts = monthly.groupBy("subscriber_id", "month").agg(F.min_by("categories", "purchase_ts").alias("first"))
    after = F.lead("first").over(Window.partitionBy("subscriber_id").orderBy("month"))
    following = F.lead("categories").over(Window.partitionBy("subscriber_id", "month").orderBy("purchase_ts"))
    pairs = (monthly.withColumn("following", following)
             .join(firsts.select("subscriber_id", "month", after.alias("later")), ["subscriber_id", "month"])
             .select("categories", F.coalesce("following", "later").alias("next")).filter("next IS NOT NULL")
             .select(F.explode("categories").alias("held"), "next"))
    totals = pairs.groupBy("held.category").agg(F.count("*").alias("n_followed"))
    counts = (pairs.select("held", F.explode("next").alias("next")).groupBy("held.category", F.col("next.category").alias("next_category"))
              .agg(F.count("*").alias("n_purchases")))
    return (counts.join(totals.withColumnRenamed("category", "_held"), F.col("category").eqNullSafe(F.col("_held")))
            .select("category", "next_category", "n_purchases", (F.col("n_purchases") / F.col("n_followed")).alias("share")))


def delivery_promise_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country, days from purchase to delivery and the share of orders delivered after the promised day.

    All delivered orders count, those without a listed customer under the null country. The median and the
    90th percentile are days that occur: the least ones that so many orders don't exceed.
    """
    delivered = (orders.filter("purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL")
                 .join(customers.select("customer_trx_id", "country"), "customer_trx_id", "left"))
    # One row per country and number of days stands for all its orders.
    days = delivered.groupBy("country", day_gap("delivered_ts", "purchase_ts").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(day_gap("delivered_ts", "estimated_ts") > 0).alias("late"))
    country = Window.partitionBy("country")
    days = days.withColumns({"upto": F.sum("n").over(country.orderBy("days")), "all": F.sum("n").over(country)})

    def least(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("days")))

    return days.groupBy("country").agg(
        F.sum("n").alias("n_orders"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        least(50).alias("median_days"), least(90).alias("p90_days"), (F.sum("late") / F.sum("n")).alias("late_share"))


def revenue_subtotals(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and orders by country, category and purchase month, with every subtotal and the grand total.

    A dimension that a row sums over is null and flagged, which tells it from the
    group of rows without a value. Lines without a listed order, customer or product don't
    count; revenue is null where no line has a value.
    """
    value = line_value()
    per_order = (lines.join(products.select("product_id", "category"), "product_id")
                 .groupBy("order_id", "category").agg(F.sum(value).alias("value")))
    placed = _placed_orders(orders, customers, "order_id", "purchase_ts")
    # An order counts once however many categories it has, so only one of its rows carries it.
    first = (F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1).cast("int")
    rows = per_order.withColumn("first", first).join(placed, "order_id").withColumn("month", utc_month_start("purchase_ts"))
    flags = {"all_countries": "country", "all_categories": "category", "all_months": "month"}
    return rows.cube("country", "category", "month").agg(
        *[(F.grouping(c) == 1).alias(flag) for flag, c in flags.items()],
        F.sum("value").cast("double").alias("revenue"),
        F.when(F.grouping("category") == 1, F.sum("first")).otherwise(F.count("*")).alias("n_orders"))


# ---- jobs over stored tables -----------------------------------------------------


def rating_prior_means_job(spark: SparkSession, base: str) -> DataFrame:
    """Each rating beside the movie's mean until then, to see whether people follow earlier raters."""
    return rating_prior_means(read_table(spark, base, "ratings"))


def peak_open_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """The most orders under way at once per country, to plan support and transport."""
    return peak_open_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_list"))


def subscriber_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    """How many of each month's new subscribers order again later."""
    return subscriber_cohorts(read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_list"))


def next_order_categories_job(spark: SparkSession, base: str) -> DataFrame:
    """Categories of the purchase after one from a given category, to choose follow-up offers."""
    return next_order_categories(*(read_table(spark, base, t) for t in ("shop_orders", "customer_list", "order_lines", "products")))


def delivery_promise_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Delivery days and broken promises per country."""
    return delivery_promise_report(read_table(spark, base, "shop_orders"), read_table(spark, base, "customer_list"))


def revenue_subtotals_job(spark: SparkSession, base: str) -> DataFrame:
    """Revenue with all subtotals, for the management report."""
    return revenue_subtotals(*(read_table(spark, base, t) for t in ("order_lines", "shop_orders", "customer_list", "products")))
