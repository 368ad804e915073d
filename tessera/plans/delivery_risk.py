"""Learn from past deliveries how likely an order is to arrive after its promised date.

A logistic regression sees only what is known when an order is placed: the promised time, where it goes
and what is in it. Its settings are chosen on the newest part of the training orders.
"""

from __future__ import annotations

import calendar
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import day_gap, utc_month
from tessera.session import join_path, scratch_path
from tessera.sources import read_table, write_table

log = logging.getLogger(__name__)

#: Orders from this time on are scored (2024-01-01 UTC).
CUTOFF = calendar.timegm((2024, 1, 1, 0, 0, 0))
#: Strength of the pull towards 0, and the share of it that drops weak features (L1). Of equals, the first wins.
TRIED = ((0.003, 1.0), (0.01, 1.0), (0.01, 0.0), (0.1, 0.0))
#: Share of the training orders, by time, that settings are tried on.
NEWEST = 0.2
NUMBERS = ("promised_days", "n_lines", "freight", "weight_kg")
NAMES = ("country", "category", "month")


def placed_orders(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """What is known of each order when it is placed, and whether it came late.

    Orders without a purchase time are left out. ``category`` is that of the dearest line. ``late`` is
    null for orders that aren't delivered. Unknown numbers are 0, unknown names empty.
    """
    of_line = F.struct(F.col("price").alias("price"), F.col("category").alias("category"))
    held = (lines.select("order_id", "product_id", "price", "freight")
            .join(products.select("product_id", "category", "weight_g"), "product_id", "left")
            .groupBy("order_id").agg(F.count("*").alias("n_lines"), F.sum("freight").alias("freight"),
                                     (F.sum("weight_g") / 1000).alias("weight_kg"), F.max(of_line)["category"].alias("category")))
    rows = (orders.filter("purchase_ts IS NOT NULL")
            .join(customers.select("customer_trx_id", F.initcap(F.trim("country")).alias("country")), "customer_trx_id", "left")
            .join(held, "order_id", "left")
            .withColumns({"promised_days": day_gap("estimated_ts", "purchase_ts"), "month": utc_month("purchase_ts").cast("string"),
                          "late": (day_gap("delivered_ts", "estimated_ts") > 0).cast("double")}))
    return rows.select("order_id", "purchase_ts", "delivered_ts", "late",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
                       *[F.coalesce(c, F.lit("")).alias(c) for c in NAMES])


def _fit(train: DataFrame, pull: float, dropping: float) -> PipelineModel:
    # Names are hashed, so that no list of them passes through the driver.
    features = FeatureHasher(inputCols=[*NUMBERS, *NAMES], outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[features, LogisticRegression(labelCol="late", regParam=pull, elasticNetParam=dropping, maxIter=50)]).fit(train)


def _squares(guess: Column) -> Column:
    return F.avg((guess - F.col("late")) ** 2)


def late_risk(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``late_risk``, the probability of coming late, to rows of ``placed_orders``."""
    return model.transform(orders).withColumn("late_risk", vector_to_array("probability")[1]).select(*orders.columns, "late_risk")


def learn_late_risk(train: DataFrame) -> PipelineModel:
    """Learn from delivered rows of ``placed_orders`` (at least one)."""
    time = F.unix_seconds("purchase_ts")
    split = train.agg(F.percentile_approx(time, 1 - NEWEST, 10_000)).first()[0]
    early, newest = train.filter(time < split), train.filter(time >= split)
    if early.isEmpty():
        return _fit(train, *TRIED[0])
    errors = [late_risk(newest, _fit(early, *s)).agg(_squares(F.col("late_risk"))).first()[0] for s in TRIED]
    return _fit(train, *TRIED[errors.index(min(errors))])


def late_delivery_risk_job(spark: SparkSession, base: str, out: str | None = None, cutoff: int = CUTOFF) -> DataFrame:
    """Risk of coming late for every order placed since ``cutoff``, learned from orders delivered before it.

    The model is stored in ``<out>/model``, and the mean squared errors of the risk and of always saying
    the late share of the past in ``<out>/errors`` (``out``: a new folder unless given). Without
    past deliveries there is no model, and every risk is 0. Returns order_id and late_risk.
    """
    root = out or scratch_path(spark, "delivery_risk")
    write_table(placed_orders(*(read_table(spark, base, t) for t in ("shop_orders", "customer_list", "order_lines", "products"))),
                join_path(root, "orders"))
    rows, start = spark.read.parquet(join_path(root, "orders")), F.timestamp_seconds(F.lit(cutoff))
    train = rows.filter((F.col("purchase_ts") < start) & (F.col("delivered_ts") < start) & F.col("late").isNotNull())
    scored = rows.filter(F.col("purchase_ts") >= start)
    share = train.agg(F.avg("late")).first()[0]
    if share is None:
        return scored.select("order_id", F.lit(0.0).alias("late_risk"))
    model = learn_late_risk(train)
    model.write().overwrite().save(join_path(root, "model"))
    risks = late_risk(scored, model)
    write_table(risks.agg(F.count("late").alias("n"), _squares(F.col("late_risk")).alias("error"),
                          _squares(F.lit(share)).alias("error_of_share")), join_path(root, "errors"))
    log.info("Errors of the delivery risks are in %s", join_path(root, "errors"))
    return risks.select("order_id", "late_risk")
