"""Forecast demand and delivery risks: better than a constant, complete, and blind to what they predict."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tessera.plans.delivery_risk import late_delivery_risk_job
from tessera.plans.demand_forecast import TRIED, category_demand_forecast_job, forecast_units, monthly_units
from tests.conftest import sf_dir

TABLES = ("shop_orders", "customer_list", "order_lines", "products")


def _copy(spark, to, **changed):
    """The smallest tables, some of them replaced."""
    for table in TABLES:
        rows = spark.read.parquet(f"{sf_dir('sf0.01')}/{table}.parquet")
        changed.get(table, lambda x: x)(rows).write.parquet(f"{to}/{table}.parquet")
    return str(to)


def test_demand_beats_the_mean_month(spark, tmp_path):
    got = category_demand_forecast_job(spark, sf_dir("sf0.1"), str(tmp_path / "run"))
    assert got.filter("predicted IS NULL OR isnan(predicted) OR predicted < 0 OR units IS NULL").isEmpty()
    assert {r["count"] for r in got.groupBy("category").count().collect()} == {12}
    errors = spark.read.parquet(str(tmp_path / "run" / "errors")).first()
    assert errors.error <= 0.7 * errors.error_of_mean


def test_demand_counts_lines(spark):
    def at(*day):
        return datetime(*day, tzinfo=timezone.utc)

    orders = spark.createDataFrame([("a", at(2022, 11, 30, 23)), ("b", at(2023, 5, 1)), ("c", at(2024, 2, 29)), ("d", None)],
                                   "order_id string, purchase_ts timestamp")
    lines = spark.createDataFrame([("a", "p"), ("a", "p"), ("b", "q"), ("c", "p"), ("c", "new"), ("d", "p"), ("lost", "p"), ("a", "lost")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", None), ("new", "art")], "product_id string, category string")
    units = monthly_units(lines, orders, products)
    pooled = {date(2022, 11, 1): 2, date(2023, 5, 1): 1, date(2024, 2, 1): 2}
    rows = forecast_units(units, pooled, 2024, TRIED[0]).collect()
    assert {(r.category, round(r["mean"] * 14, 9)) for r in rows} == {("toys", 2), (None, 1)} and len(rows) == 24
    assert [(r.category, r.month) for r in rows if r.units] == [("toys", date(2024, 2, 1))]
    assert {r.month.month for r in rows if r.predicted > 1e-3} == {5, 11}


def test_later_purchases_change_no_forecast(spark, tmp_path):
    plain = category_demand_forecast_job(spark, _copy(spark, tmp_path / "a"))
    fewer = _copy(spark, tmp_path / "b", shop_orders=lambda x: x.filter("purchase_ts < '2024-01-01' OR order_id < '8'"))
    assert plain.drop("units").exceptAll(category_demand_forecast_job(spark, fewer).drop("units")).isEmpty()


def test_risk_beats_the_late_share(spark, tmp_path):
    got = late_delivery_risk_job(spark, sf_dir("sf0.1"), str(tmp_path / "run"))
    placed = spark.read.parquet(f"{sf_dir('sf0.1')}/shop_orders.parquet").filter("purchase_ts >= '2024-01-01'")
    assert got.count() == placed.count() == got.join(placed, "order_id").filter("late_risk BETWEEN 0 AND 1").count()
    errors = spark.read.parquet(str(tmp_path / "run" / "errors")).first()
    assert errors.n >= 400 and errors.error <= 0.96 * errors.error_of_share


def test_what_happens_after_an_order_changes_no_risk(spark, tmp_path):
    def later(orders):
        new = F.col("purchase_ts") >= "2024-01-01"
        return orders.withColumns({c: F.when(~new, F.col(c)) for c in ("order_status", "approved_ts", "carrier_ts", "delivered_ts")})

    a, b = (late_delivery_risk_job(spark, base) for base in (
        _copy(spark, tmp_path / "a"), _copy(spark, tmp_path / "b", shop_orders=later)))
    both = a.join(b.withColumnRenamed("late_risk", "other"), "order_id", "full")
    assert both.filter("coalesce(abs(late_risk - other) > 1e-9, true)").isEmpty()


def test_nothing_to_learn_from(spark, tmp_path):
    new = _copy(spark, tmp_path / "new", shop_orders=lambda x: x.filter("purchase_ts >= '2024-01-01'"))
    assert category_demand_forecast_job(spark, new).isEmpty()
    assert {r.late_risk for r in late_delivery_risk_job(spark, new).collect()} == {0.0}
    # All past orders in time: one outcome only.
    prompt = _copy(spark, tmp_path / "prompt", shop_orders=lambda x: x.filter("purchase_ts >= '2024-01-01' OR delivered_ts < estimated_ts"))
    assert late_delivery_risk_job(spark, prompt).filter("late_risk IS NULL OR NOT late_risk BETWEEN 0 AND 0.1").isEmpty()
