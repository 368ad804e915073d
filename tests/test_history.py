"""Analyses along time: against reference SQL on whole tables, and by their laws."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.running import running_sums
from tessera.plans import history, history_sql
from tests.conftest import sf_dir
from tests.oracle import compare

NAMES = ["rating_prior_means", "peak_open_orders", "subscriber_cohorts", "next_order_categories", "delivery_promise_report",
         "revenue_subtotals"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    base = sf_dir(scale)
    compare(getattr(history, f"{name}_job")(spark, base), base, getattr(history_sql, name.upper()))


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sums_of_one_hot_key(spark, inclusive):
    rng = random.Random(1)
    rows = [(0 if rng.random() < 0.8 else rng.randrange(5), rng.randrange(300), rng.randrange(9)) for _ in range(900)]
    table = spark.createDataFrame(rows, "k int, at long, v int")
    got = running_sums(table, ["k"], "at", F.floor(F.col("at") / 20), {"n": F.lit(1), "s": F.col("v")}, inclusive)
    want = []
    for k, at, v in rows:
        before = [w for j, t, w in rows if j == k and (t < at or inclusive and t == at)]
        want.append((k, at, v, len(before), sum(before)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_subtotals_equal_the_sum_of_their_parts(spark):
    rows = history.revenue_subtotals_job(spark, sf_dir("sf0.01")).collect()
    dimensions = {"all_countries": "country", "all_categories": "category", "all_months": "month"}
    for flag in dimensions:
        parts, totals = {}, {}
        for r in rows:
            key = tuple((r[f], r[c]) for f, c in dimensions.items() if f != flag)
            if r[flag]:
                totals[key] = r.revenue or 0
            else:
                parts[key] = parts.get(key, 0) + (r.revenue or 0)
        assert totals.keys() == parts.keys() and all(abs(totals[k] - parts[k]) < 0.005 for k in totals)


def test_cohort_laws(spark):
    base = sf_dir("sf0.01")
    rows = history.subscriber_cohorts_job(spark, base).collect()
    starts = [r for r in rows if r.months_later == 0]
    assert all(r.retention == 1 for r in starts) and len(starts) == len({r.cohort_month for r in rows})
    orders, customers = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("shop_orders", "customer_list"))
    people = orders.filter("purchase_ts IS NOT NULL").join(customers, "customer_trx_id").agg(F.count_distinct("subscriber_id"))
    assert sum(r.cohort_size for r in starts) == people.first()[0]


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(spark, name, tmp_path):
    for table in ("ratings", "shop_orders", "customer_list", "order_lines", "products"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(history, f"{name}_job")(spark, str(tmp_path)).count() == 0
