"""The wide sales table: against reference SQL, reruns, and reading one month alone."""

import pytest

from tessera.plans.sales_mart import read_sales_mart, sales_mart_job
from tessera.plans.sales_mart_sql import SALES_LINES
from tests.conftest import sf_dir
from tests.oracle import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, tmp_path):
    out = str(tmp_path / "mart")
    for _ in range(2):  # a rerun replaces the table
        compare(sales_mart_job(spark, sf_dir(scale), out), sf_dir(scale), SALES_LINES)


def test_one_month_reads_one_folder(spark, tmp_path):
    out = str(tmp_path / "mart")
    sales = sales_mart_job(spark, sf_dir("odd"), out)
    month = read_sales_mart(spark, out, sales.schema).filter("purchase_month = '2024-03'")
    assert month.count() == sales.filter("date_trunc('month', purchase_ts) = '2024-03-01'").count() > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan and "PushedFilters: []" in plan
    undated = read_sales_mart(spark, out, sales.schema).filter("purchase_month IS NULL")
    assert undated.count() == sales.filter("purchase_ts IS NULL").count() > 0
