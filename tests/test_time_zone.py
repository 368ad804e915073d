"""Calendar results are UTC whatever the session time zone."""

import pytest

from tessera.plans import marketplace_jobs, rating_jobs
from tests.conftest import sf_dir

JOBS = [(rating_jobs, "yearly_report_job"), (rating_jobs, "genre_year_stats"),
        (marketplace_jobs, "orders_by_month_job"), (marketplace_jobs, "monthly_revenue"),
        (marketplace_jobs, "shipping_performance_job"), (marketplace_jobs, "category_year_revenue")]


@pytest.mark.parametrize("module,name", JOBS)
def test_same_result_in_another_session_zone(spark, module, name):
    base = sf_dir("sf0.01")
    job = getattr(module, name)
    cols = [c for c, t in job(spark, base).dtypes if t != "timestamp"]
    utc = sorted(map(tuple, job(spark, base).select(*cols).fillna(-1).fillna("-").collect()))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(map(tuple, job(spark, base).select(*cols).fillna(-1).fillna("-").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other
