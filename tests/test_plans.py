"""Physical plans: no Python evaluation in the analyses, no Cartesian
products, filters and column pruning reach the Parquet scan."""

import pytest

from tessera.plans import marketplace_jobs, rating_jobs, review_jobs
from tests.conftest import sf_dir

JOBS = [
    (rating_jobs, "movie_avg_best_job"), (rating_jobs, "genre_stats_report_job"),
    (rating_jobs, "movie_gender_report_job"), (rating_jobs, "occupation_genre_stats"),
    (rating_jobs, "top_movies_per_genre"), (review_jobs, "sentiment_top_words_job"),
    (review_jobs, "review_clean_job"), (marketplace_jobs, "customer_segments_job"),
    (marketplace_jobs, "category_revenue_job"), (marketplace_jobs, "product_sales_ratings_job"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_and_no_cartesian(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan holds {node}"


def test_year_filter_and_pruning_reach_the_scan(spark):
    df = marketplace_jobs.category_revenue_job(spark, sf_dir("sf0.001"), 2024)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(purchase_ts), GreaterThanOrEqual(purchase_ts" in plan
    assert "ReadSchema: struct<order_id:string,purchase_ts:timestamp>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = rating_jobs.top_movies_per_genre(spark, sf_dir("sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("module,name", [(rating_jobs, "movie_avg_best_job"),
                                         (marketplace_jobs, "product_sales_ratings_job")])
def test_best_row_search_reuses_the_aggregate_shuffle(spark, module, name):
    df = getattr(module, name)(spark, sf_dir("sf0.001"))
    df.collect()
    assert "ReusedExchange" in plan_text(df)
