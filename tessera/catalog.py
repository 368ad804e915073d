"""Names of the batch jobs, for the command-line runner: each maps to a
``(spark, base)`` function returning the result and, where the job has its
own text output format, to a ``(spark, base, out)`` writer."""

from __future__ import annotations

from collections.abc import Callable
from types import FunctionType

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import (approx_jobs, delivery_risk, demand_forecast, history, learning_jobs,
                           marketplace_jobs, pairings, quality_jobs, rating_forecast, rating_jobs,
                           review_jobs, sales_mart)
from tessera.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]
Writer = Callable[[SparkSession, str, str], object]


def _public_jobs(module) -> dict[str, Job]:
    out = {}
    for name in dir(module):
        fn = getattr(module, name)
        if (isinstance(fn, FunctionType) and not name.startswith(("_", "write_")) and getattr(fn, "__module__", "")
                == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "base")):
            out[name] = fn
    return out


JOBS: dict[str, Job] = {}
for _module in (rating_jobs, review_jobs, marketplace_jobs, quality_jobs, approx_jobs,
                learning_jobs, pairings, history, rating_forecast, delivery_risk, demand_forecast,
                sales_mart):
    JOBS.update(_public_jobs(_module))

# Jobs whose output has its own text format (tab-separated lines, ordered
# reports, nested word bags, one output per label).
WRITERS: dict[str, Writer] = {
    "movie_avg_best_job": rating_jobs.write_movie_avg_best,
    "genre_avg_job": rating_jobs.write_genre_avg,
    "movie_gender_wide_job": rating_jobs.write_movie_gender_wide,
    "movie_stats_report_job": rating_jobs.write_movie_stats_report,
    "genre_stats_report_job": rating_jobs.write_genre_stats_report,
    "movie_gender_report_job": rating_jobs.write_movie_gender_report,
    "movie_age_group_report_job": rating_jobs.write_movie_age_group_report,
    "occupation_report_job": rating_jobs.write_occupation_report,
    "yearly_report_job": rating_jobs.write_yearly_report,
    "ratings_ingest": rating_jobs.write_ratings_ingest,
    "review_clean_job": review_jobs.write_review_clean,
    "review_stats_job": review_jobs.write_review_stats,
    "top_aspect_by_sentiment_job": review_jobs.write_top_aspect_by_sentiment,
    "sentiment_top_words_job": review_jobs.write_sentiment_top_words,
    "category_top_words_job": review_jobs.write_category_top_words,
    "category_word_bags": review_jobs.write_category_word_bags,
    "product_sales_ratings_job": marketplace_jobs.write_product_sales,
    "customer_segments_job": marketplace_jobs.write_customer_segments,
    "seller_ranking_job": marketplace_jobs.write_seller_ranking,
    "shipping_performance_job": marketplace_jobs.write_shipping_performance,
    "product_catalog_job": marketplace_jobs.write_product_catalog,
}

# Streaming jobs: (spark, base, out) runners that stream a table folder to
# completion, keeping results and progress below ``out``.
STREAMS = {name: getattr(streaming_jobs, name) for name in dir(streaming_jobs)
           if name.startswith("streaming_")}
