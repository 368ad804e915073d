import pytest

from tessera.plans import rating_jobs
from tessera.plans.rating_sql import BY_QUERY
from tests.conftest import sf_dir
from tests.oracle import compare


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name):
    base = sf_dir("sf0.01")
    compare(getattr(rating_jobs, name)(spark, base), base, BY_QUERY[name])


@pytest.mark.parametrize("name", ["movie_avg_best_job", "movie_gender_report_job",
                                  "occupation_genre_stats"])
def test_odd_tables(spark, name):
    base = sf_dir("odd")
    compare(getattr(rating_jobs, name)(spark, base), base, BY_QUERY[name])
