import pytest

from tessera.plans import marketplace_jobs
from tessera.plans.marketplace_sql import BY_QUERY
from tests.conftest import sf_dir
from tests.oracle import compare


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name):
    base = sf_dir("sf0.01")
    compare(getattr(marketplace_jobs, name)(spark, base), base, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_odd_tables(spark, name):
    base = sf_dir("odd")
    compare(getattr(marketplace_jobs, name)(spark, base), base, BY_QUERY[name])
