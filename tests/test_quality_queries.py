import pytest

from tessera.plans import quality_jobs
from tessera.plans.quality_sql import BY_QUERY
from tests.conftest import sf_dir
from tests.oracle import compare


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_orphan_report_matches_reference_sql(spark, sf):
    base = sf_dir(sf)
    compare(quality_jobs.orphan_references_report(spark, base), base,
            BY_QUERY["orphan_references_report"])
