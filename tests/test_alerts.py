"""Alerts to sellers: the same for any order of arrival, each once, also after a restart."""

import pytest

from tessera.streaming.alerts import streaming_bad_review_alerts
from tessera.streaming.alerts_sql import BAD_REVIEW_ALERTS
from tests.conftest import sf_dir
from tests.oracle import compare, normalise, run_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    compare(streaming_bad_review_alerts(spark, sf_dir(scale)), sf_dir(scale), BAD_REVIEW_ALERTS)


@pytest.mark.parametrize("first, second", [("order_lines", "order_reviews"), ("order_reviews", "order_lines")])
def test_any_order_of_arrival_and_restarts(spark, tmp_path, first, second):
    """One table lands whole before the other begins; the query is stopped and started in between."""
    base, landing, out = sf_dir("sf0.001"), tmp_path / "landing", str(tmp_path / "alerts")
    parts = {t: spark.read.parquet(f"{base}/{t}.parquet").randomSplit([1.0, 1.0, 1.0], seed=4) for t in (first, second)}
    for table in (first, second):
        parts[table][0].limit(0).write.parquet(str(landing / f"{table}.parquet"))
    seen = []
    for table in (first, second):
        for part in parts[table]:
            part.write.mode("append").parquet(str(landing / f"{table}.parquet"))
            seen.append(streaming_bad_review_alerts(spark, str(landing), out, max_files_per_trigger=1).count())
    assert seen[:3] == [0, 0, 0] and 0 < seen[3] < seen[4] < seen[5]  # alerts leave as soon as both rows are there
    got = streaming_bad_review_alerts(spark, str(landing), out)
    assert normalise(map(tuple, got.collect())) == normalise(run_sql(base, BAD_REVIEW_ALERTS)[1])
