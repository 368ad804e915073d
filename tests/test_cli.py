import glob
import os

from tessera import cli
from tessera.catalog import JOBS, WRITERS
from tests.conftest import sf_dir


def test_catalog_names_every_batch_job():
    for name in ("movie_avg_best_job", "review_clean_job", "customer_segments_job",
                 "orphan_references_report", "rating_baseline_biases", "top_words"):
        assert name in JOBS
    assert set(WRITERS) <= set(JOBS)


def test_run_writes_text_and_parquet(spark, tmp_path):
    base = sf_dir("sf0.001")
    text_out, parquet_out = str(tmp_path / "text"), str(tmp_path / "parquet")
    assert cli.main(["run", "yearly_report_job", "--base", base, "--out", text_out]) == 0
    assert glob.glob(os.path.join(text_out, "part-*"))
    assert cli.main(["run", "seller_ranking_job", "--base", base, "--out", parquet_out, "--parquet"]) == 0
    assert spark.read.parquet(parquet_out).count() > 0


def test_stream_command_resumes(spark, tmp_path, capsys):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "state")
    assert cli.main(["stream", "streaming_hourly_orders", "--base", base, "--out", out]) == 0
    assert cli.main(["stream", "streaming_hourly_orders", "--base", base, "--out", out]) == 0
    lines = [ln for ln in capsys.readouterr().out.splitlines() if "result rows" in ln]
    assert len(lines) == 2 and lines[0] == lines[1]


def test_run_with_a_parameter(spark, tmp_path):
    base = sf_dir("sf0.001")
    out = str(tmp_path / "revenue")
    assert cli.main(["run", "category_revenue_job", "--base", base, "--out", out,
                     "--param", "year=2023"]) == 0
    from tessera.plans import marketplace_jobs
    from tests.oracle import normalise
    want = normalise(marketplace_jobs.category_revenue_job(spark, base, 2023).collect())
    assert normalise(spark.read.parquet(out).collect()) == want


def test_ingest_command(spark, tmp_path, capsys):
    """Made-up raw rating and movie files become Parquet tables."""
    raw = tmp_path / "raw"
    os.makedirs(raw)
    (raw / "ratings_1.txt").write_text("1,10,4.0,100\n2,10,x,200\n3,11\n")
    (raw / "movies.txt").write_text('10,"Title, The (1999)",Drama|War\n')
    out = str(tmp_path / "lake")
    assert cli.main(["ingest", "--raw", str(raw), "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "ratings: 2 rows" in printed and "movies: 1 rows" in printed
    assert spark.read.parquet(os.path.join(out, "movies.parquet")).first().title == \
        "Title, The (1999)"


def test_stream_command_on_raw_rating_text(spark, tmp_path, capsys):
    """Made-up rating text lines streamed through a rating job."""
    landing = tmp_path / "landing"
    os.makedirs(landing)
    (landing / "ratings_1.txt").write_text("1,10,4.0,100\n1,10,4.0,100\n2,11,x,200\n")
    out = str(tmp_path / "state")
    assert cli.main(["stream", "streaming_ratings_dedup_sink", "--base", str(landing),
                     "--out", out, "--text"]) == 0
    assert "streaming_ratings_dedup_sink: 2 result rows" in capsys.readouterr().out
