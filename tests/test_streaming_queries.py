import os

import pyarrow as pa
from pyspark.sql import functions as F
import pyarrow.parquet as pq
import pytest

from tessera.streaming import jobs
from tessera.streaming.sources import stream_table
from tessera.streaming.streaming_sql import BY_QUERY
from tests.conftest import sf_dir
from tests.oracle import compare

TABLE_OF = {
    "streaming_movie_stats": "ratings",
    "streaming_daily_ratings": "ratings",
    "streaming_review_word_counts": "hotel_reviews",
    "streaming_hourly_orders": "shop_orders",
    "streaming_category_revenue": "order_lines",
    "streaming_ratings_dedup_sink": "ratings",
    "streaming_user_sessions": "ratings",
}


def split_table(src_base: str, dst_base: str, name: str, parts: int) -> None:
    """Copy one input table into ``parts`` files under a folder, in row order."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_single_batch_matches_reference_sql(spark, tmp_path, name):
    base = sf_dir("sf0.01")
    result = getattr(jobs, name)(spark, base, out=str(tmp_path / "out"))
    compare(result, base, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_many_batches_match_one(spark, tmp_path, name):
    """The final result does not depend on how the input splits into batches."""
    src = sf_dir("sf0.001")
    base = str(tmp_path / "in")
    os.makedirs(base)
    table = TABLE_OF[name]
    split_table(src, base, table, 4)
    if table == "order_lines":
        pq.write_table(pq.read_table(os.path.join(src, "products.parquet")),
                       os.path.join(base, "products.parquet"))
    result = getattr(jobs, name)(spark, base, out=str(tmp_path / "out"), max_files_per_trigger=1)
    compare(result, src, BY_QUERY[name])


@pytest.mark.parametrize("name", ["streaming_movie_stats", "streaming_ratings_dedup_sink",
                                  "streaming_daily_ratings", "streaming_user_sessions"])
def test_restart_neither_loses_nor_doubles(spark, tmp_path, name):
    """Stop after part of the input, add the rest, restart on the same
    checkpoint: the result equals one run over everything."""
    src = sf_dir("sf0.001")
    full = pq.read_table(os.path.join(src, "ratings.parquet"))
    base = tmp_path / "in"
    folder = base / "ratings.parquet"
    os.makedirs(folder)
    half = full.num_rows // 2
    pq.write_table(full.slice(0, half), str(folder / "part-000.parquet"))
    out = str(tmp_path / "out")
    getattr(jobs, name)(spark, str(base), out=out).collect()
    pq.write_table(full.slice(half), str(folder / "part-001.parquet"))
    result = getattr(jobs, name)(spark, str(base), out=out)
    compare(result, src, BY_QUERY[name])


def write_rows(rows, path):
    names = ["user_id", "movie_id", "rating", "ts", "source_file"]
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})
    pq.write_table(table, path)


def test_daily_counts_take_lines_however_late(spark, tmp_path):
    """Made-up rating lines: one batch up to day 100, then lines 90 and
    92 days late; all count."""
    day = 86400
    base = tmp_path / "in"
    folder = base / "ratings.parquet"
    os.makedirs(folder)
    first = [(1, 1, "4.0", 100 * day + 60, "a"), (1, 1, "2.0", 5 * day, "a")]
    late = [(2, 1, "3.0", 10 * day + 60, "a"), (2, 1, "5.0", 8 * day - 60, "a")]
    write_rows(first, str(folder / "part-000.parquet"))
    out = str(tmp_path / "out")
    jobs.streaming_daily_ratings(spark, str(base), out=out).collect()
    write_rows(late, str(folder / "part-001.parquet"))
    rows = jobs.streaming_daily_ratings(spark, str(base), out=out).collect()
    days = {r.window_start.toordinal() - 719163: (r.n_ratings, r.avg_rating) for r in rows}
    assert days == {5: (1, 2.0), 7: (1, 5.0), 10: (1, 3.0), 100: (1, 4.0)}


def test_hourly_counts_drop_lines_a_day_behind(spark, tmp_path):
    """Made-up lines: after a line at hour 100, one 20 hours late counts and
    one 30 hours late is dropped."""
    hour = 3600
    base = tmp_path / "in"
    folder = base / "ratings.parquet"
    os.makedirs(folder)
    write_rows([(1, 1, "4.0", 100 * hour + 5, "a")], str(folder / "part-000.parquet"))
    out = str(tmp_path / "out")
    jobs.streaming_late_ratings_watermark(spark, str(base), out=out).collect()
    write_rows([(1, 1, "3.0", 80 * hour + 5, "a"), (1, 1, "3.0", 70 * hour + 5, "a")],
               str(folder / "part-001.parquet"))
    rows = jobs.streaming_late_ratings_watermark(spark, str(base), out=out).collect()
    hours = sorted((r.window_start.hour + 24 * (r.window_start.toordinal() - 719163), r.n_ratings)
                   for r in rows)
    assert hours == [(80, 1), (100, 1)]


def test_final_days_are_written_once(spark, tmp_path):
    """Made-up lines of two files: days 1 and 2 are final only once both files
    are more than 91 days past them, and each is written once, also after a restart."""
    day = 86400
    base = tmp_path / "in"
    folder = base / "ratings.parquet"
    os.makedirs(folder)
    batches = [[(1, 1, "4.0", 1 * day + 5, "a"), (1, 1, "5.0", 200 * day + 5, "a")],
               [(1, 1, "2.0", 2 * day + 5, "b")], [(1, 1, "5.0", 150 * day + 5, "b")]]
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    for i, rows in enumerate(batches):
        write_rows(rows, str(folder / f"part-{i:03d}.parquet"))
        jobs.start_final_daily_ratings(stream_table(spark, str(base), "ratings"), store, checkpoint,
                                       files=("a", "b")).awaitTermination()
        final = sorted((r.window_start.toordinal() - 719163, r.n_ratings)
                       for r in spark.read.parquet(os.path.join(store, "final")).collect())
        assert final == ([(1, 1), (2, 1)] if i == 2 else [])


def test_store_snapshots_keep_the_newest_values(spark, tmp_path):
    """A store written over 7 batches with a snapshot every 3 reads the same
    as the newest version of each key."""
    from tessera.streaming.store import latest_per_key, store_batch
    store = str(tmp_path / "store")
    schema = "k string, v long"
    written = {}
    for batch in range(7):
        # Update mode emits each changed key once per batch.
        rows = [(f"k{batch % 4}", batch), (f"j{batch % 3}", 10 * batch)]
        for k, v in rows:
            written[k] = v
        store_batch(spark.createDataFrame(rows, schema), batch, store, ["k"], compact_every=3)
    got = {r.k: r.v for r in latest_per_key(spark, store, spark.createDataFrame([], schema).schema,
                                             ["k"], compact_every=3).collect()}
    assert got == written
    assert os.path.isdir(os.path.join(store, "snapshots", "snapshot=5"))


def test_movie_stats_from_raw_rating_lines(spark, tmp_path):
    """Made-up rating text files land one after another; the running
    statistics match a batch computation over the same lines."""
    from tessera.plans import ratings as R
    from tessera.sources.raw import read_rating_files
    from tessera.streaming.sources import stream_rating_lines
    from tessera.streaming.store import latest_per_key, start_upserts
    landing = tmp_path / "landing"
    os.makedirs(landing)
    with open(landing / "ratings_1.txt", "w") as f:
        f.write("1,10,4.0,100\n2,10, 3.5,200\n3,11,x,300\n4,12\n")
    with open(landing / "ratings_2.txt", "w") as f:
        f.write("5,11,2.0,400\n1,10,4.0,100\n")
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    updates = jobs.movie_stats_updates(stream_rating_lines(spark, str(landing),
                                                           max_files_per_trigger=1))
    start_upserts(updates, store, checkpoint, ["movie_id"]).awaitTermination()
    got = {r.movie_id: (r.n_ratings, r.avg_rating) for r in
           latest_per_key(spark, store, updates.schema, ["movie_id"]).collect()}
    batch = R.valid_ratings(read_rating_files(spark, [str(landing / "ratings_1.txt"),
                                                      str(landing / "ratings_2.txt")]))
    want = {r.movie_id: (r.n, r.m) for r in batch.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).collect()}
    assert got == want == {10: (3, 11.5 / 3), 11: (1, 2.0)}
