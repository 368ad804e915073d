"""The corpus pipeline on made-up documents with repeated and missing ids, and columns with any names."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_benchmark_leaks


def text(name):
    return " ".join(f"{name}{i}" for i in range(60))


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("e")),
            (None, text("b")), (3, None), (4, ""), (5, "short item here")]
    extra = [(i, t, None if t is None else len(t), "s", n, [n], "k", n) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(extra, "doc_id long, text string, n_chars int, score string, row_id int, offending array<int>, "
                          "kept_text string, document int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text("e")), (2, "Item  here"), (3, "hort item"), (4, None), (5, "")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_rows_and_columns(spark, tables, tmp_path):
    docs = given = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r.document: r for r in given.collect()}
    want = sorted([text("a"), text("b"), text("c"), text("d"), text("e"), "short item here", "", "None"])
    for name, stage in STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.dtypes == given.dtypes
        if stage is drop_benchmark_leaks:
            want = [t for t in want if t not in (text("e"), "short item here")]
        rows = docs.collect()
        assert all(r == before[r.document] for r in rows)
        if name != "toxicity":
            assert sorted(str(r.text) for r in rows) == want
    assert STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() == 5


def test_run_and_empty_table(spark, tables, tmp_path):
    assert corpus_pipeline.run(spark, tables).count() > 0
    empty = tmp_path / "empty"
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
