"""Text dumps: every table comes back as it was, by plain path and by URI; short lines go to quarantine."""

import datetime as dt
import os

import pytest

from tessera.plans.ingest import load_dumped_tables
from tessera.sources import read_table
from tessera.sources.dumps import read_dump, write_dump
from tessera.sources.tables import SCHEMAS
from tests.conftest import sf_dir


def test_odd_values(spark, tmp_path):
    texts = ["", " a ", "\\N", "\\", "\\n", "a\\\nb", "\\\\t\t", "x\r\ny", " ;\",'", None, "é\x00", "\x0b", "\\\\\\r\r"]
    rows = [(t, i, dt.datetime(2024, 3, 31, 1, 30, i, i)) for i, t in enumerate(texts)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "t string, i int, at timestamp")
    write_dump(table, str(tmp_path / "dump"))
    back, short = read_dump(spark, str(tmp_path / "dump"), table.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect())) and short.count() == 0


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_all_tables_come_back(spark, tmp_path, scheme):
    base = sf_dir("odd")
    folder = str(tmp_path / "raw")
    for name in SCHEMAS:
        if name != "movies":
            write_dump(read_table(spark, base, name), f"{folder}/{name}.txt")
    with open(os.path.join(folder, "ratings.txt", "part-more.txt"), "w") as f:
        f.write("1\t2\n\n")  # too few fields, made up for the test
    out = f"{scheme}{tmp_path}/tables"
    for _ in range(2):
        report = {r.table_name: (r.n_rows, r.n_distinct) for r in load_dumped_tables(spark, scheme + folder, out).collect()}
    assert set(report) == set(SCHEMAS) - {"movies"}
    for name, counts in report.items():
        given, loaded = read_table(spark, base, name), read_table(spark, out, name)
        assert counts == (given.count(), given.distinct().count())
        assert given.exceptAll(loaded).isEmpty() and loaded.exceptAll(given).isEmpty()
    assert sorted(r.value for r in spark.read.text(f"{out}/quarantine/ratings").collect()) == ["", "1\t2"]
    assert spark.read.text(f"{out}/quarantine/users").count() == 0
