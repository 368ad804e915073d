"""Web archives: made-up pages written, read back and compared, over byte ranges of any size."""

import gzip
import hashlib
import io
import random

import pytest

from tessera.llm.warc import archived_pages, list_archives, members, read_archives, write_archives


def record(body: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"


def test_ranges_own_each_record_once():
    rng = random.Random(2)
    # Random bytes are stored as they are, so false openings of members lie open in the archive.
    bodies = [rng.randbytes(rng.randrange(400)) + b"\x1f\x8b\x08" * rng.randrange(3) + rng.randbytes(90) for _ in range(60)]
    zipped = [gzip.compress(record(b)) for b in bodies]
    zipped.insert(20, b"\x1f\x8b\x08 not a member")
    archive = b"".join(zipped) + gzip.compress(record(b"cut off"))[:-9]
    file = io.BytesIO(archive)
    for step in (1, 37, 500, len(archive)):
        found = [content for start in range(0, len(archive), step) for _, content in members(file, start, start + step)]
        assert found == [record(b) for b in bodies]


@pytest.fixture
def pages(spark):
    long = "<p>é" * 60
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}" * (i % 40)) for i in range(100)]
    rows += [(200 + i, "http://b.example/ x\r\ny", long) for i in range(50)]
    rows += [(300, None, long), (301, "", None), (302, "u", ""), (303, "u", "short"), (304, "u", "short"),
             (None, "n", long), (None, "n", "alone" * 50), (7, "again", "<p>page 7" * 7), (200, "b", long)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id long, url string, html string, size long, digest string")


def test_round_trip(spark, pages, tmp_path):
    archives = write_archives(pages, str(tmp_path / "archives"))
    assert archives.agg({"records": "sum"}).first()[0] == pages.count() + archives.count()
    given = pages.collect()
    groups = {}
    for r in given:
        if r.page_id is not None and len((r.html or "").encode()) >= 100:
            groups[r.html] = min(r.page_id, groups.get(r.html, r.page_id))
    want = []
    for r in given:
        body = (r.html or "").encode()
        first = groups.get(r.html)
        revisit = first is not None and first != r.page_id
        want.append((r.page_id, "revisit" if revisit else "response", first if revisit else None, len(body),
                     None if revisit else body, f"sha256:{hashlib.sha256(body).hexdigest()}"))
    for size in (150, 1 << 20):
        records = read_archives(list_archives(spark, str(tmp_path / "archives")), size)
        got = [(int(r.record_id[9:]) if r.record_id.startswith("urn:page:") else None, r.record_type,
                int(r.refers_to[9:]) if r.refers_to else None, r.payload_length, r.payload and bytes(r.payload) or r.payload,
                r.payload_digest)
               for r in records.collect() if r.record_type != "warcinfo"]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_summary_and_empty_table(spark, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path)).collect()
    assert sum(r.record_type == "revisit" for r in got) == 51
    assert all(r.payload_digest == hashlib.sha256(("<p>é" * 60).encode()).hexdigest() for r in got if r.refers_to == 200)
    nothing = write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(nothing).count() == 0
