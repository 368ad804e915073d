"""Web archives (WARC): write pages as compressed records, and read them back in parallel.

Every record is a gzip member of its own, so an archive can be read from any
place. A reading task gets a range of bytes. It looks for the bytes that open
a gzip member, decodes the start of each candidate to see whether a record
begins there, and reads the records that start in its range to their end, even
where they end beyond it. Each record is thus read once, whatever the ranges.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.session import join_path, scratch_path

#: Payloads shorter than this are always stored, even if another record has the same.
LEAST_SHARED = 100
#: An archive is closed once it is this large, as is usual.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive per reading task, and bytes read at a time.
RANGE_BYTES, BLOCK = 32 << 20, 1 << 20
#: A payload that more than one in this many pages share is looked up apart, so there are at most as many.
COMMON = 1000

_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "path string, size long, records long"


def _open_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a plain path or URI, seen from any executor."""
    local = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


# ---- writing ------------------------------------------------------------------


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
    return zipped.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + zipped.flush()


def _page_uri(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<{_PAGE}{quote(str(page_id), safe='')}>"


def _page_record(page: dict, written: str) -> bytes:
    body = page["body"] or b""
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", _page_uri(page["id"])), ("WARC-Date", written),
               ("WARC-Payload-Digest", f"sha256:{page['digest']}"), ("Content-Type", "application/http; msgtype=response")]
    if page["url"] is not None:  # a header is one line
        url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
        headers.append(("WARC-Target-URI", url))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    if page["refers_to"] is None:
        return _member(headers, http + body)
    headers[0] = ("WARC-Type", "revisit")
    return _member([*headers, ("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", _page_uri(page["refers_to"]))], http)


def _write(batches: Iterator[pa.RecordBatch], folder: str, written: str) -> Iterator[pa.RecordBatch]:
    """Write one partition. A repeated task writes files of its own; only those of the finished one are listed."""
    system, inner = _open_system(folder)
    system.create_dir(inner, recursive=True)
    done, out, size, records = [], None, 0, 0
    name = ""

    def close() -> None:
        out.close()
        done.append({"path": join_path(folder, name), "size": size, "records": records})

    for batch in batches:
        for i in range(batch.num_rows):  # one page at a time, as pages can be long
            if out is None or size >= ARCHIVE_BYTES:
                if out is not None:
                    close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = system.open_output_stream(f"{inner}/{name}", compression=None)
                about = _member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", _page_uri(None)), ("WARC-Date", written),
                                 ("WARC-Filename", name), ("Content-Type", "application/warc-fields")], b"format: WARC 1.1\r\n")
                out.write(about)
                size, records = len(about), 1
            member = _page_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, written)
            out.write(member)
            size, records = size + len(member), records + 1
    if out is not None:
        close()
    yield pa.RecordBatch.from_pylist(done, schema=pa.schema(
        [("path", pa.string()), ("size", pa.int64()), ("records", pa.int64())]))


def _with_first_pages(pages: DataFrame) -> DataFrame:
    """Add refers_to: the smallest id of the pages with the same long payload, null for that page itself."""
    alike = saved(pages.filter(F.octet_length("body") >= LEAST_SHARED).groupBy("digest")
                  .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "payloads")
    common = F.col("n") > pages.count() / COMMON
    hot = F.broadcast(alike.filter(common).select("digest", F.col("first").alias("hot")))  # fewer than COMMON rows
    rest = alike.filter(~common).select(F.col("digest").alias("key"), "first")
    # Pages with a common payload are settled and only need spreading.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat_ws(" ", F.lit("page"), "id", "url"))
    first = F.coalesce("hot", "first")
    return (pages.join(hot, "digest", "left").withColumn("key", key).join(rest, "key", "left")
            .select("id", "url", "body", "digest", F.when(first != F.col("id"), first)
                    .when(F.col("id").isNull(), first).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html") -> DataFrame:
    """Write every page as a record of compressed archives in ``folder``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id
    is stored in full (a response); the others refer to it (revisits). Null
    payloads are empty. Pages without an id get a random record id, and repeated
    rows a record each; those that repeat the smallest id are stored in full too. A
    page without an address has no target. ``folder`` must be storage that all executors reach.

    Returns the archives: path, size, records.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"),
                        F.sha2(body, 256).alias("digest"))
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(_with_first_pages(rows).mapInArrow(partial(_write, folder=folder, written=written), _FILES), "archives")


# ---- reading ------------------------------------------------------------------


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records whose gzip member begins at ``start`` or later, and before ``end``.

    Damaged or cut-off members are passed over.
    """
    file.seek(start)
    at, base, data = start, start, bytearray()
    while at < end:
        if at - base > BLOCK:
            del data[:at - base]
            base = at
        hit = data.find(_MAGIC, at - base)
        if hit < 0:
            at = max(at, base + len(data) - len(_MAGIC) + 1)  # one may begin in the last bytes
            more = file.read(BLOCK)
            if not more:
                return
            data += more
            continue
        at = base + hit
        if at >= end:
            return
        unzip, content, fed = zlib.decompressobj(31), bytearray(), hit
        try:
            while not unzip.eof:
                if fed == len(data):
                    more = file.read(BLOCK)
                    if not more:
                        break
                    data += more
                # Little at first: most false candidates fail at once.
                part = bytes(data[fed:fed + (BLOCK if content else 4096)])
                content += unzip.decompress(part)
                fed += len(part)
                if not content.startswith(b"WARC/"[:len(content)]):
                    break
        except zlib.error:
            pass
        if unzip.eof and content.startswith(b"WARC/"):
            yield at, bytes(content)
            at = base + fed - len(unzip.unused_data)
        else:
            at += 1


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


_RECORD = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
                     ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                     ("payload_length", pa.int64()), ("payload", pa.binary())])


def _record(path: str, offset: int, content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[:int(fields.get("content-length", len(rest)))]
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length", "")
    revisit = fields.get("warc-type") == "revisit"
    return {"path": path, "offset": offset, "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id", "").strip("<>"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": fields.get("warc-payload-digest"),
            "payload_length": (int(length) if length and length.isdigit() else None) if revisit else len(payload),
            "payload": None if revisit else payload}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            system, inner = _open_system(part["path"])
            rows, size = [], 0
            with system.open_input_file(inner) as file:
                for offset, content in members(file, part["start"], part["end"]):
                    rows.append(_record(part["path"], offset, content))
                    size += len(content)
                    if size >= BLOCK:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives at a path, folder or pattern: path, size."""
    return spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (columns path and size), read ``range_bytes`` of compressed data per task.

    Returns path, offset, record_type, record_id, target_uri, refers_to (record id),
    payload_digest (as stated in the record), payload_length and payload. For a revisit the payload is null
    and payload_length that of the full one, if stated. Damaged records are passed
    over. Archives must be compressed record by record, as the format demands.
    """
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.filter("size > 0").select("path", first.alias("start")).withColumn("end", F.col("start") + range_bytes)
    # A number that is given keeps adaptive execution from joining these few rows into one task.
    tasks = max(1, ranges.count())
    return ranges.repartition(tasks).mapInArrow(_read, "path string, offset long, record_type string, record_id string, "
                                                "target_uri string, refers_to string, payload_digest string, "
                                                "payload_length long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and tell what each page's record holds."""
    pages = spark.read.parquet(join_path(sf_dir, "pages.parquet"))
    records = read_archives(write_archives(pages, scratch_path(spark, "warc")))
    page_id = [F.when(F.col(c).startswith(_PAGE), F.substring(c, len(_PAGE) + 1, 20)).cast("long").alias(as_name)
               for c, as_name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    stated = F.substring_index("payload_digest", ":", -1)
    return records.filter("record_type IN ('response', 'revisit')").select(
        page_id[0], F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), stated).alias("payload_digest"), "record_type", page_id[1])
