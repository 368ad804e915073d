"""Pack tokenised documents into training sequences (concatenate and cut).

All documents form one long row of tokens that is cut every ``length`` tokens.
The first pass tokenises and counts within each partition; prefix sums over the
partitions' totals then tell where each one begins; the second pass cuts. Only
one number per partition goes through Spark's driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.tables import saved
from tessera.session import join_path

LENGTH = 2048
#: The id that closes every document.
END_OF_DOCUMENT = 1
#: How byte-level BPE splits text before merging (the vocabulary's own pattern).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _tokenise(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = partial(_encoding(path).encode, allowed_special="all")
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        for first, texts in text_slices(batch, "text"):
            ids = [np.array([*encode(t.decode()), END_OF_DOCUMENT], dtype=np.uint16) for t in texts]
            ends = total + np.cumsum([len(x) for x in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(np.full(len(ids), part, dtype=np.int32)),
                 pa.array(ends, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                ["doc_id", "part", "end", "ids"])
            total = int(ends[-1])


_PIECE = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "sequence_id", "offset")] + [("ids", pa.list_(pa.int32()))])


def _cut(batches: Iterator[pa.RecordBatch], length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, end, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "end", "ids")), strict=True):
            ids = np.frombuffer(packed, dtype=np.uint16)
            place, start = end - len(ids), 0
            while start < len(ids):
                size = min(length - (place + start) % length, len(ids) - start)
                piece = ids[start:start + size].astype("<u4")
                rows.append({"doc_id": doc, "start": start, "length": size, "ids_crc32": zlib.crc32(piece.tobytes()),
                             "doc_tokens": len(ids), "sequence_id": (place + start) // length,
                             "offset": (place + start) % length, "ids": piece.astype(np.int32) if with_ids else None})
                start += size
        yield pa.RecordBatch.from_pylist(rows, schema=_PIECE)


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
         with_ids: bool = True) -> DataFrame:
    """Cut all documents, end to end, into sequences of ``length`` tokens.

    Returns one row per piece: doc_id, start (its document's tokens before it),
    length, ids_crc32 (over little-endian 32-bit ids), doc_tokens, sequence_id,
    offset within the sequence and the token ids (null without ``with_ids``).
    Every sequence but the last is full. Null and empty texts are one closing
    token. ``ranks_path`` is a rank file of at most 65,536 ids that every
    executor can open.
    """
    tokens = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                   .mapInArrow(partial(_tokenise, path=ranks_path), "doc_id long, part int, end long, ids binary"),
                   "tokens")
    totals = sorted(tokens.groupBy("part").agg(F.max("end")).collect())
    begins = np.cumsum([0, *(total for _, total in totals)]).tolist()
    starts = docs.sparkSession.createDataFrame(
        [(part, begin) for (part, _), begin in zip(totals, begins, strict=False)], "part int, begin long")
    return (tokens.join(F.broadcast(starts), "part").select("doc_id", (F.col("begin") + F.col("end")).alias("end"), "ids")
            .mapInArrow(partial(_cut, length=length, with_ids=with_ids),
                        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                        "offset long, ids array<int>"))


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return pack(docs, ranks_file(), with_ids=False).drop("ids")
