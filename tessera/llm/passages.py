"""Remove passages of words that occur more than once (seed and extend).

Documents are joined on winnowed anchors (eight consecutive words). Around a
shared anchor the text is extended both ways, as far as a window reaches, and every
window there is compared by its hash: so thousands of places that share an anchor cost as many
comparisons, not their square. Every word inside a repeated stretch of at least ``window`` words
goes, at every place where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices, window_hashes, words
from tessera.llm.repeats import covered, pending_runs, run_lists, seed_runs, stretches, with_cuts
from tessera.session import join_path

#: Words of an anchor. Shorter ones meet by chance more often, longer ones make more rows.
ANCHOR = 8


def _extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows around each anchor left to settle, one row per stretch."""
    for batch in batches:
        batch = batch.filter(batch.column("runs").is_valid())
        runs = run_lists(batch)
        ids = batch.column("doc_id").to_pylist()
        out: dict[str, list] = {"doc_id": [], "start": [], "windows": []}
        for first, texts in text_slices(batch, "text"):
            hashes, bounds, _ = words(texts)
            for i in range(len(texts)):
                whole = window_hashes(hashes[bounds[i]:bounds[i + 1]], window)
                for start, size in zip(*runs[first + i][:2], strict=True):
                    out["doc_id"].append(ids[first + i])
                    out["start"].append(start)
                    out["windows"].append(whole[start:start + size].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["doc_id"], pa.int64()), pa.array(out["start"], pa.int32()),
             pa.array(out["windows"], pa.list_(pa.int64()))], list(out))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, rows = run_lists(batch), []
        ids = batch.column("doc_id").to_pylist()
        for first, texts in text_slices(batch, "text"):
            _, bounds, spans = words(texts)
            for i, text in enumerate(texts):
                span = spans[bounds[i]:bounds[i + 1]]
                gone = covered(*runs[first + i], window, len(span))
                kept = b" ".join([text[a:b] for a, b in span[~gone].tolist()])
                rows.append({"doc_id": ids[first + i], "n_words": len(span), "n_removed": int(gone.sum()),
                             "kept_text": kept.decode(),
                             "spans": [{"start": a, "end": b} for a, b in np.stack(stretches(gone), 1).tolist()]})
        yield pa.RecordBatch.from_pylist(rows, schema=_CUT)


_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("kept_text", pa.string()),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Cut every word that lies in a ``window`` words long sequence found more than once.

    The other place may be in the same document. Windows are judged on the
    texts as given. Words are separated by ASCII white space and compared
    unchanged.

    Returns one row per document: doc_id, n_words, n_removed, kept_text (the
    remaining words, joined by one blank) and spans (removed stretches, as
    word positions). A null, empty or blank text has no words and an empty
    kept_text; texts shorter than the window are kept. Other columns of
    ``docs`` are not looked at, whatever their names. Ids must be unique.
    """
    places = seed_runs(docs, id_col, text_col, words, window, ANCHOR, "anywhere")
    hit = (pending_runs(docs, places, id_col, text_col)
           .mapInArrow(partial(_extend, window=window), "doc_id long, start int, windows array<long>")
           .select("doc_id", F.posexplode("windows").alias("shift", "hash"), "start")
           .select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "hash"))
    # Several places of one window fold into one row per task before they meet.
    again = hit.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    found = hit.join(again, "hash").select("doc_id", "start", F.lit(1).alias("size"))
    return with_cuts(docs, places, found, id_col, text_col).mapInArrow(
        partial(_cut, window=window),
        "doc_id long, n_words long, n_removed long, kept_text string, "
        "spans array<struct<start: long, end: long>>")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words kept and removed per document, with a digest of the kept text."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
