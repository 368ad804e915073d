"""Language identification by compression.

Each language has a dictionary of plain sample text. A text is compressed with
every dictionary in turn, and belongs to the language that makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import join_path

#: Training texts per language, in a fixed random order, and the most characters taken of one, from a random place.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 200, 20_000
#: Sample text per language that texts are compared with.
DICTIONARY_BYTES = 1 << 17
#: Texts are compressed in pieces of this size, so that the dictionary counts to the end.
PIECE = 1 << 12
LEVEL = 3
#: A language must save this share over the runner-up, else the text counts as unsure.
LEAST_MARGIN = 0.02
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: ASCII other than letters becomes a blank: case and marks say little about the language.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _plain(text: str) -> bytes:
    return text.lower().encode().translate(_LETTERS)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from rows of doc_id, text and lang, the commonest
    language first. Takes a bounded sample: whole texts, and parts of very long ones."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    spare = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))
    part = F.substring("text", (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int"), F.lit(SAMPLE_CHARACTERS))
    sample = (rows.withColumn("text", part).withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= SAMPLE_TEXTS).select("lang", "place", "text").collect())
    out = {}
    for lang in sorted({r.lang for r in sample}, key=lambda x: (-sizes[x], x)):
        texts = [_plain(r.text) for r in sorted(sample, key=lambda r: r.place) if r.lang == lang]
        share = DICTIONARY_BYTES // len(texts) + 1
        # Short texts leave room that longer ones fill.
        while sum(min(len(t), share) for t in texts) < DICTIONARY_BYTES and share < 4 * SAMPLE_CHARACTERS:
            share *= 2
        out[lang] = b"\n".join(t[:share] for t in texts)[:DICTIONARY_BYTES]
    return out


@lru_cache(maxsize=256)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _classify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    langs = list(dictionaries)
    compress = [_compressor(d).compress for d in dictionaries.values()]
    for batch in batches:
        found, scores, margins = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            if not langs or not _LETTER.search(text):
                found.append(UNDETERMINED), scores.append(0.0), margins.append(0.0)
                continue
            data = _plain(text)
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            size = np.array([sum(len(c(p)) for p in pieces) for c in compress], dtype=np.float64)
            best = int(size.argmin())
            found.append(langs[best])
            scores.append(float(1 / np.exp2(np.maximum(size[best] - size, -60)).sum()))
            rest = np.delete(size, best)
            margins.append(float(1 - size[best] / rest.min()) if len(rest) else 1.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64()),
             pa.array([m >= LEAST_MARGIN for m in margins], pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score and accepted.

    ``score`` is the winner's share when every byte saved doubles a language's
    odds. ``accepted`` is false where the runner-up comes close; callers who
    would rather have no answer than a doubtful one drop those. Texts that are
    null or have no letter are ``und``, with score 0, not accepted. In a tie
    the commoner language wins. Other columns of ``docs`` are not looked at.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_classify, dictionaries=dictionaries), "doc_id long, lang_pred string, score double, accepted boolean")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language per document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return identify_language(docs, learn_dictionaries(docs.filter(~_held_out()))).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")
