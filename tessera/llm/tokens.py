"""Count tokens of whole texts, huge ones included.

Ordinary texts fall apart at blanks, where this kind of tokenizer always ends a
token, so each distinct word is encoded once per task. A huge text goes
through the tokenizer in overlapping chunks: two neighbours are spliced at a
place in their overlap where both begin a new word, and if they agree nowhere,
the overlap is widened.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_path

#: Characters from which a text counts as huge; also the length of a chunk.
CHUNK = 1 << 15
OVERLAP = 256
#: A word's end is certain this far before the end of a chunk: longer than any
#: look-ahead of the split pattern and any special token.
CERTAIN = 32
#: Distinct words whose counts a task remembers.
REMEMBERED = 1_000_000


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounts(dict):
    """Tokens of each word seen so far."""

    def __init__(self, path: str) -> None:
        super().__init__({"": 0})
        self.tokenizer = _tokenizer(path)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = count = len(self.tokenizer.encode(word, add_special_tokens=False))
        return count


_counts = lru_cache(maxsize=1)(WordCounts)


def _chunk(tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, int]:
    """Where words begin (place in the text, number of tokens before), and all tokens."""
    encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
    word = np.array(encoding.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    places = np.array([a for a, _ in encoding.offsets], dtype=np.int64)[first] + start
    return np.stack([places, first], axis=1), len(word)


def _separable(text: str, at: int) -> bool:
    """Whether neither Unicode composition reaches across this place, nor lower-casing
    makes several characters of the one here (they could begin two words at once)."""
    if len(text[at].lower()) > 1:
        return False
    left, right = text[max(at - CERTAIN, 0):at], text[at:at + CERTAIN]
    nfc = partial(unicodedata.normalize, "NFC")
    return nfc(left) + nfc(right) == nfc(left + right)


def count_in_chunks(path: str, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text`` from overlapping chunks.

    The split into words looks only ahead. So the first chunk is right up to
    just before its end, and wherever a later chunk begins a word at a place
    where the one before (already proven right) does too, it is right from
    there on.
    """
    tokenizer = _tokenizer(path)
    start, end = 0, min(chunk, len(text))
    marks, total = _chunk(tokenizer, text, start, end)
    done, since = 0, 0  # tokens counted for good; tokens of this chunk that they include or skip
    while end < len(text):
        width, splice = overlap, None
        while splice is None and width < end - start:
            begin, stop = end - width, min(end - width + chunk, len(text))
            later, count = _chunk(tokenizer, text, begin, stop)
            _, mine, theirs = np.intersect1d(marks[marks[:, 0] <= end - CERTAIN, 0], later[:, 0], return_indices=True)
            splice = next(((marks[i, 1], later[j, 1]) for i, j in zip(mine, theirs, strict=True)
                           if later[j, 0] > begin and marks[i, 1] >= since and _separable(text, int(later[j, 0]))), None)
            width *= 2
        if splice is None:  # one word fills the chunk: make the chunk longer instead
            end = min(end + (end - start), len(text))
            marks, total = _chunk(tokenizer, text, start, end)
            continue
        done += int(splice[0]) - since
        marks, total, since, start, end = later, count, int(splice[1]), begin, stop
    return done + total - since


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counts = _counts(path)
    for batch in batches:
        tokens = [count_in_chunks(path, text) if len(text) > CHUNK
                  else sum(map(counts.__getitem__, text.replace("\n", " ").split(" ")))
                  for text in (t.as_py() or "" for t in batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every whole text: doc_id, n_bytes (UTF-8) and n_tokens.

    Counts are those of the tokenizer file for the text in one piece, without
    added tokens; special strings inside a text count as the one token they
    stand for. The tokenizer must end its tokens at white space. A null text
    counts as empty. Other columns of ``docs`` are not looked at.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        partial(_count, path=tokenizer_path), "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(join_path(sf_dir, "documents.parquet")), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)
