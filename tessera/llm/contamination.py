"""Find benchmark items in documents, small changes included (pigeonhole matching).

An item of n characters may differ in a fixed share of them, say e. Cut into
e + 1 pieces, at least one piece must then occur unchanged. All pieces of all
items are looked up in one scan of each text, and only around such hits is the
edit distance computed, with Myers' bit-parallel method.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_path

#: Edits allowed per character of an item.
ERROR_SHARE = 0.06
#: Items of fewer characters (after normalising) could match by chance: they must occur unchanged, as whole words.
SHORT = 40
#: Characters of the items looked up in one scan of the documents; larger test sets take several.
BLOCK_CHARACTERS = 4_000_000


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").lower().split())


class Item:
    """A benchmark item ready for matching."""

    def __init__(self, item_id: int, text: str) -> None:
        self.item_id, self.text = item_id, text
        self.errors = int(len(text) * ERROR_SHARE) if len(text) >= SHORT else 0
        self.masks: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.masks[letter] = self.masks.get(letter, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Offset and text of each piece."""
        count = self.errors + 1
        cuts = [len(self.text) * i // count for i in range(count + 1)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield a, self.text[a:b]

    def best_match(self, text: str) -> tuple[int, int]:
        """Smallest edit distance of the item to any part of ``text``, and where that part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        up, down, distance = full, 0, size
        best = (size, 0)
        for end, letter in enumerate(text, 1):
            equal = self.masks.get(letter, 0)
            across = (((equal & up) + up) ^ up) | equal
            rise = down | ~(across | up) & full
            fall = up & across
            if rise & top:
                distance += 1
            elif fall & top:
                distance -= 1
                if distance < best[0]:
                    best = distance, end
            rise, fall, equal = rise << 1, fall << 1, equal | down
            up = (fall | ~(equal | rise)) & full
            down = rise & equal & full
        return best


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> ahocorasick.Automaton:
    """All pieces of all items, each with the items and offsets it stands for."""
    found: dict[str, list] = {}
    for item in (Item(*row) for row in items):
        for offset, piece in item.pieces():
            found.setdefault(piece, []).append((item, offset + len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


def _inside_word(text: str, begin: int, end: int) -> bool:
    """Whether a letter or digit goes on beyond either end of a match."""
    return any(text[a:a + 2].isalnum() for a in (begin - 1, end - 1) if 0 <= a < len(text) - 1)


_HIT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64()), ("end", pa.int64())])


def _match(batches: Iterator[pa.RecordBatch], items: tuple[tuple[int, str], ...]) -> Iterator[pa.RecordBatch]:
    index = _index(items)
    for batch in batches:
        rows = []
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            text = normalise(value.as_py())
            spots: dict[Item, list[list[int]]] = {}
            for last, uses in index.iter(text):
                for item, used in uses:
                    if len(item.text) < SHORT and _inside_word(text, last + 1 - used, last + 1):
                        continue
                    begin = last + 1 - used - item.errors
                    end = begin + len(item.text) + 2 * item.errors
                    known = spots.setdefault(item, [])
                    if known and begin <= known[-1][1] and end >= known[-1][0]:
                        known[-1] = [min(begin, known[-1][0]), max(end, known[-1][1])]
                    else:
                        known.append([begin, end])
            for item, regions in spots.items():
                best = min((distance, max(a, 0) + end) for a, b in regions
                           for distance, end in [item.best_match(text[max(a, 0):b])])
                if best[0] <= item.errors:
                    rows.append({"doc_id": doc_id, "item_id": item.item_id, "distance": best[0], "end": best[1]})
        yield pa.RecordBatch.from_pylist(rows, schema=_HIT)


def _blocks(items: Iterator[tuple[int, str]]) -> Iterator[tuple[tuple[int, str], ...]]:
    """Items in groups of about ``BLOCK_CHARACTERS`` characters."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item[1])
        if size >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents, as they are or slightly changed.

    ``benchmark`` has item_id and text. Returns one row per document and item:
    doc_id, item_id, distance (edits, after normalising case and white space)
    and end (where the best match ends in the normalised text). Null and empty texts and
    items match nothing. Items under ``SHORT`` characters must occur as they are, as whole words. Repeated items
    give a row each time. Other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = ((r.item_id, normalise(r.text)) for r in benchmark.select("item_id", "text").toLocalIterator())
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long, end long")
    for block in _blocks(i for i in items if i[1]):
        found = found.union(texts.mapInArrow(partial(_match, items=block),
                                             "doc_id long, item_id long, distance long, end long"))
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return contaminated_documents(spark.read.parquet(join_path(sf_dir, "documents.parquet")),
                                  spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))
