"""Document toxicity learned from document labels only (multiple-instance learning).

Each sentence gets a probability from a linear model over its words. A document
is toxic if at least one sentence is, so its score is the noisy-or of its
sentences. Training sends the document's error back to the sentences that
caused it, which also tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.hashing import text_slices, words
from tessera.session import join_path

#: Labelled documents per class that training takes, in a fixed random order.
SAMPLE_PER_CLASS = 5000
FEATURES = 1 << 18
#: Only words count that occur in so many toxic training documents, and so many
#: times as often there as in others. Rarer ones would only be learned by heart.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 10

#: A-Z lower-cased; ASCII other than letters and digits becomes a blank.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


def sentences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into sentences at full stops, exclamation and question marks and line ends.

    Returns a feature number per word, the first word of each sentence, the
    text each sentence is in, and each word's first and end byte.
    """
    hashes, bounds, spans = words([t.translate(_PLAIN) for t in texts])
    stops = np.cumsum(_STOPS[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    sentence = stops[spans[:, 0] + offsets[text]] if len(text) else text
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (sentence[1:] != sentence[:-1])
    first = np.flatnonzero(new)
    return (hashes % np.uint64(FEATURES)).astype(np.int32), first, text[first], spans


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _probabilities(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Toxicity of each sentence; the last weight is the bias."""
    if not len(first):
        return np.empty(0)
    return _sigmoid(np.add.reduceat(weights[features], first) + weights[-1])


def _noisy_or(sentence: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    return 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(sentence, 1 - 1e-12)), count))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch, "text"):
            features, first, text, _ = sentences(texts)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            edges = np.append(first, len(features))
            rows = [{"features": features[edges[a]:edges[b]].tobytes(),
                     "first": (first[a:b] - edges[a]).astype(np.int32).tobytes()}
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            out = pa.RecordBatch.from_pylist(rows, schema=pa.schema([("features", pa.binary()), ("first", pa.binary())]))
            yield out.append_column("toxic", batch.column("toxic").slice(at, len(texts)))


def fit(labelled: DataFrame, rounds: int = 200, rate: float = 0.2, decay: float = 1e-6) -> np.ndarray:
    """Weights learned from rows of text and toxic (0 or 1).

    The input is a bounded sample: see ``SAMPLE_PER_CLASS``. Without rows of
    both classes the model knows nothing and every score is near zero.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        _features, "features binary, first binary, toxic int").collect()
    weights = np.zeros(FEATURES + 1)
    weights[-1] = -6
    rows = [r for r in rows if len(r.first)]
    if len({r.toxic for r in rows}) < 2:
        return weights
    parts = [np.frombuffer(r.features, dtype=np.int32) for r in rows]
    starts = [np.frombuffer(r.first, dtype=np.int32) for r in rows]
    features = np.concatenate(parts)
    first = np.concatenate([s + o for s, o in zip(starts, np.cumsum([0, *map(len, parts)]), strict=False)])
    text = np.repeat(np.arange(len(rows)), [len(s) for s in starts])
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    bad, good = (np.bincount(np.concatenate([np.unique(p) for p, y in zip(parts, toxic, strict=True) if y == side]),
                             minlength=FEATURES) for side in (True, False))
    telling = (bad >= LEAST_DOCUMENTS) & ((bad + 0.5) / toxic.sum() >= LEAST_RATIO * (good + 0.5) / (~toxic).sum())
    used = telling[features]
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))[used]
    features = features[used]
    speed, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        chance = _sigmoid(np.bincount(sentence, weights[features], len(first)) + weights[-1])
        whole = np.maximum(_noisy_or(chance, text, len(rows)), 1e-9)
        blame = chance * np.where(toxic, -(1 - whole) / whole, 1.0)[text]
        slope = np.append(np.bincount(features, blame[sentence], FEATURES), blame.sum()) / len(rows)
        slope[:-1] += decay * weights[:-1]
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope ** 2
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    return weights


_OFFENDING = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
#: Name for the text that is scored, beside columns that are carried along.
_TEXT = "text to score"


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch, _TEXT):
            features, first, text, spans = sentences(texts)
            chance = _probabilities(weights, features, first)
            total = _noisy_or(chance, text, len(texts))
            last = np.append(first[1:], len(features)) - 1
            found: list[list[dict]] = [[] for _ in texts]
            for i in np.flatnonzero(chance >= 0.5).tolist():
                found[text[i]].append({"start": spans[first[i], 0], "end": spans[last[i], 1], "score": chance[i]})
            out = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*out.columns[:-1], pa.array(np.clip(total, 0, 1)), pa.array(found, _OFFENDING)],
                [*out.schema.names[:-1], "score", "offending"])


def toxicity_scores(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                    carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Toxicity of every whole text: the columns in ``carry``, score (0 to 1) and offending.

    ``offending`` lists the sentences that are toxic on their own (score of 0.5
    or more) by their first and end byte. Texts without words score near 0.
    Rows may repeat. Of other columns only those in ``carry`` are kept; they
    can't be named score or offending.
    """
    rows = docs.select(*carry, F.col(text_col).alias(_TEXT))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(
        "score double, offending array<struct<start: long, end: long, score: double>>").fields])
    return rows.mapInArrow(partial(_score, weights=weights), schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on a bounded sample of labelled documents, one in five held out by id."""
    rows = labels.select("doc_id", "toxic").filter(~_held_out())
    # A sort with a limit keeps no more than that many rows per task.
    clean, toxic = (rows.filter(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
                    for side in (0, 1))
    return fit(docs.select("doc_id", "text").join(F.broadcast(clean.union(toxic)), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict per document, with the fold that was held out."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    weights = learn_toxicity(docs, spark.read.parquet(join_path(sf_dir, "labels.parquet")))
    return toxicity_scores(docs, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")
