"""Text functions compared with plain-Python versions on random made-up
strings that mix letters, Vietnamese diacritics, punctuation, tabs, other
white space and stop words."""

import random
import re

from pyspark.sql import functions as F

from tessera.functions import clean_text, parse_decimal, split_tags, strip_controls, tokenize
from tessera.plans import reviews as V

ALPHABET = list("abcxyzÀÁẢạđĐươ") + [" ", "  ", "\t", ",", ".", '"', "(", ")", "*", "|",
                                     "\n", "\x0b", "\r", "THE", "the", "big room"]
STOP = ["the", "ạ", "big room", "x"]


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 30))) for _ in range(n)]


def py_tokenize(text):
    return [t for t in re.split(r'[ ",()*]+', text) if t]


def py_clean(text, stop):
    return " ".join(w for w in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if w and w not in stop)


def test_tokenize_and_clean_match_python(spark):
    texts = random_texts(400, 1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tokenize(F.lower("t")).alias("tok"),
                     clean_text("t", STOP).alias("clean")).collect()
    for r in rows:
        assert r.tok == py_tokenize(texts[r.i].lower())
        assert r.clean == py_clean(texts[r.i], set(STOP))


def test_counted_clean_tokens_match_python(spark):
    texts = random_texts(300, 2)
    rows = [(str(i), t, "A", "C" if i % 3 else None, "positive") for i, t in enumerate(texts)]
    rev = spark.createDataFrame(rows, "id string, review string, aspect string, category string,"
                                      " sentiment string")
    stop = spark.createDataFrame([(w.upper() + " ",) for w in STOP], "word string")
    got = {(r.category, r.word): r["count"] for r in
           V.cleaned_tokens(rev, stop, ["category"]).groupBy("category", "word").count().collect()}
    want = {}
    for _, t, _, c, _ in rows:
        for tok in py_tokenize(py_clean(t, set(STOP))):
            want[(c, tok)] = want.get((c, tok), 0) + 1
    assert got == want


def test_decimal_parsing_matches_python(spark):
    samples = ["4", "4.", ".5", "+3.5", "-1", " 3.5\t", "1e3", "NaN", "inf", "4,5", "", "x",
               "--1", "3.5.1", "0007", "1" * 400]

    def py_parse(s):
        s = s.strip(" \t\n\x0b\f\r")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
            return None
        v = float(s)
        return v if v not in (float("inf"), float("-inf")) else None

    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.v for r in df.select(parse_decimal("s").alias("v")).collect()]
    assert got == [py_parse(s) for s in samples]


def test_tags_and_stop_entries(spark):
    df = spark.createDataFrame([("A| B |A||c ",), ("\x01 Word\t",)], "s string")
    rows = df.select(split_tags("s").alias("tags"), strip_controls("s").alias("stripped")).collect()
    assert rows[0].tags == ["A", "B", "c"]
    assert rows[1].stripped == "Word"
