import random

import pytest

WORDS = ["the", "river", "ran", "past", "old", "mills", "and", "café", "under", "two", "bridges", "where", "boats", "lay"]


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)

    def prose(count):
        return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(count))

    out = {i: prose(rng.randrange(60, 200)) for i in range(40)}
    passage = prose(50)
    out |= {40 + i: f"{prose(20)} {passage} {prose(20)}" for i in range(5)}
    out |= {50 + i: out[3] for i in range(4)}  # exact copies
    for i in range(60, 70):  # near copies
        words = out[5].split()
        words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    out |= {80: None, 81: "", 82: " \n\t", 83: "one", 84: "one", 85: "One two", 86: "ab " * 300, 87: "x" * 5000,
            88: out[1] + " " + out[1], 89: "é" * 400}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The made-up documents, beside columns whose names clash with those of results."""
    rows = [(i, t, "x", i, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, start long, score double").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
