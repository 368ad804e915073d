"""Tokens, packing, language, toxicity, leaks and addresses on made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.contamination import Item, contaminated_documents
from tessera.llm.hosts import judge_addresses, segment, word_counts
from tessera.llm.language import identify_language, learn_dictionaries
from tessera.llm.packing import pack, ranks_file
from tessera.llm.tokens import count_in_chunks, count_tokens
from tessera.llm.toxicity import fit, toxicity_scores

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


def test_token_counts(docs, texts):
    tokenizer = Tokenizer.from_file(WORDS)
    for row in count_tokens(docs, WORDS).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))


def test_chunks_count_like_the_whole():
    """Random strings of awkward characters, cut into tiny chunks."""
    tokenizer, rng = Tokenizer.from_file(WORDS), random.Random(1)
    letters = ["a", "é", "́", "İ", "'", "'re", " ", "\n", "<|endoftext|>", "漢", "12", "!?", "한"]
    for k in range(150):
        text = "x" * (700 * (k % 10 == 0)) + "".join(rng.choice(letters) for _ in range(rng.randrange(50, 600)))
        assert count_in_chunks(WORDS, text, 128, 40) == len(tokenizer.encode(text, add_special_tokens=False))


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = pack(docs, ranks_file(FOLDER), length=64).orderBy("sequence_id", "offset").collect()
    row, found = 0, {}
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == row  # gapless: every sequence but the last is full
        assert p.offset + p.length <= 64 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        row += p.length
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += p.ids
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def test_language(spark):
    """Two made-up languages with different syllables, one in five texts held out."""
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ver", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 50)]
    frame = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !?", "bb"), (202, "ka", None)],
                                  "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(frame, learn_dictionaries(frame.filter("doc_id % 5 > 0"))).collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows)
    assert [got[i].lang_pred for i in (200, 201)] == ["und", "und"] and got[202].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_language(frame, {}).collect()} == {"und"}


def test_a_language_with_long_texts_only(spark):
    """Made-up words; every text of one language is far longer than what is taken of it."""
    rows = [(i, "ka lo mi tu " * 10, "short") for i in range(9)] + [(10 + i, "zor bruk ' fnag wex " * 3000, "long") for i in range(9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_language(frame, learn_dictionaries(frame)).join(frame, "doc_id")
    assert got.filter("lang_pred = lang").count() == 18


def test_toxicity_finds_the_sentence(spark):
    """Made-up documents; those labelled toxic have one sentence with a bad word."""
    rng = random.Random(3)
    rows = []
    for i in range(200):
        lines = [" ".join(rng.choices(["sun", "tree", "road", "lake", "bird"], k=6)) for _ in range(8)]
        if i % 4 == 0:
            lines[i % 8] = f"you {rng.choice(['grobnik', 'FLARN'])} of a bird"
        rows.append((i, ". ".join(lines), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = fit(frame.filter("doc_id % 5 > 0"))
    extra = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "?!", 0)], frame.schema)
    got = {r.doc_id: r for r in toxicity_scores(frame.union(extra), weights).collect()}
    for i, text, toxic in rows:
        assert (got[i].score >= 0.5) == bool(toxic)
        assert [text[s.start:s.end].startswith("you ") for s in got[i].offending] == [True] * toxic
    assert max(got[i].score for i in (900, 901, 902)) < 0.5
    assert toxicity_scores(frame, fit(frame.filter("toxic = 0"))).filter("score >= 0.5").count() == 0


def distance(item, text):
    """Plain dynamic programme: edits of the item to its nearest part of the text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for letter in text:
        old, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            old, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, old + (own != letter))
        best = min(best, row[-1])
    return best


def test_edit_distance():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (70, 90))
        assert Item(0, item).best_match(text)[0] == distance(item, text)


def test_contamination(spark, docs, no_docs, texts):
    item = texts[2][:300].upper().replace(" ", "\n")
    changed = item[:50] + "?" + item[52:200] + "zz" + item[200:]
    tests = spark.createDataFrame([(1, item), (2, changed), (3, None), (4, "short"), (5, "q w e r t y " * 10)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in contaminated_documents(docs, tests).collect()}
    assert got.keys() == {(2, 1), (2, 2)} and got[2, 1] == 0 and 0 < got[2, 2] <= 4
    assert contaminated_documents(no_docs, tests).count() == 0
    assert contaminated_documents(docs, tests.limit(0)).count() == 0


def test_segmentation():
    counts = {"cheap": 5, "pills": 5, "pill": 2, "heap": 2, "free": 9}
    assert segment("cheappills", counts, 100) == ["cheap", "pills"]
    assert "".join(segment("freexyz", counts, 100)) == "freexyz" and segment("freexyz", counts, 100)[0] == "free"


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("https://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
    ("https://example.com/de/x#y", "example.com", "/de/x", "example.com/de/", "block"),
    ("https://w.org/fr/", "w.org", "/fr/", "org/fr/", "allow"),
    ("https://freecasino.com/", "freecasino.com", "/", None, "block"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_addresses(spark, url, host, path, rule, verdict):
    others = [(i, f"https://{name}.com/p", f"<title>{name}</title>") for i, name in
              enumerate(["garden", "casino-games", "casino", "free", "library", "museum", "free", "river"] * 2, 10)]
    pages = spark.createDataFrame([(1, url, None), (1, url, None), *others], "page_id long, url string, html string")
    rows = judge_addresses(pages).filter("page_id = 1").drop("score").collect()
    assert [tuple(r) for r in rows] == [(1, host, path, rule, verdict)] * 2


def test_joined_host_names_with_many_pages(spark):
    """Made-up pages: however often a joined name occurs, it is still split."""
    rows = [(i, f"https://freecasino.com/p{i}", "<title>page</title>") for i in range(40)]
    rows += [(100 + i, f"https://{name}.com/p", f"<title>{name}</title>") for i, name in
             enumerate(["garden", "casino", "free", "library", "museum", "river"] * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r.verdict for r in judge_addresses(pages).collect()}
    assert (got["freecasino.com"], got["garden.com"]) == ("block", "allow")


def test_words_come_from_whole_pages(spark):
    """Made-up pages whose bodies have the words, beside the joined name of their host."""
    html = ("<title>page</title><script>var casino;</script><p class='free'>A free, <b>free</b> casino."
            "Casino</p>&copy; freecasino.com. Also FreeCasino.com/free")
    pages = spark.createDataFrame([(i, f"https://freecasino.com/p{i}", html) for i in range(9)],
                                  "page_id long, url string, html string")
    counts = word_counts(pages.select("html"), spark.createDataFrame([("www.freecasino.com:80",)], "host string"))
    assert {r.word: r.n for r in counts.collect()} == {"page": 9, "free": 27, "casino": 18, "also": 9}
    assert {r.verdict for r in judge_addresses(pages).collect()} == {"block"}


def test_unwanted_word_that_no_page_has(spark):
    """Made-up pages whose words are parts of an unwanted one."""
    rows = [(i, f"https://{name}.com/", "be ts " * 50) for i, name in enumerate(["free-bets", "garden", "river", "lake"])]
    got = judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert got.orderBy("score").collect()[-1].host == "free-bets.com"
