"""Judge web addresses by rules, and by the words in their names where no rule fits.

Host names run words together ("cheappills"). A unigram model splits them into
the likeliest words, and a multinomial naive Bayes model scores the words of
host and path. It learns from addresses whose host names a plainly unwanted
subject, and so picks up the words that keep such company.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.session import join_path

#: Verdicts by host and path prefix. A rule holds for all subdomains; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words that mark an unwanted site when they stand in its host name.
UNWANTED = ("spam", "casino", "bets", "poker", "pills", "viagra", "adult", "porn", "xxx", "ads", "malware", "phishing")
#: Longest word that segmentation looks for.
LONGEST = 20
#: Distinct runs of letters that a task counts before it hands them on.
HELD = 1_000_000


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        out = F.when(fits, rule).otherwise(out)
    return out


def _pieces(text: Column) -> Column:
    """Runs of letters, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda x: x != "")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count what stands between blanks and signs in texts without their markup.
    Dots and hyphens stay, so that addresses can be told from words."""
    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["run", "n"])

    seen: Counter[str] = Counter()
    for batch in batches:
        text = pc.replace_substring_regex(
            batch.column(0), r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
        text = pa.array([t and unescape(t) for t in text.to_pylist()], pa.string())
        runs = pc.split_pattern_regex(pc.utf8_lower(text), r"[^\p{L}\p{N}.-]+").flatten()
        for run in runs.value_counts().to_pylist():
            seen[run["values"]] += run["counts"]
        if len(seen) > HELD:
            yield packed()
            seen.clear()
    yield packed()


def word_counts(texts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Words that occur more than once in the texts (one column): word, n.

    Host names in the texts don't count. They are what is to be split: as
    words, those of sites with many pages would be likelier than their parts.
    A dotted run is a host name if it ends like one of ``hosts``.
    """
    runs = (texts.mapInArrow(_runs, "run string, n long").groupBy(F.btrim("run", F.lit(".-")).alias("run"))
            .agg(F.sum("n").alias("n")))
    # There are few top-level domains, and most dotted runs share one.
    ends = hosts.select(F.regexp_extract("host", r"\.(\p{L}[^.:]*)\.?(:\d*)?$", 1).alias("end")).filter("end <> ''").distinct()
    end = F.when(F.contains("run", F.lit(".")), F.substring_index("run", ".", -1))
    return (runs.withColumn("end", end).join(F.broadcast(ends), "end", "left_anti")
            .select(F.explode(_pieces(F.col("run"))).alias("word"), "n")
            .filter(F.length("word").between(2, LONGEST)).groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1"))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Likeliest split of ``name`` into words (Viterbi). Unknown words cost more per letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for begin in range(max(0, end - LONGEST), end):
            count = counts.get(name[begin:end])
            cost = math.log(total / count) if count else math.log(total) + 3.0 * (end - begin)
            options.append((best[begin][0] + cost, begin))
        best.append(min(options))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def _segment(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("name").to_pylist()
        words = [segment(name, {w["word"]: w["n"] for w in known}, total)
                 for name, known in zip(names, batch.column("known").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(words, pa.list_(pa.string()))], ["name", "words"])


def segmented_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct name into words: name, words.

    ``counts`` has word and n. Only words that occur inside a name meet it, so
    neither the names nor the vocabulary need to fit into one place.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    inside = names.select("name", F.explode(F.expr(
        f"array_distinct(flatten(transform(sequence(1, length(name)), i -> transform("
        f"sequence(1, least({LONGEST}, length(name) - i + 1)), n -> substring(name, i, n)))))")).alias("word"))
    known = inside.join(counts, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
    return known.mapInArrow(partial(_segment, total=int(total)), "name string, words array<string>")


def judge_addresses(pages: DataFrame, rules: dict[str, str] = RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the one that decided, or null), verdict
    (allow or block) and score (log odds of block by the words alone). A null
    address or one without ``://`` has an empty host and path; without words
    the share of unwanted sites decides. Repeated rows are judged each time.
    """
    host, path = address_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = judged.select("host", "path").distinct()

    counts = saved(word_counts(pages.select("html").union(places.select("path")), places.select("host")), "words")
    names = places.select(F.explode(_pieces(F.col("host"))).alias("name"))
    # A name that is an unwanted word stays whole, also if no page has that word.
    split = segmented_names(names.distinct(), counts).withColumn(
        "words", F.when(F.col("name").isin(*unwanted), F.array("name")).otherwise(F.col("words")))

    hosts = (places.select("host").distinct().select("host", F.explode(_pieces(F.col("host"))).alias("name"))
             .join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")))
    tokens = places.join(hosts, "host", "left").select(
        "host", "path", F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, unwanted))), F.lit(False)).alias("bad"),
        F.concat(F.coalesce("words", F.array().cast("array<string>")), _pieces(F.col("path"))).alias("words"))
    rows = tokens.select("host", "path", "bad", F.explode("words").alias("word"))
    seen = rows.groupBy("word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    sums = seen.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    size, bad, good = (x or 0 for x in sums)
    prior = tokens.agg(F.log((F.count_if("bad") + 1) / (F.count_if(~F.col("bad")) + 1))).first()[0]
    weight = seen.select("word", (F.log((F.col("bad") + 1) / F.lit(bad + size + 1))
                                  - F.log((F.col("good") + 1) / F.lit(good + size + 1))).alias("weight"))
    scores = rows.join(weight, "word").groupBy("host", "path").agg((F.sum("weight") + prior).alias("score"))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    return (judged.join(scores, ["host", "path"], "left").withColumn("score", F.coalesce("score", F.lit(prior)))
            .withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", F.coalesce(
                verdicts[F.col("rule")], F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every address of the pages table."""
    return judge_addresses(spark.read.parquet(join_path(sf_dir, "pages.parquet")))
