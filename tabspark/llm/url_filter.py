"""URL filters: rules first, then naive Bayes over the words of hosts and paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import ascii_lower, save, typed
from tabspark.workers import ship_by_value

ship_by_value(__name__)

LONGEST_WORD = 20       # letters of a word that segmentation looks up, at most
FEATURES = 1 << 16      # hashed words of the classifier
SMOOTHING = 0.001       # added to every count, so that no word rules a class out
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]

# Words of hosts that a training crawl doesn't want. Their pages are the classifier's examples.
UNWANTED = ["adult", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "viagra", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://``, and the path before query and fragment; empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return ascii_lower(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path begins ``path``, as (rule, verdict)."""
    found = None
    for verdict, top, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == top) | F.endswith(host, F.lit("." + top))) & F.startswith(path, F.lit(start))
        value = F.struct(F.lit(top + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def segment(name: str, known: list[tuple[int, int, int]], total: int) -> list[str]:
    """The most likely words of ``name``, given (start, length, count) of its parts that are words.

    Unknown parts cost more the longer they are.
    """
    by_start: dict[int, dict[int, int]] = {}
    for start, length, count in known:
        by_start.setdefault(start, {})[length] = count
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(name)
    for start in range(len(name)):
        counts = by_start.get(start, {})
        for length in range(1, min(LONGEST_WORD, len(name) - start) + 1):
            chance = np.log(counts[length] / total) if length in counts else np.log(10 / total) - length * np.log(10)
            best[start + length] = max(best[start + length], (best[start][0] + chance, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """The words of every distinct ``host``, split by a unigram model of ``counts`` (``word``, ``n``).

    Names between dots, digits and hyphens are split once however many hosts share them.
    """
    names = save(hosts.select("host", F.explode(F.array_distinct(F.split("host", "[^a-z]+"))).alias("name")).where("name <> ''"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    parts = names.select("name").distinct().select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("length"))
    known = parts.withColumn("word", F.expr("substring(name, start, length)")).join(counts, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct((F.col("start") - 1).alias("start"), "length", "n"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [segment(name.as_py(), [tuple(k.values()) for k in known.as_py()], total) for name, known in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    split = save(known.mapInArrow(run, "name string, words array<string>"))
    # The join is saved before hosts are put together, so that names which many hosts share can be dealt out.
    return save(names.join(split, "name").select("host", "words")).groupBy("host").agg(F.flatten(F.sort_array(F.collect_list("words"))).alias("words"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, unwanted: list[str] = UNWANTED) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest fitting rule decides. For other urls, multinomial naive Bayes
    weighs the words of host and path. Its examples of unwanted pages are those whose host
    has a word of ``unwanted``. Word frequencies for splitting hosts come from the text of all pages.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``unwanted_score``.
    Urls that are null or have no ``://`` have an empty host and path, and are
    allowed unless the words of most pages speak against it. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    urls = save(pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path")))
    seen = F.regexp_replace(ascii_lower(F.coalesce(F.col("html").cast("string"), F.lit(""))), "<[^>]*>", " ")
    text_words = pages.select(F.explode(F.split(seen, "[^a-z]+")).alias("word"))
    name_words = urls.select(F.explode(F.split(F.concat_ws("/", "host", ascii_lower(F.col("path"))), "[^a-z]+")).alias("word")).where(F.col("word").isin(unwanted))
    counts = save(text_words.unionByName(name_words).where(f"length(word) between 2 and {LONGEST_WORD}").groupBy("word").agg(F.count("*").alias("n")))

    split = save(host_words(urls.select("host").distinct(), counts))
    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.filter(F.split(ascii_lower(F.col("path")), "[^a-z]+"), lambda w: w != ""))
    known = save(urls.join(split, "host", "left").select(
        "page_id", "host", "path", F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")).alias("features"),
        F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, unwanted))), F.lit(False)).cast("int").alias("bad")))

    sizes = {r.bad: r["count"] for r in known.groupBy("bad").count().collect()}
    table = np.full((2, FEATURES), SMOOTHING)
    for r in known.select("bad", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect():   # FEATURES rows at most
        table[:, r.feature] += r.n - r.bad, r.bad
    weights = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())
    bias = float(np.log((sizes.get(1, 0) + 0.01) / (sizes.get(0, 0) + 0.01)))
    schema = "page_id long, host string, path string, unwanted_score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            sums = np.concatenate([[0.0], np.cumsum(weights[lists.flatten().to_numpy()])])
            at = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
            scores = 1 / (1 + np.exp(-np.clip(bias + sums[at[1:]] - sums[at[:-1]], -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores)], ["page_id", "host", "path", "unwanted_score"])

    scored = known.select("page_id", "host", "path", "features").mapInArrow(typed(run, schema), schema)
    decided = scored.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return decided.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("unwanted_score") > 0.5, "block").otherwise("allow")).alias("verdict"), "unwanted_score")
