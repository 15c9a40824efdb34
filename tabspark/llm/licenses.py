"""License notices: fixed phrases, and an exact set-similarity join with known notices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import ascii_lower, save

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"   # ASCII other than digits and lower-case letters

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of widely used license notices.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def spaced(text: Column) -> Column:
    """Words of ``text`` (lower case) with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), NO_WORD, " ")


def word_count(spaced_words: Column) -> Column:
    return F.length(spaced_words) - F.length(F.translate(spaced_words, " ", "")) - 1


def phrase_places(words: Column, phrase: str) -> Column:
    """How often the words of ``phrase`` stand in a row in ``words``, and the first and last of these places."""
    first, _, rest = phrase.partition(" ")
    parts = F.split(words, f"(?<= ){first}(?= {rest} )" if rest else f"(?<= ){first}(?= )", -1)
    last = word_count(words) - word_count(F.element_at(parts, -1)) - 1
    found = F.struct((F.size(parts) - 1).cast("long").alias("n"), word_count(parts[0]).cast("long").alias("first"), last.cast("long").alias("last"))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def token_order(words: DataFrame, notices: dict[str, str]) -> list[str]:
    """All tokens of ``notices``, those in the fewest rows of ``words`` first. Their number is that of the notices' words."""
    tokens = sorted({t for notice in notices.values() for t in notice_tokens(notice)})
    counted = words.select(F.explode(F.array_intersect(F.array(*map(F.lit, tokens)), F.split("words", " "))).alias("token")).groupBy("token").count()
    seen = {r["token"]: r["count"] for r in counted.collect()}
    return sorted(tokens, key=lambda t: (seen.get(t, 0), t))


def notice_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def notice_tokens(notice: str) -> set[str]:
    return set(notice_words(notice))


def word_blocks(words: Column, longest: int, ranked: Column) -> Column:
    """The tokens of ``ranked`` in overlapping runs of twice ``longest`` words. Any run of one and a half times ``longest`` lies whole in one of them."""
    # The outer array has one element, so that the text is split once and not for every block.
    return F.flatten(F.transform(F.array(F.split(words, " ")), lambda held: F.transform(
        F.sequence(F.lit(1), F.size(held), F.lit(max(1, longest // 2))), lambda at: F.array_intersect(ranked, F.slice(held, at, 2 * longest)))))


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """License phrases and notices in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    A block of twice as many words as the longest notice has holds a notice if it has at least ``threshold`` of the
    notice's distinct words, however its lines are broken. Blocks and notices are joined on tokens in the
    order of their frequency in all texts: a block that holds a notice has one of its rarest
    tokens (prefix), enough tokens in all (length), and enough after that token (position).
    Only pairs that pass are compared in full.

    Returns one row per row: ``n_words``, the count and places of the phrases, their labels,
    all labels, and ``score``, the largest share of a notice's words that is found, 1 for a phrase.
    Null and empty texts have no words or labels. Repeated rows are judged
    alike, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    order = token_order(texts.select(spaced(F.col("text")).alias("words")), notices)
    plans = []
    for name, notice in notices.items():
        tokens = sorted(notice_tokens(notice), key=order.index)
        need = -int(-threshold * len(tokens) // 1)
        plans += [(name, token, at, need, tokens) for at, token in enumerate(tokens[:len(tokens) - need + 1])]
    rare = F.array(*map(F.lit, sorted({p[1] for p in plans})))
    ranked = F.array(*map(F.lit, order))

    blocks = word_blocks(F.col("words"), max(len(notice_words(notice)) for notice in notices.values()), ranked)
    places = F.array(*(phrase_places(F.col("words"), phrase) for phrase in PHRASES))
    labels = F.array(*(F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()))
    base = save(
        texts.withColumn("words", spaced(F.col("text")))
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", word_count(F.col("words")).cast("long").alias("n_words"),
            F.filter(places, lambda p: p.isNotNull()).alias("places"), F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base_labels"),
            F.when(F.arrays_overlap(F.split("words", " "), rare), F.array_distinct(blocks)).alias("blocks"))
    )

    index = F.array(*(F.struct(F.lit(name).alias("label"), F.lit(token).alias("token"), F.lit(at).alias("at"), F.lit(need).alias("need"), F.array(*map(F.lit, tokens)).alias("tokens")) for name, token, at, need, tokens in plans))
    notice_index = docs.sparkSession.range(1).select(F.inline(index))
    held = base.where("blocks is not null").select("row", F.explode("blocks").alias("block")).select("row", "block", F.posexplode("block").alias("place", "token"))
    size, own = F.size("block"), F.size("tokens")
    may_hold = (size >= F.col("need")) & (F.least("place", "at") + 1 + F.least(size - F.col("place"), own - F.col("at")) - 1 >= F.col("need"))
    shared = F.size(F.array_intersect("block", "tokens"))
    found = (
        held.join(F.broadcast(notice_index), "token").where(may_hold).where(shared >= F.col("need"))   # the notices are a parameter, not data
        .groupBy("row").agg(F.collect_set("label").alias("labels"), F.max(shared / own).alias("score"))
    )
    total = reduce(lambda a, b: a + b, [F.coalesce(F.get("places", F.lit(i))["n"], F.lit(0)) for i in range(len(PHRASES))])
    return base.join(found, "row", "left").select(
        "doc_id", "n_words", total.cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"), F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
