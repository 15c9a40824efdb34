"""SimHash groups against a brute-force comparison of every pair."""

import random

import numpy as np
import pytest
import xxhash

from tabspark.llm import simhash
from tabspark.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "Ünder ünder", "a b c", "a b c d", "a b c d"]
    for _ in range(20):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(400)] = "edited"
            texts.append("\t".join(base))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fp string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fp % 2**64 for i, r in found.items()} == prints
    expected = plain_groups(prints, 4)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 30
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_crowded_subtries_are_dealt_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = {i: p for i, p in enumerate({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(250)})}
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fp long, rep long"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints, 4)


def test_trie_join_splits_a_large_frontier(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 8)
    values = np.sort(np.random.default_rng(3).integers(0, 1 << 12, 300).astype(np.uint64))
    values = np.unique(values)
    parent = simhash.trie_join(values, np.array([[0, len(values), 0, len(values)]]), 1).parent
    assert dict(enumerate(parent.tolist())) == plain_groups({i: int(v) for i, v in enumerate(values)}, 1)


@pytest.mark.parametrize("edges", [[(1, 1)], [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)]])
def test_components(spark, edges):
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 50 if n >= 50 else 0 for e in edges if e[0] != e[1] for n in e}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
