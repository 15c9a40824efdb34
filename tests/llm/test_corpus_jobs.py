"""Exact groups, source mix, benchmark leaks, token packing and the stages that join them."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabspark.llm import decontaminate, exact_dedup, mixing, packing, simhash, toxicity

TEXTS = [None, "", " \n", "one two", "onetwo ", "o ne two", "ONE two", "x " * 5_000, "a\u00a0b", "ab", "one two"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(8)
    texts = TEXTS + [" ".join(rng.choices(["red", "green", "blue"], k=rng.randrange(40))) for _ in range(150)]
    rows = [(i, t, [None, "a", "b", "é"][i % 4], "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, band string, size int")


def test_exact_groups_match_plain_grouping(odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    for snapshot in (F.col("doc_id") % 2 == 0, F.lit(False), F.lit(True)):
        assert {r.doc_id: tuple(r[1:]) for r in exact_dedup.exact_groups(odd_docs, snapshot).collect()} == expected
    assert exact_dedup.exact_groups(odd_docs.limit(0), F.lit(True)).count() == 0


def test_exact_groups_of_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, " a"), (None, "b"), (None, None)], "doc_id long, text string")
    found = exact_dedup.exact_groups(docs, F.lit(False)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 2, True), (1, 2, 2, False), (2, 2, 2, True), (None, 1, 2, False), (None, None, 1, True)]


def test_texts_of_one_digest_are_compared(spark):
    texts = spark.createDataFrame([(b"1", "a"), (b"1", "a"), (b"2", "a"), (b"2", "b"), (b"3", "x")], "digest binary, text string")
    assert [r.digest for r in exact_dedup.differing_texts(texts).collect()] == [b"2"]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 50_000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
    built = exact_dedup.build_filter(keys)
    assert exact_dedup.in_filter(keys, *built).all()
    others = rng.integers(0, 2**63, 20_000).astype(np.uint64)
    assert exact_dedup.in_filter(others, *built).mean() < 0.02
    assert len(built[2]) < 1.5 * n + 5_000


def plain_targets(sizes):
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 3 * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, None: 1}, {"a": 1000, "b": 1, "c": 5, "d": 0, "é": 40}, {"a": 0}])
def test_targets_share_the_excess(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(odd_docs):
    rows = mixing.document_copies(odd_docs.where("length(text) < 5000 or text is null")).collect()
    again = mixing.document_copies(odd_docs.where("length(text) < 5000 or text is null").repartition(7)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len(rows) == odd_docs.count() - 1 and all(0 <= r.copies <= 3 for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source_size] += r.size * r.copies
        target[r.source_size] = r.target
    assert all(abs(taken[s] - t) < 0.05 * t for s, t in target.items())
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_leaks_survive_edits(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("an", "or", "is", "et", "um", "ip")]
    items = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)] + [None, ""]
    docs, expected = [(0, None), (1, ""), (2, " ".join(rng.choices(words, k=3000)))], set()
    for i, item in enumerate(items[:60]):
        held = item.upper().split()
        for _ in range(len(held) // 10):
            held[rng.randrange(len(held))] = "Edited,"
        if len(held) >= 12:
            docs.append((100 + i, " ".join([*["other"] * rng.randrange(50), *held, *["text."] * 5])))
            expected.add((100 + i, i))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.find_leaks(table, bench).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert len(found & expected) >= 0.95 * len(expected)
    assert all(r.edits <= 0.2 * r.item_words for r in rows)
    assert not {r.doc_id for r in rows} & {0, 1}
    assert decontaminate.find_leaks(table, bench.limit(0)).count() == 0
    assert decontaminate.find_leaks(table.limit(0), bench).count() == 0


def test_leak_may_open_the_first_text_without_its_first_words():
    items = [[f"{name}{i}" for i in range(50)] for name in "abcdefghijklmnopqrst"]
    index = decontaminate.build_index(list(range(20)), [" ".join(item) for item in items])
    for number, item in enumerate(items):
        cut = " ".join(item[5:])
        for texts in ([cut], ["other text", cut]):
            assert [leak[:3] for leak in decontaminate.leaks_in(index, pa.array(texts), 0.8)] == [(len(texts) - 1, number, 5)]


@pytest.mark.parametrize("n", [200, 400, 800])
def test_long_leaks_survive_clustered_edits(n):
    rng = random.Random(n)
    items = [rng.choices([f"w{i}" for i in range(3000)], k=n) for _ in range(30)]
    texts, run = [], min(n // 15, 40)
    for item in items:
        held = list(item)
        for start in (0, n // 2 - run // 2, n - run):
            held[start:start + run] = ["edited"] * run
        texts.append(" ".join(["before", *held, "after"]))
    index = decontaminate.build_index(list(range(30)), [" ".join(item) for item in items])
    assert {leak[:2] for leak in decontaminate.leaks_in(index, pa.array(texts), 0.8)} == {(i, i) for i in range(30)}


@pytest.mark.parametrize("runs", [None, 1, 2, 4])
@pytest.mark.parametrize("n", [15, 16, 20, 29, 30, 45, 70, 100])
def test_leaks_survive_edits_of_a_fifth_of_any_item(n, runs):
    """``runs`` of edited words, or single ones all over the item."""
    rng = random.Random(n)
    words = [f"w{i}" for i in range(3000)]
    items = [rng.choices(words, k=n) for _ in range(100)]
    texts = []
    for item in items:
        edits, held = n // 5, list(item)
        if runs is None:
            places = rng.sample(range(n), edits)
        else:
            gaps = sorted(rng.choices(range(n - edits + 1), k=runs))
            places = [gap + i for i, gap in enumerate(sorted(gaps[i % runs] for i in range(edits)))]
        for place in places:
            held[place] = rng.choice(words)
        texts.append(" ".join([*rng.choices(words, k=rng.randrange(9)), *held, *rng.choices(words, k=5)]))
    index = decontaminate.build_index(list(range(100)), [" ".join(item) for item in items])
    found = {leak[:2] for leak in decontaminate.leaks_in(index, pa.array(texts), 0.8)}
    assert len(found & {(i, i) for i in range(100)}) >= 95


def test_packed_texts_round_trip(spark):
    rng = random.Random(10)
    texts = [None, "", " ", "a  b", "tab\t x", "line \n next", "trailing ", "\u2003wide\u2003 space", "é" * 300, "it's 12 %%"] + ["".join(rng.choices("ab .\n'1é", k=rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    with open(packing.default_ranks(), "rb") as ranks:
        encoding = packing.load_encoding(ranks.read())
    parts = {}
    for row in packing.pack_documents(docs, length=64).collect():
        ids = np.frombuffer(row.input_ids, "<i4")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens and row.position_resets == row.cu_seqlens[:-1]
        for doc, part, a, b in zip(row.doc_ids, row.parts, row.cu_seqlens, row.cu_seqlens[1:]):
            parts[doc, part] = ids[a:b].tolist()
    for i, text in enumerate(texts):
        ids = [t for key in sorted(k for k in parts if k[0] == i) for t in parts[key]]
        assert ids == [*encoding.encode_ordinary(text or ""), encoding.n_vocab]


def test_best_fit_takes_the_fullest_row():
    rng = np.random.default_rng(11)
    sizes = rng.integers(1, 101, 500)
    free = []
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [f for f in free if f >= size]
        free.append(min(fits) - size if fits else 100 - size)
        if fits:
            free.remove(min(fits))
    rows = packing.best_fit(sizes, 100)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(100 - sizes[row].sum() for row in rows) == sorted(free)


def test_filters_judge_every_row_by_its_own_text(spark, monkeypatch):
    clean, bad = "the quick brown fox jumps over the lazy dog", "grubbling stones fall on every quiet river bank"
    rows = [(1, clean), (1, bad), (None, clean), (None, bad), (2, clean), (1, clean), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    passed = sorted([row for row in rows if row[1] != bad], key=str)
    assert kept(decontaminate.drop_leaking(docs, spark.createDataFrame([(7, bad)], "item_id long, text string"))) == passed
    assert kept(simhash.keep_one_per_group(docs)) == sorted([(1, clean), (1, bad), (None, None)], key=str)
    monkeypatch.setattr(toxicity, "fit", lambda *_: toxicity.ToxicityModel({"grubbling": 9.0}, -3.0))
    assert kept(toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int"))) == passed


@pytest.mark.parametrize("doc_id", [None, 1])
def test_mix_repeats_rows_and_not_ids(spark, doc_id):
    rows = [(doc_id, f"{source} {i} " + "word " * (i % 7), source) for source in "abc" for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.document_copies(docs).collect()
    assert {0, 1} < {r.copies for r in copies}
    assert sorted(len(r.text.split()) for r in mixing.mix(docs).collect()) == sorted(r.size for r in copies for _ in range(r.copies))


def test_pipeline_keeps_columns_until_it_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() < 1.5 * docs.count()
    assert corpus_pipeline.run(spark, folder).where("size(doc_ids) = 0").count() == 0


def test_mix_rates_depend_on_the_size_of_documents(spark):
    sizes = {3: 900, 40: 300, 500: 60, 6000: 2}
    table = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s in "abc" for n, times in sizes.items() for _ in range(times))]
    rows = mixing.document_copies(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()
    words = sum(n * times for n, times in sizes.items())
    for source, share in {"a": 0.5, "b": 1.0, "c": 1.5}.items():
        low, high = -1.0, 1.0       # the same rates by halving an interval
        for _ in range(100):
            at = (low + high) / 2
            rates = {n: math.exp(min(at * n, math.log(3))) for n in sizes}
            low, high = (at, high) if sum(n * times * rates[n] for n, times in sizes.items()) < share * words else (low, at)
        taken = {n: [r.copies for r in rows if table[r.doc_id][2] == source and r.size == n] for n in sizes}
        assert abs(sum(n * sum(copies) for n, copies in taken.items()) - share * words) <= 3
        assert all(abs(sum(taken[n]) / times - rates[n]) < 0.02 for n, times in sizes.items() if n in (40, 500)), (source, rates)
