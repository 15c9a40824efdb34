"""Fill-in-the-middle texts, whitening and shared lines against plain versions."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import fill_middle, line_dedup, whitening


# ---------------------------------------------------------------- fill in the middle

def plain_fill_middle(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_plain_cuts_and_restore(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "é", "<P>", "x<", "<S", "w" * 5000, "퟿\U0001f600" * 900]
    texts += ["".join(rng.choices("abcZ <>PSM\né€😀1", k=rng.randrange(3000))) for _ in range(300)]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_middle.fill_middle(docs).withColumn("text", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    key = lambda r: (str(r[0]), r[-1])
    expected = [(i, *plain_fill_middle(i, t or ""), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert fill_middle.fill_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 3, 64])
def test_cuts_don_t_depend_on_blocks(size):
    rng = random.Random(size)
    for _ in range(200):
        text = "".join(rng.choices("abZ é€1", k=rng.randrange(1, 80)))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        blocks = fill_middle.Blocks(text.encode(), size)
        for cut in range(len(units) + 1):
            before = "".join(units[:cut])
            assert blocks.cut(cut) == (len(before.encode()), len(before))


# ---------------------------------------------------------------- whitening

def plain_whitening(vectors, k=16):
    """Per vector its squared deviation, and the components by numpy's own solver."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    once = np.array(sorted(set(map(tuple, x))), float)
    n, sums = len(once), [sum(c) for c in zip(*set(map(tuple, x)))]
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True).reshape(len(sums), -1))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    coordinates = (np.array(x, float) - once.mean(0)) @ axes / np.sqrt(values)
    return n, [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in x], coordinates, values


def test_whitening_matches_a_plain_solver(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * rng.uniform(0.2, 3, 20)).tolist()
    vectors += vectors[:40] * 3
    odd = [None, [], [1.0] * 7, [math.nan] * 20, [None] * 20, [math.inf] + [0.0] * 19, [1e300] * 20]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    found = whitening.whiten(table).collect()
    n, deviations, coordinates, values = plain_whitening(vectors)
    assert len(found) == 16 * len(vectors)
    got = np.zeros((len(vectors), 16))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, deviations[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(np.unique(np.floor(64 * np.array(vectors)), axis=0).T, bias=True)))
        assert r.identity_error < 1e-9
    signs = np.sign((got * coordinates).sum(0))
    assert np.abs(got * signs - coordinates).max() < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    flat = spark.createDataFrame([(i, [float(i), 1.0, -float(i)]) for i in range(5)], schema)
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}
    for empty in (flat.limit(0), flat.limit(1), spark.createDataFrame([(1, None), (2, [])], schema)):
        assert whitening.whiten(empty).count() == 0


@pytest.mark.parametrize("matrix", [np.eye(30) * 5, np.diag([3.0, 3, 3, 2, 1, 0, 0]), np.ones((6, 6)), np.kron(np.eye(5), [[2.0, 1], [1, 2]]), np.diag([1e9, 1, 1e-2])])
def test_equal_eigenvalues_have_orthogonal_vectors(matrix):
    values, vectors = whitening.leading_components(matrix, 16)
    largest = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert values == pytest.approx(largest[largest > 1e-12 * np.trace(matrix)])
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * largest[0]


def test_deviations_are_exact_beyond_64_bits():
    rng = np.random.default_rng(3)
    for reach in (100, 2**30, 2**50):
        x = rng.integers(-reach, reach, (20, 6))
        sums = [sum(map(int, c)) for c in x.T]
        assert whitening.deviations(x, 20, np.array(sums, object)) == [sum((20 * int(a) - s) ** 2 for a, s in zip(v, sums)) for v in x]


# ---------------------------------------------------------------- shared lines

def plain_line_removal(rows, min_docs=5, min_chars=40):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = {k: max(h for h in ids if h is not None) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), i) == i]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_shared_lines_stay_in_one_document(spark, batches):
    rng = random.Random(batches)
    pool = [f"line {i} " + "é" * (30 + i % 8) for i in range(40)] + ["short", "", " " * 50, "A" * 40, "É" * 40]
    vary = lambda line: rng.choice([line, line.replace("line", "LINE"), f"\t{line} \r", f" {line}"])
    rows = [(i, "\n".join(vary(rng.choice(pool)) for _ in range(rng.randrange(12)))) for i in range(120)]
    rows += [(None, None), (None, "A" * 40), (None, "a" * 40 + "\nown"), (7, "a" * 40), (7, "a" * 40), (500, "b" * 100_000), (501, "\n" * 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("clash")).repartition(5)
    found = [tuple(r) for r in line_dedup.drop_shared_lines(docs, batches=batches).collect()]
    assert sorted(found, key=str) == sorted(plain_line_removal(rows), key=str)
    assert sum(r[2] for r in found) > 50
    assert line_dedup.drop_shared_lines(docs.limit(0), batches=batches).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_a_batch_joins_runs_in_place(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    held = lambda ids: spark.createDataFrame([(i, f"{i % 7}".encode()) for i in ids], "doc_id long, line binary")
    for start in (90, 60, 30):
        runs.add(held(range(start, start + 30)))
    assert [len(level) for level in runs.levels] == [1, 1]
    counts = {r.line: (r.docs, r.keeper) for r in runs.merged().collect()}
    assert counts == {f"{k}".encode(): (len(ids := [i for i in range(30, 120) if i % 7 == k]), max(ids)) for k in range(7)}
    runs.forget()
