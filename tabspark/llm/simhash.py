"""SimHash near-duplicates: a binary trie self-join over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import ROW, keyed, save
from tabspark.llm.components import connected_components
from tabspark.workers import ship_by_value

ship_by_value(__name__)

BITS = 64
HASH_SEED = 42
CHUNK = 1024            # most fingerprints of a trie that one side of a join unit holds
BLOCK_ROWS = 100_000    # rows that are joined at once in a task
FRONTIER = 1_000_000    # node pairs that are expanded at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of ``text``: a bit is set when over half the shingle hashes have it.

    Words are runs of non-white-space bytes with A-Z lower-cased. Repeated
    shingles count each time. A text of fewer words than a shingle is one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


class Forest:
    """Linked rows of one block, as a union-find over row numbers."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.parent[a], self.parent[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up


def trie_join(values: np.ndarray, roots: np.ndarray, max_bits: int) -> Forest:
    """Link the rows of paired tries whose values differ in at most ``max_bits`` bits.

    A trie node is a range of the sorted ``values`` that share their leading
    bits. ``roots`` lists the pairs to start from as (start, end, other start,
    other end); a range paired with itself joins that trie with itself. Both
    nodes of a pair step down together. Children on unlike bits spend one bit
    of the budget, and a pair that would overspend is dropped with everything
    below it. Pairs wait on a stack, so memory stays bounded.
    """
    forest = Forest(len(values))
    ones: dict[int, np.ndarray] = {}
    stack = [(BITS - 1, np.column_stack([roots, np.zeros(len(roots), np.int64)]))]
    while stack:
        bit, pairs = stack.pop()
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        forest.link(a[near], b[near])
        pairs = pairs[~single]
        if not len(pairs):
            continue
        if bit < 0:  # equal values on either side: tie both ranges together
            for a0, a1, b0, b1, _ in pairs:
                rows = np.r_[a0:a1, b0:b1]
                forest.link(np.full(len(rows), a0), rows)
            continue
        if len(pairs) > FRONTIER:
            stack += [(bit, half) for half in np.array_split(pairs, 2)]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        a0, a1, b0, b1, spent = pairs.T
        a_cut, b_cut = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = a0 != b0
        below = np.concatenate([
            np.column_stack([a0, a_cut, b0, b_cut, spent]),
            np.column_stack([a_cut, a1, b_cut, b1, spent]),
            np.column_stack([a0, a_cut, b_cut, b1, spent + 1]),
            np.column_stack([a_cut, a1, b0, b_cut, spent + 1])[other],
        ])
        stack.append((bit - 1, below[(below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)]))
    return forest


def _join_units(max_bits: int):
    """Join the units of a sorted partition, a bounded block of whole units at a time."""

    def links(table: pa.Table) -> pa.RecordBatch:
        unit, side, value, rep = (table.column(c).to_numpy() for c in ("unit", "side", "value", "rep"))
        value = value.view(np.uint64)
        order = np.lexsort((value, side, unit))
        unit, side, value, rep = unit[order], side[order], value[order], rep[order]
        cuts = np.flatnonzero((np.diff(unit) != 0) | (np.diff(side) != 0)) + 1
        start, end = np.r_[0, cuts], np.r_[cuts, len(unit)]
        kind = side[start]  # 0: a whole unit, joined with itself; 1 and 2: two halves, joined with each other
        own = kind == 0
        first = np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2) & (unit[start[:-1]] == unit[start[1:]]))
        roots = np.concatenate([
            np.column_stack([start[own], end[own], start[own], end[own]]),
            np.column_stack([start[first], end[first], start[first + 1], end[first + 1]]),
        ])
        parent = trie_join(value, roots, max_bits).parent
        least = np.full(len(rep), np.iinfo(np.int64).max)
        np.minimum.at(least, parent, rep)
        least = least[parent]
        linked = least != rep
        return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(least[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= BLOCK_ROWS:
                table = pa.Table.from_batches(held)
                unit = table.column("unit").to_numpy()
                whole = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on
                if whole:
                    yield links(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                rows = len(table) - whole
        if rows:
            yield links(pa.Table.from_batches(held))

    return run


def agreement_masks(max_bits: int, agreeing: int) -> list[int]:
    """Signed 64-bit masks: the bits that two fingerprints within ``max_bits`` bits share fully under one of them, at least."""
    edges = np.linspace(0, BITS, max_bits + agreeing + 1).astype(int).tolist()
    runs = [(1 << hi) - (1 << lo) for lo, hi in zip(edges[:-1], edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in map(sum, combinations(runs, agreeing))]


def near_links(prints: DataFrame, max_bits: int, agreeing: int = 2) -> DataFrame:
    """Edges that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct ``fp`` with an id ``rep``. Cut into k + ``agreeing`` runs of
    bits, two fingerprints that differ in at most k bits agree on ``agreeing`` of the
    runs. So the fingerprints that agree on a choice of runs form a trie that is
    joined with itself. More agreeing runs give more but far smaller tries: two suit billions of
    fingerprints. A trie of more than ``CHUNK`` fingerprints is dealt out in chunks, and every pair of
    chunks is a join unit of its own. Units return a spanning forest of their
    links, never all pairs.
    """
    choices = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("shared")) for m in agreement_masks(max_bits, agreeing)))
    keyed = prints.select("rep", F.col("fp").alias("value"), F.inline(choices)).select("rep", "value", F.xxhash64("mask", "shared").alias("trie"))
    crowded = save(keyed.groupBy("trie").count().where(F.col("count") > CHUNK))
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1)).cast("int")
    dealt = (
        keyed.join(crowded, "trie", "left")
        .select("rep", "value", "trie", F.pmod(F.xxhash64("value"), chunks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
        .select(
            "rep", "value", F.xxhash64("trie", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
    )
    return dealt.repartition("unit").sortWithinPartitions("unit").mapInArrow(_join_units(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    where a link joins fingerprints that differ in at most ``max_bits`` bits.
    Equal texts share a fingerprint and are joined as one. Null texts count as
    empty, and all empty texts are linked. Rows without a ``doc_id`` link nothing by
    themselves; they get the component of their fingerprint, or null if no
    other row has it. An empty table gives no rows. Other columns are ignored.
    """
    prints = save(fingerprints(docs, shingle_words))
    groups = save(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")).where("rep is not null"))
    labels = connected_components(near_links(groups, max_bits)).withColumnRenamed("node", "rep")
    named = save(groups.join(labels, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: a row with the group's smallest ``doc_id``, or one without an id if no row has any."""
    rows = keyed(docs)
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words, max_bits).select(F.col("doc_id").alias(ROW), "component_id")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = rows.select(ROW, "doc_id").join(found, ROW).groupBy("component_id").agg(best.alias("best")).select(F.col("best")[ROW].alias(ROW))
    return rows.join(kept, ROW, "left_semi").drop(ROW)
