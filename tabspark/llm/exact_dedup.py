"""Exact duplicates: static filters screen new digests, exact buckets and bytes decide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import WHITE, save
from tabspark.workers import ship_by_value

ship_by_value(__name__)

MIN_SHARDS = 512
SHARD_KEYS = 1 << 17    # digests of a filter, about
FILTER_SCHEMA = "shard int, seed long, segment long, slots binary"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """``keys`` scrambled with ``seed``."""
    x = keys ^ np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def slots_of(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash, in three consecutive segments."""
    first = (hashes >> np.uint64(8)) % np.uint64(segments)   # the low byte is the key's mark
    other = mixed(hashes, 0x5851F42D4C957F2D)
    places = [(other >> np.uint64(s)) % np.uint64(segment) for s in (0, 21, 42)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + p for i, p in enumerate(places)], axis=1).astype(np.int64)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary fuse filter of distinct 64-bit ``keys``: seed, segment length, one-byte slots.

    A key's three slots combine to its fingerprint. Slots that one key alone
    touches are taken off, all at once, until no key is left; going back, each
    key sets its own slot. A seed that leaves keys over is replaced by the next.
    """
    n = max(len(keys), 1)
    segment = max(4, 1 << int(np.log(n) / np.log(3.33) + 2.25))
    size = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))) + 8
    segments = max(1, -(-size // segment) - 2)
    for seed in range(1, 1000):
        hashes = mixed(keys, seed)
        slots = slots_of(hashes, segment, segments)
        count = np.bincount(slots.ravel(), minlength=(segments + 2) * segment)
        owner = np.zeros(len(count), np.int64)  # sum of the numbers of the keys that touch a slot
        np.add.at(owner, slots, np.arange(len(keys))[:, None])
        rounds, left = [], len(keys)
        alone = np.flatnonzero(count == 1)
        while len(alone):
            taken, first = np.unique(owner[alone], return_index=True)
            rounds.append((taken, alone[first]))
            left -= len(taken)
            touched = slots[taken]
            np.subtract.at(count, touched, 1)
            np.subtract.at(owner, touched, taken[:, None])
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left:
            continue
        table = np.zeros(len(count), np.uint8)
        marks = hashes.astype(np.uint8)
        for taken, own in reversed(rounds):
            table[own] = marks[taken] ^ np.bitwise_xor.reduce(table[slots[taken]], axis=1)
        return seed, segment, table.tobytes()
    raise ValueError("no seed builds a filter; the keys must be distinct")


def in_filter(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Whether each key may be among the filter's: never false for one that is."""
    slots = np.frombuffer(table, np.uint8)
    hashes = mixed(keys, seed)
    return np.bitwise_xor.reduce(slots[slots_of(hashes, segment, len(slots) // segment - 2)], axis=1) == hashes.astype(np.uint8)


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One filter for each shard of a snapshot's distinct ``digests`` (``shard``, ``key``)."""

    def run(table: pa.Table) -> pa.Table:
        seed, segment, slots = build_filter(np.unique(table.column("key").to_numpy()).view(np.uint64))
        return pa.table([pa.array([table.column("shard")[0].as_py()], pa.int32()), pa.array([seed]), pa.array([segment]), pa.array([slots], pa.binary())], ["shard", "seed", "segment", "slots"])

    return digests.select("shard", "key").groupBy("shard").applyInArrow(run, FILTER_SCHEMA)


def screen(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of ``digests`` (``shard``, ``key``, ``digest``) that the filter of their shard lets through."""

    def run(new: pa.Table, old: pa.Table) -> pa.Table:
        new = new.select(["digest", "key"])
        if not len(new) or not len(old):
            return new.slice(0, 0).select(["digest"])
        seed, segment, slots = (old.column(c)[0].as_py() for c in ("seed", "segment", "slots"))
        return new.filter(pa.array(in_filter(new.column("key").to_numpy().view(np.uint64), seed, segment, slots))).select(["digest"])

    return digests.select("shard", "key", "digest").groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(run, "digest binary")


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE, "")


def differing_texts(texts: DataFrame) -> DataFrame:
    """Digests whose ``texts`` are not all the same, byte for byte. A task passes on two texts of each digest at most."""
    return texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most").select("digest")


def exact_groups(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id``, ``text``).

    Rows for which ``in_snapshot`` holds are the earlier, immutable snapshot,
    the others a new batch. The batch's digests are grouped by themselves, and
    the snapshot's filters screen them. Only those let through are joined with the snapshot's exact digests.
    The texts of equal digests are then compared byte by byte.

    Texts are equal if they are identical without white space; null counts as
    empty. Of a group, the row of the longest original text, then the smallest
    ``doc_id`` stays. Repeated rows belong to one group, and only equal ids are kept together. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"), F.coalesce(F.length("text"), F.lit(0)).alias("length"), F.coalesce(in_snapshot, F.lit(False)).alias("old"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = save(texts.select("doc_id", "old", "length", "digest"))

    best = F.max(F.struct("length", (-F.col("doc_id")).alias("id")))
    groups = rows.groupBy("digest", "old").agg(F.count("*").alias("n"), best.alias("best"))
    shards = max(MIN_SHARDS, rows.count() // SHARD_KEYS)
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    groups = save(groups.withColumn("key", key).withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")))
    old, new = groups.where("old"), groups.where("not old")
    seen = screen(new, snapshot_filters(old))
    shared = old.join(seen, "digest", "left_semi").unionByName(new.join(seen, "digest", "left_semi"))
    merged = shared.groupBy("digest").agg(F.sum("n").alias("n"), F.max("best").alias("best"))
    alone = groups.where("n > 1").join(seen, "digest", "left_anti").select("digest", "n", "best")
    several = save(merged.where("n > 1").unionByName(alone).select("digest", F.col("n").alias("group_size"), (-F.col("best.id")).alias("keep_id")))

    found = rows.join(several, "digest", "left")
    if not differing_texts(texts.select("digest", "text")).isEmpty():
        raise ValueError("texts of equal SHA-256 digests differ")
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
