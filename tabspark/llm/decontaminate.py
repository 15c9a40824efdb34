"""Benchmark passages in a corpus: random-walk embeddings, sampled keys and exact edit distances."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import ROW, keyed, typed
from tabspark.workers import ship_by_value

ship_by_value(__name__)

PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_=+/\\`~^@"
BLOCK_WORDS = 1 << 20   # words of benchmark items that are searched for at once
REPEATS = 6             # independent walks
DRAWS = 6               # embedding positions that form a key, one from each stretch of a walk
STEPS = 8               # steps of a walk; items of fewer words have one step for every two words
TABLE_BITS = 16
BATCH_WORDS = 1 << 19
NO_WORD, END = 0, 1     # symbols of words that no item has, and of the end of a text
SCHEMA = "doc_id long, item_id long, edits int, item_words int, start_word int, end_word int"


def words_of(texts: pa.Array) -> pa.ListArray:
    """Lower-case words without the punctuation around them; null counts as empty."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    trimmed = pc.ascii_trim(split.values, characters=PUNCTUATION)
    held = pc.not_equal(trimmed, "")
    before = np.concatenate([[0], np.cumsum(held.to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(before[split.offsets.to_numpy()], pa.int32()), trimmed.filter(held))


def walk_keys(symbols: np.ndarray, starts: np.ndarray, moves: np.ndarray, draws: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Keys of the windows that begin at ``starts``, one array for each number of steps.

    The embedding reads a window word by word. At each step it writes down the
    current word and moves on or stays, as ``moves`` says for that step and word. So two
    windows that differ by few edits soon read the same words at the same steps
    again, and edit distance becomes Hamming distance. A key is a sample of the steps. It is 0,
    which means none, for a walk that hardly moved: its few words are found in too many places.
    """
    at = starts.copy()
    keys = {steps: np.full(len(starts), steps, np.uint64) for steps in draws}
    for step in range(max(draws)):
        symbol = symbols.take(at, mode="clip")
        for steps, drawn in draws.items():
            if step in drawn:
                keys[steps] = (keys[steps] ^ symbol.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                keys[steps] ^= keys[steps] >> np.uint64(29)
            if step == steps - 1:
                keys[steps][at - starts < steps // 4] = 0
        at += moves[step].take(symbol, mode="clip")
    return keys


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least number of word edits that turn ``item`` into a part of ``text``, and where that part ends.

    All rows of the dynamic program's column are bits of one integer.
    """
    n = len(item)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = full, 0, n
    best = (n, 0)
    for j, word in enumerate(text.tolist()):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(level | rise)), rise & level
        best = min(best, (distance, j + 1))
    return best


@dataclass
class ItemIndex:
    """Benchmark items, and the keys of their windows in every walk."""

    vocabulary: pa.Array
    ids: list[int]
    items: list[np.ndarray]
    moves: np.ndarray
    draws: list[dict[int, np.ndarray]]
    keys: list[dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def build_index(ids: list[int], texts: list[str], seed: int = 7) -> ItemIndex:
    """Index items whose texts have a word.

    Walks start at every word of an item and of a text. A fifth of an item's words may be
    edited anywhere, which leaves runs of four unedited words, so walks are short and an item has many.
    """
    listed = words_of(pa.array(texts, pa.string()))
    vocabulary = pc.unique(listed.values)
    numbers = pc.index_in(listed.values, vocabulary).to_numpy(zero_copy_only=False).astype(np.int32) + 2
    cuts = listed.offsets.to_numpy()
    items = [numbers[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    held = [i for i, item in enumerate(items) if len(item)]
    ids, items = [ids[i] for i in held], [items[i] for i in held]
    lengths = np.array([len(item) for item in items], int)
    symbols = np.append(np.concatenate([*items, np.zeros(0, np.int32)]), np.full(STEPS, END, np.int32))
    item_of = np.repeat(np.arange(len(items)), lengths)
    offset = np.arange(len(item_of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    steps_of = np.clip((lengths + 1) // 2, 1, STEPS)[item_of]
    fits = offset + steps_of <= lengths[item_of]    # a walk never leaves its item
    rng = np.random.default_rng(seed)
    moves = rng.integers(0, 2, (REPEATS, STEPS, len(vocabulary) + 2))
    draws, keys = [], []
    for walk in range(REPEATS):
        draws.append({int(steps): np.array([rng.choice(part) for part in np.array_split(np.arange(steps), min(DRAWS, steps))]) for steps in np.unique(steps_of)})
        tables = {}
        for steps, drawn in draws[-1].items():
            starts = np.flatnonzero(fits & (steps_of == steps))
            key = walk_keys(symbols, starts, moves[walk], {steps: drawn})[steps]
            order = np.argsort(key, kind="stable")
            some = np.zeros(1 << TABLE_BITS, bool)
            some[key >> np.uint64(64 - TABLE_BITS)] = True
            tables[steps] = (key[order], item_of[starts[order]], offset[starts[order]], some)
        keys.append(tables)
    return ItemIndex(vocabulary, ids, items, moves, draws, keys)


def leaks_in(index: ItemIndex, texts: pa.Array, similarity: float) -> list[tuple[int, int, int, int, int]]:
    """(text, item, edits, start, end) of the items that ``texts`` hold, each at its best place."""
    listed = words_of(texts)
    numbers = pc.fill_null(pc.index_in(listed.values, index.vocabulary), -2).to_numpy(zero_copy_only=False).astype(np.int32) + 2
    cuts = listed.offsets.to_numpy()
    symbols = np.append(numbers, np.full(STEPS, END, np.int32))
    lengths = np.diff(cuts)
    text_of, starts = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(numbers))
    known = symbols[starts] != NO_WORD  # a window that begins with a foreign word is met from a neighbour
    starts, text_of = starts[known], text_of[known]
    places: set[tuple[int, int, int]] = set()
    for part in range(0, len(starts), 1 << 16):
        here = starts[part:part + (1 << 16)]
        for walk, tables in enumerate(index.keys):
            keys = walk_keys(symbols, here, index.moves[walk], {s: index.draws[walk][s] for s in tables})
            for steps, (key, item, offset, some) in tables.items():
                hit = np.flatnonzero(some[keys[steps] >> np.uint64(64 - TABLE_BITS)] & (keys[steps] > 0))
                low, high = np.searchsorted(key, keys[steps][hit], "left"), np.searchsorted(key, keys[steps][hit], "right")
                for h, a, b in zip(hit[high > low], low[high > low], high[high > low]):
                    for k in range(a, b):
                        places.add((int(text_of[part + h]), int(item[k]), int(here[h] - offset[k])))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    checked: dict[tuple[int, int], int] = {}
    present = np.zeros(len(index.vocabulary) + 2, bool)
    for text, number, start in sorted(places):
        item = index.items[number]
        allowed = int((1 - similarity) * len(item) + 1e-9)
        if (text, number) in checked and checked[text, number] >= start:   # the last region holds this one
            continue
        low, high = max(cuts[text], start - 2 * allowed), min(cuts[text + 1], start + len(item) + 3 * allowed + 1)
        checked[text, number] = start + allowed
        present[numbers[low:high]] = True
        absent = len(item) - np.count_nonzero(present[item])
        present[numbers[low:high]] = False
        if absent > allowed:    # each of these words is an edit
            continue
        edits, end = edit_distance_within(item, numbers[low:high])
        if edits <= allowed:
            end += low - cuts[text]
            found = (edits, int(max(0, end - len(item))), int(end))
            best[text, number] = min(best.get((text, number), found), found)
    return [(*pair, *found) for pair, found in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that whole texts of ``docs`` (``doc_id``, ``text``) hold.

    A text holds an item if a part of it differs from the item by at most
    ``1 - similarity`` of the item's words, counted as edits; case and punctuation around words don't count.
    Returns one row for each pair, at its best place: ``edits``, ``item_words``,
    ``start_word`` and ``end_word``. The benchmark is sent to the tasks in
    blocks of bounded size, and the documents are not shuffled. Null and empty texts hold
    nothing and are held by nothing. Repeated rows are reported each time. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    words = items.select(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + int(words) // BLOCK_WORDS
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                sizes = pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // (6 * BATCH_WORDS))) + 1
                for a, b in zip([0, *cuts], [*cuts, len(whole)]):
                    batch = whole.slice(a, b - a)
                    found = leaks_in(index, batch.column(1), similarity)
                    if found:
                        text, item, edits, start, end = map(list, zip(*found))
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(text)), pa.array([index.ids[i] for i in item], pa.int64()), pa.array(edits),
                            pa.array([len(index.items[i]) for i in item]), pa.array(start), pa.array(end)], [c.split()[0] for c in SCHEMA.split(", ")])

        return texts.mapInArrow(typed(run, SCHEMA), SCHEMA)

    found = []
    for block in range(blocks):
        rows = numbered.where(F.col("_block") == block).orderBy("item_id", "text").collect()
        found.append(search(build_index([r.item_id for r in rows], [r.text for r in rows])))
    return reduce(DataFrame.unionByName, found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, whatever their ``doc_id``."""
    rows = keyed(docs)
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark, similarity)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)
