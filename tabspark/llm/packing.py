"""Token ids packed into rows of equal length, by best-fit-decreasing."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import typed
from tabspark.workers import ship_by_value

ship_by_value(__name__)

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1 << 22   # tokens that a task packs at once
CACHED_WORDS = 1 << 19
SCHEMA = "doc_ids array<long>, parts array<int>, cu_seqlens array<int>, position_resets array<int>, n_tokens int, input_ids binary"


def default_ranks() -> str:
    """The rank file that is used where none is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the content of a rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


class WordCache(dict):
    """Ids of `` word`` as bytes, or None where a word can't be encoded by itself."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        alone = word and not word[-1].isspace()
        self[word] = ids = np.array(self.encoding.encode_ordinary(" " + word), np.int32).tobytes() if alone else None
        return ids


def encode(cache: WordCache, text: str) -> np.ndarray:
    """The token ids of ``text``.

    No token spans the end of a word and the space after it. So a text is
    encoded word by word from the cache, unless white space meets white space.
    """
    first, *rest = text.split(" ")
    words = [cache[w] for w in rest]
    if None in words or (rest and first[-1:].isspace()):
        return np.array(cache.encoding.encode_ordinary(text), np.int32)
    return np.concatenate([np.array(cache.encoding.encode_ordinary(first), np.int32), np.frombuffer(b"".join(words), np.int32)])


class OpenRows:
    """Rows by free capacity, with a segment tree that finds the least capacity that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = self.leaves + free
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest row with room for ``size``, and its capacity."""
        node = self.leaves + size
        while not self.some[node]:
            while node & 1:   # a right child: go on from the parent's neighbour
                node >>= 1
                if not node:
                    return None
            node += 1         # the sibling to the right
        while node < self.leaves:
            node = 2 * node + (not self.some[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.some[node] = False
            while node := node >> 1:
                self.some[node] = self.some[2 * node] or self.some[2 * node + 1]
        return row, free


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers: pieces in decreasing size, each into the fullest row that holds it."""
    rows: list[list[int]] = []
    open_rows = OpenRows(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, free = open_rows.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > size:
            open_rows.put(row, free - size)
    return rows


def pack_documents(docs: DataFrame, length: int = 4096, ranks_path: str | None = None) -> DataFrame:
    """The whole texts of ``docs`` (``doc_id``, ``text``) as rows of ``length`` token ids.

    Each text ends with the first id that the vocabulary leaves free. A longer text is split
    into parts of ``length`` and a rest, so that no id is lost. A task packs its own
    documents, a bounded block at a time, so nothing is shuffled. ``input_ids`` holds a row's ids as
    little-endian 32-bit integers, padded with the end id. ``doc_ids`` and
    ``parts`` name the segments in it, ``cu_seqlens`` their cumulative lengths from 0,
    and ``position_resets`` where positions start again from 0.
    Null and empty texts are an end id alone. Repeated rows are packed as often as they occur.
    An empty table gives no rows; other columns are ignored.
    """
    ranks = Path(ranks_path or default_ranks()).read_bytes()

    def pack(ids: list, texts: list[np.ndarray], end: int) -> pa.RecordBatch:
        pieces = [(i, part, text[at:at + length]) for i, text in zip(ids, texts) for part, at in enumerate(range(0, len(text), length))]
        out: list[tuple] = []
        for row in best_fit(np.array([len(p[2]) for p in pieces]), length):
            held = [pieces[i] for i in row]
            ends = np.cumsum([len(p[2]) for p in held])
            filled = np.full(length, end, "<i4")
            filled[:ends[-1]] = np.concatenate([p[2] for p in held])
            out.append(([p[0] for p in held], [p[1] for p in held], [0, *ends.tolist()], [0, *ends[:-1].tolist()], int(ends[-1]), filled.tobytes()))
        return pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], [c.split()[0] for c in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        cache, end = WordCache(encoding), encoding.n_vocab
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(np.append(encode(cache, text.as_py() or ""), np.int32(end)))
                held += len(texts[-1])
                if held >= BLOCK_TOKENS:
                    yield pack(ids, texts, end)
                    ids, texts, held = [], [], 0
        if texts:
            yield pack(ids, texts, end)

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(typed(run, SCHEMA), SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("row_id"), "*")
