"""Fill-in-the-middle training texts: each document is cut in three and its middle moved to the end.

Cuts fall between units: runs of ASCII letters, or single other characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import typed
from tabspark.workers import ship_by_value

ship_by_value(__name__)

BLOCK = 1024    # bytes of a text block
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def starts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of a UTF-8 ``text``: does a unit start here, and does a code point?"""
    letter = ((text | 32) >= 97) & ((text | 32) <= 122)
    point = (text & 0xC0) != 0x80
    unit = point.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return unit, point


class Blocks:
    """A text in blocks of ``size`` bytes, with a Fenwick tree over their counts of units and code points."""

    def __init__(self, text: bytes, size: int = BLOCK) -> None:
        self.size = size
        self.unit, self.point = starts(np.frombuffer(text, np.uint8))
        edges = np.arange(0, len(text), size)
        counts = np.stack([np.add.reduceat(marks, edges, dtype=np.int64) for marks in (self.unit, self.point)], axis=1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), counts.cumsum(axis=0)])
        node = np.arange(len(sums))
        self.n_units = int(sums[-1, 0])
        self.tree = sums - sums[node & (node - 1)]   # node i sums the blocks after i without its lowest bit

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``units``, from 0."""
        block, before = 0, np.zeros(2, np.int64)
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and before[0] + self.tree[block + step, 0] <= units:
                block += step
                before = before + self.tree[block]
        start = block * self.size
        if start >= len(self.unit):     # the end of the text
            return len(self.unit), int(before[1])
        offset = int(np.flatnonzero(self.unit[start:start + self.size])[units - before[0]])
        return start + offset, int(before[1] + self.point[start:start + offset].sum())


def transform(doc_id: int | None, text: bytes, seed: int, middle_percent: int, suffix_first_percent: int) -> tuple:
    """The unit count, form, lengths of prefix and middle, and training text of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text:
        return 0, "plain", None, None, text
    blocks = Blocks(text)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if any(m in text for m in marks) or draws[2] % 100 >= middle_percent:
        return blocks.n_units, "plain", None, None, text
    first, last = sorted(draw % (blocks.n_units + 1) for draw in draws[:2])
    (a, prefix_chars), (b, chars) = blocks.cut(first), blocks.cut(last)
    prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
    form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return blocks.n_units, form, prefix_chars, chars - prefix_chars, output


def fill_middle(docs: DataFrame, seed: int = 1, middle_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Each document's training text ``output`` and its ``form``, one row per row of ``docs``.

    ``psm`` is the prefix, suffix and middle, each after its mark, and ``spm`` the
    suffix, prefix and middle. Texts that hold a mark, and all but ``middle_percent``
    in a hundred of the others, stay ``plain``, without lengths. A null text counts as
    empty, which is plain too. Cuts and form depend on ``seed`` and ``doc_id`` alone, so
    repeated rows give equal outputs; rows without an id share theirs. Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [transform(i, t.as_py() or b"", seed, middle_percent, suffix_first_percent) for i, t in zip(ids, batch.column(1))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(typed(run, SCHEMA), SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_middle` made ``output`` from."""
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)
    prefix_first = F.concat(F.substring(F.substring_index(rest, SUFFIX, 1), len(PREFIX) + 1, 2**31 - 1), middle, F.substring_index(rest, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring(F.substring_index(rest, PREFIX, 1), len(SUFFIX) + 1, 2**31 - 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
