"""Lines that many documents share, found batch by batch against sorted runs of line digests."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import typed
from tabspark.session import fresh_path
from tabspark.workers import ship_by_value

ship_by_value(__name__)

MIN_CHARS = 40      # code points of a line's key
MIN_DOCS = 5
BATCHES = 4
FANOUT = 4          # runs of a level before they are merged into one of the next


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without surrounding ASCII white space and with A-Z in lower case; None for short lines."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class LineRuns:
    """Levelled runs of line digests: how many documents hold each line, and which one keeps it.

    A run is a table in buckets of digests, sorted within, so that a join with it
    shuffles the new batch alone. Every batch becomes a run of level 0. When a level has
    ``fanout`` runs, they are merged into one of the next. ``levels`` holds the table name and folder of
    each run; give it to go on with an index whose tables are still in the session's catalog.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT, levels: list[list[tuple[str, str]]] | None = None) -> None:
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels = levels or [[]]
        self.written: list[str] = []

    def write(self, lines: DataFrame) -> tuple[str, str]:
        name, path = f"line_run_{uuid.uuid4().hex}", fresh_path(self.spark, "line_runs")
        self.written.append(name)
        (lines.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", path).saveAsTable(name))
        return name, path

    def add(self, held: DataFrame) -> None:
        """Add a batch of ``line`` and ``doc_id``. Lines that no run holds yet are kept by their largest document in it.

        Documents that were added before must not come again.
        """
        lines = held.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        for name, _ in (run for level in self.levels for run in level):
            seen = self.spark.table(name).select("line", F.lit(True).alias("seen"))
            lines = lines.join(seen, "line", "left").select("line", "docs", F.when(F.col("seen").isNull(), F.col("keeper")).alias("keeper"))
        self.levels[0].append(self.write(lines))
        for number, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if number + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[number + 1].append(self.write(self.merged(level)))
                level.clear()

    def merged(self, runs: list[tuple[str, str]] | None = None) -> DataFrame:
        """One row per line over ``runs``, or over all."""
        runs = runs or [run for level in self.levels for run in level]
        rows = self.spark.read.schema("line binary, docs long, keeper long").parquet(*(path for _, path in runs))
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def forget(self) -> None:
        """Take the runs written here out of the catalog; their files stay."""
        for name in self.written:
            self.spark.sql(f"DROP TABLE {name}")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's hash ``h`` and its bytes; null texts are empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("h"), text.cast("binary").alias("text"))


def held_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """The digest of every long line that a row holds, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, h, text in zip(*(column.to_pylist() for column in batch.columns)):
                lines = {line_digest(line, min_chars) for line in text.split(b"\n") if len(line) >= min_chars}
                found += [(doc_id, h, line) for line in lines if line]
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["doc_id", "h", "line"])

    schema = "doc_id long, h long, line binary"
    return texts.mapInArrow(typed(run, schema), schema)


def without_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Every text without the lines whose digests its row names in ``dropped``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, dropped in zip(*(column.to_pylist() for column in batch.columns)):
                lines = kept = text.split(b"\n")
                if dropped:
                    dropped = set(dropped)
                    kept = [line for line in lines if line_digest(line, min_chars) not in dropped]
                rows.append((doc_id, len(lines), len(lines) - len(kept), b"\n".join(kept)))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["doc_id", "n_lines", "n_dropped", "text"])

    schema = "doc_id long, n_lines long, n_dropped long, text string"
    return texts.select("doc_id", "text", "dropped").mapInArrow(typed(run, schema), schema)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold, unless it has the largest id of them.

    Lines are compared without surrounding ASCII white space and with A-Z in lower case, and
    need ``min_chars`` code points then. Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` left, one row per row of ``docs``.

    The documents enter the runs in ``batches`` of falling ids, so the first batch with a line has its largest id.
    A null text is one empty line. Rows that share an id count as one document, and so do all without an id,
    which keep no shared line. No column but ``doc_id`` and ``text`` is read.
    """
    spark, texts = docs.sparkSession, texts_of(docs)
    parts = [1 - i / batches for i in range(1, batches)]
    edges = texts.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, parts))).alias("e")).first().e if parts else None
    batch = sum((F.coalesce(F.col("doc_id") < edge, F.lit(True)).cast("int") for edge in edges or []), F.lit(0))
    path = fresh_path(spark, "held_lines")
    held_lines(texts, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    held = spark.read.schema("doc_id long, h long, line binary, batch int").parquet(path)

    runs = LineRuns(spark)
    for number in range(batches):
        runs.add(held.where(F.col("batch") == number))
    path = fresh_path(spark, "shared_lines")
    runs.merged().where(F.col("docs") >= min_docs).select("line", "keeper").write.parquet(path)
    runs.forget()
    shared = spark.read.schema("line binary, keeper long").parquet(path)

    dropped = (held.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("id"), F.col("h").alias("hash")).agg(F.collect_set("line").alias("dropped")))
    found = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("h") == F.col("hash")), "left")
    return without_lines(found, min_chars)
