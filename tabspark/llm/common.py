"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import fresh_path, shared_root
from tabspark.workers import ship_by_value

ship_by_value(__name__)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\f\r"
ROW = "_row_key"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def save(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` through the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, in the column ``ROW``.

    Ids may be missing or repeated. The rows are written as a table, so that each keeps its key however often it is read.
    """
    path = fresh_path(docs.sparkSession, "keyed_rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def span_digest(spans: list[tuple[str, int, int]], kinds: dict[str, int]) -> str:
    """``kind:start:end`` of each span by start, then by rank of its kind, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds[s[0]], s[2])))


def map_texts(docs: DataFrame, schema: str, judge: Callable[[str], tuple]) -> DataFrame:
    """``doc_id`` and what ``judge`` returns for each whole text, one row per row of ``docs``.

    ``schema`` names the columns after ``doc_id``. A null text counts as empty.
    """
    schema = f"doc_id long, {schema}"
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(typed(run, schema), schema)


def typed(run: Callable, schema: str) -> Callable:
    """``run`` with its batches cast to ``schema``, so that columns of nulls or no rows keep their types."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    target = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(",")])

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            if len(batch):
                yield batch.cast(target)

    return cast
