"""JSON documents with every value kept as it was written.

Spark's JSON functions rewrite numbers and nested values: 1.50 becomes 1.5. Its
file reader keeps them in text fields, so documents take a detour through the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tabspark.session import fresh_path

# Ends a stored document. JSON doesn't allow it unescaped, and line breaks may stand within a document.
SEPARATOR = "\x1e"


def parse_as_written(df: DataFrame, doc: str, parsed: DataType | str) -> DataFrame:
    """``df`` with the JSON column ``doc`` read as the type ``parsed``; text fields hold their values as written.

    Strings are decoded. Every document must be valid JSON, as one that isn't would leave its whole row NULL.
    """
    if isinstance(parsed, str):
        parsed = DataType.fromDDL(parsed)
    others = df.select(*(F.col(f"`{c}`") for c in df.columns if c != doc))
    row = F.to_json(F.struct(*(F.col(f"`{c}`") for c in others.columns))) if others.columns else F.lit("{}")
    path = fresh_path(df.sparkSession, "json_text")
    df.select(F.concat(F.lit('{"row":'), row, F.lit(',"doc":'), F.col(doc), F.lit("}"))).write.option("lineSep", SEPARATOR).text(path)
    schema = StructType([StructField("row", others.schema), StructField("doc", parsed)])
    read = df.sparkSession.read.schema(schema).option("lineSep", SEPARATOR).json(path)
    return read.select(*(F.col("row")[c].alias(c) for c in others.columns), F.col("doc").alias(doc))


def last_values(record: Column) -> Column:
    """The entries of a map from JSON; of a repeated key, only the last."""
    entries = F.map_entries(record)
    repeated_later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])
    return F.filter(entries, lambda e, i: ~repeated_later(e, i))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """The records of files that each hold one JSON array of objects, as ``record``, a map of text.

    The records may have any keys. A file is read by one task and may have up to 2 GB; larger exports should come in more files.
    """
    files = spark.read.text(path, wholetext=True).select("value")
    return parse_as_written(files, "value", "array<map<string,string>>").select(F.explode("value").alias("record"))
