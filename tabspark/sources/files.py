"""CSV and JSON Lines readers and writers with the options round trips need.

CSV: a header row, RFC 4180 quoting (a quote inside a field is doubled), no
trimming of leading or trailing spaces on write, empty strings kept distinct
from missing values. JSON is written as JSON Lines so that it splits.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Fields of CSV exports that stand for a missing value.
MISSING_MARKS = [
    "NA", "N/A", "n/a", "#N/A", "#NA", "#N/A N/A", "<NA>", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Read-side stand-in for a quoted empty field (""), so that it is not mistaken
# for a missing value; it is mapped back to the empty string after the scan.
_EMPTY_FIELD = "\ue000"


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    fixes = {
        f.name: F.when(F.col(f.name) == _EMPTY_FIELD, F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.withColumns(fixes) if fixes else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV at ``path``, replacing earlier output."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read header CSV with ``schema`` (types inferred when none is given).

    ``multiline`` keeps newlines inside quoted fields but makes a file
    unsplittable, so it is off unless asked for.
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_FIELD)
              .option("multiLine", str(multiline).lower()))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return _restore_empty_strings(reader.csv(path))


def read_csv_raw(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV as untyped strings with the header kept as the first data row."""
    opts = dict(CSV_OPTIONS, header="false", emptyValue=_EMPTY_FIELD)
    raw = spark.read.options(**opts).option("multiLine", str(multiline).lower()).csv(path)
    return _restore_empty_strings(raw)


def _read_export(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """One CSV export as text columns with clean headers, missing-value marks as NULL."""
    options = {**CSV_OPTIONS, "header": "false", "multiLine": str(multiline).lower(), "lineSep": "\n"}
    header = spark.read.options(**options).csv(path).first()
    names = [(name or "").strip().lower() for name in header or []]
    if len(set(names)) < len(names):
        raise ValueError(f"{path}: several columns have the same name: {names}")
    schema = StructType([StructField(name, StringType()) for name in names])
    rows = spark.read.options(**options | {"header": "true"}).schema(schema).csv(path)
    return rows.select(*(F.when(~F.col(f"`{n}`").isin("", *MISSING_MARKS), F.col(f"`{n}`")).alias(n) for n in names))


def read_exports(spark: SparkSession, paths: list[str], schema: StructType, optional: bool = False, multiline: bool = True) -> DataFrame:
    """Stack CSV exports as they arrive and give them the columns and types of ``schema``.

    Headers lose surrounding white space and are lower-cased; equal ones are an
    error. Fields that are empty or a missing-value mark become NULL, as does a column that
    a file lacks. Other text stays as it is, and text that doesn't fit its column's type is an
    error. ``optional`` leaves out paths that don't exist. Line breaks
    within fields are kept, so each file is read by one task. For large exports whose fields have no line breaks,
    turn ``multiline`` off: their files are then split among tasks.
    """
    stacked = spark.createDataFrame([], StructType([StructField(f.name, StringType()) for f in schema]))
    for path in paths:
        try:
            export = _read_export(spark, path, multiline)
        except AnalysisException as error:
            if optional and error.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        stacked = stacked.unionByName(export, allowMissingColumns=True)
    return stacked.select(*(F.col(f.name).cast(f.dataType) for f in schema))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines at ``path``, replacing earlier output."""
    df.write.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              lines: bool = True) -> DataFrame:
    """Read JSON Lines (``lines``) or files that each hold one JSON array of objects.

    The layout must be stated: reading JSON Lines as multi-line JSON keeps only
    the first record of each file.
    """
    reader = spark.read.option("multiLine", str(not lines).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
