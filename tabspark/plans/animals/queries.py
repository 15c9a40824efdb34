"""Animal record jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabspark.operators import animals as ops
from tabspark.plans.common import new_version, output_path
from tabspark.sources.files import read_csv, read_csv_raw, write_csv, write_json_lines
from tabspark.sources.json_text import last_values, read_json_arrays
from tabspark.sources.tables import read_table

# Schema of the canonical metadata records written as JSON Lines.
CANONICAL_SCHEMA = "record_id BIGINT, animal_name STRING, habitat_type STRING, " \
                   "conservation_type STRING, diet STRING"


def write_normalized_animals(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write animal records with cleaned names as header CSV at ``out_path``.

    The source table is only read. Returns the cleaned records.
    """
    cleaned = ops.normalize_names(read_table(spark, tables_dir, "zoo_animals"))
    write_csv(cleaned, out_path)
    return cleaned


def animal_name_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_normalized_animals(
        spark, tables_dir, new_version(output_path(spark, "animal_name_normalize", tables_dir)))


def write_canonical_metadata(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Canonical metadata as JSON Lines in ``<out_dir>/records``; documents that are
    not JSON objects go with their record_id to ``<out_dir>/quarantine``."""
    metadata = read_table(spark, tables_dir, "animal_metadata")
    canonical = ops.canonicalize(metadata).select(
        "record_id", "animal_name", "habitat_type", "conservation_type", "diet")
    write_json_lines(canonical, f"{out_dir}/records")
    write_json_lines(ops.invalid_documents(metadata), f"{out_dir}/quarantine")
    return canonical


def animal_metadata_canonicalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_canonical_metadata(
        spark, tables_dir, new_version(output_path(spark, "animal_metadata_canonicalize", tables_dir)))


def animal_metadata_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.key_inventory(read_table(spark, tables_dir, "animal_metadata"))


def animal_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    canonical = ops.canonicalize(read_table(spark, tables_dir, "animal_metadata"))
    return ops.profiles(read_table(spark, tables_dir, "zoo_animals"),
                        read_table(spark, tables_dir, "animal_classes"), canonical)


def class_trait_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trait_shares(read_table(spark, tables_dir, "zoo_animals"),
                            read_table(spark, tables_dir, "animal_classes"))


def animal_class_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animals whose class is unknown or contradicts their traits, with the class that the traits make most likely."""
    return ops.class_review(read_table(spark, tables_dir, "zoo_animals"), read_table(spark, tables_dir, "animal_classes"))


def _csv_fields(spark: SparkSession, source: str, path: str, header: list[str]) -> DataFrame:
    """Every field of a header CSV as text, one row each, and one more per record."""
    schema = StructType([StructField(name, StringType()) for name in header])
    fields = [F.struct(F.lit(name).alias("field"), F.col(f"`{name}`").alias("value")) for name in header]
    record = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"))
    return read_csv(spark, path, schema, multiline=True).select(F.lit(source).alias("source"), F.inline(F.array(record, *fields)))


def _json_fields(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Every top-level field of JSON records as text, one row each, and one more per record."""
    record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value")))
    fields = F.transform(last_values(F.col("record")), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")))
    return read_json_arrays(spark, path).select(F.lit(source).alias("source"), F.inline(F.concat(record, fields)))


def profile_files(spark: SparkSession, csv: dict[str, str], json: dict[str, str]) -> DataFrame:
    """Profile every field of CSV files and JSON arrays before types are chosen.

    ``csv`` and ``json`` give the path of each named source. One row per source and field,
    as written: records of the source, records with a value and different values.
    """
    headers = {source: list(read_csv_raw(spark, path, multiline=True).first() or []) for source, path in csv.items()}
    parts = [_csv_fields(spark, source, path, headers[source]) for source, path in csv.items()]
    parts += [_json_fields(spark, *item) for item in json.items()]
    columns = spark.createDataFrame([(source, name) for source, names in headers.items() for name in names], "source string, field string")
    profile = ops.field_profile(reduce(DataFrame.unionByName, parts))
    return profile.join(columns, ["source", "field"], "full").fillna(0)     # a file without records still has its columns
