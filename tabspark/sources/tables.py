"""Declared schemas of the input tables and a reader that always applies them.

Every job reads its inputs through :func:`read_table`, so a schema drift in the
files fails loudly at the scan instead of being inferred silently, and the
Parquet scan only reads the columns a plan needs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _struct(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` column list (no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

_DDL = {
    # Raw match feed: one row per delivered record; re-deliveries and later
    # corrections repeat a match_id with a later loaded_at.
    "match_records": (
        "match_id BIGINT, edition_id BIGINT, year INT, stage STRING, "
        "home_team_name STRING, away_team_name STRING, home_team_goals INT, "
        "away_team_goals INT, win_conditions STRING, competition STRING, "
        "attendance INT, notes STRING, played_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    # Team dimension.
    "team_registry": (
        "team STRING, confederation STRING, appearances INT, first_year INT, last_year INT"
    ),
    # Squad sizes scraped earlier.
    "squad_lists": "team STRING, players_listed INT, year INT",
    # Stored HTML pages of squad lists.
    "squad_pages": (
        "page_id BIGINT, url STRING, year INT, html STRING, fetched_at TIMESTAMP_NTZ"
    ),
    # Candidate teams to score, grouped in cohorts.
    "finalist_candidates": (
        "cohort_id BIGINT, team STRING, goal_diff INT, win_rate DOUBLE, "
        "appearances INT, players_listed INT, confederation STRING"
    ),
    # Reports of the finals that cohorts of candidates played later.
    "cohort_finals": "cohort_id BIGINT, year INT, home_team STRING, away_team STRING, reported_at TIMESTAMP_NTZ",
    # Animal trait records.
    "zoo_animals": (
        "animalname STRING, hair INT, feathers INT, eggs INT, milk INT, airborne INT, "
        "aquatic INT, predator INT, toothed INT, backbone INT, breathes INT, "
        "venomous INT, fins INT, legs INT, tail INT, domestic INT, catsize INT, "
        "class_type INT"
    ),
    # Animal class dimension.
    "animal_classes": "class_number INT, class_type STRING, animal_names STRING",
    # One JSON document per record; its keys drift between records.
    "animal_metadata": "record_id BIGINT, doc STRING",
    # Marks typed in, one row per entry.
    "mark_entries": (
        "entry_id BIGINT, student_id BIGINT, subject STRING, marks STRING, "
        "entered_at TIMESTAMP_NTZ"
    ),
    # Noisy points of straight lines, grouped in series.
    "line_points": "series_id BIGINT, point_no INT, x DOUBLE, y DOUBLE",
}

SCHEMAS: dict[str, StructType] = {
    name: _struct(ddl) for name, ddl in _DDL.items()
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
