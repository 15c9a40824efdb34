"""Squad sizes and team names from stored HTML pages; nothing is fetched over the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.team_names import compare_squad_sizes, match_registry
from tabspark.plans.common import materialize, output_path, publish
from tabspark.sources.html_tables import extract_tables
from tabspark.sources.tables import read_table


def as_squad_rows(tables: DataFrame) -> DataFrame:
    """Squad-list rows from extracted tables: team = heading, players_listed = rows."""
    return tables.select(F.col("heading").alias("team"),
                         F.col("n_rows").alias("players_listed"), "year")


def squad_table_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the squad tables of every stored page, write them as a squad table
    (replacing earlier output) and return the extracted rows."""
    tables = materialize(extract_tables(read_table(spark, tables_dir, "squad_pages")))
    publish(tables, output_path(spark, "squad_table_extract", tables_dir))
    publish(as_squad_rows(tables), output_path(spark, "extracted_squad_lists", tables_dir))
    return tables


def team_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the registry team of every spelling in the feed, the squad lists and the stored pages."""
    feed = read_table(spark, tables_dir, "match_records").select(F.explode(F.array("home_team_name", "away_team_name")).alias("name"))
    squads = read_table(spark, tables_dir, "squad_lists").select(F.col("team").alias("name"))
    pages = extract_tables(read_table(spark, tables_dir, "squad_pages")).select(F.col("heading").alias("name"))
    names = None
    for source, rows in {"feed": feed, "squads": squads, "pages": pages}.items():
        part = rows.where(F.col("name").isNotNull()).distinct().select(F.lit(source).alias("source"), "name")
        names = part if names is None else names.unionByName(part)
    found = match_registry(materialize(names), read_table(spark, tables_dir, "team_registry"))
    return publish(found.select("source", "name", "registry_team", "n_candidates"), output_path(spark, "team_name_crosswalk", tables_dir))


def squad_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The squad sizes of the squad lists beside those of the stored pages, to find missing and conflicting squads."""
    lists = read_table(spark, tables_dir, "squad_lists").select(F.col("team").alias("name"), "year", F.col("players_listed").alias("size"))
    pages = materialize(extract_tables(read_table(spark, tables_dir, "squad_pages"))).select(F.col("heading").alias("name"), "year", F.col("n_rows").alias("size"))
    return compare_squad_sizes(lists, pages, read_table(spark, tables_dir, "team_registry"))
