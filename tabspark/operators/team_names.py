"""Team names of several sources mapped to the team registry, unreadable characters included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.operators.team_stats import loose_name

UNREADABLE = "�"   # what decoding leaves of a character that it can't read
ENDING = " rep."


def registry_form(name: Column) -> Column:
    """The loose form of a team name, without one ending ``rep.``."""
    loose = loose_name(name)
    return F.when(F.endswith(loose, F.lit(ENDING)), F.substring(loose, F.lit(1), F.length(loose) - len(ENDING))).otherwise(loose)


def unreadable_places(form: Column) -> Column:
    """Positions, from 1, of the unreadable characters of ``form``."""
    return F.array_compact(F.transform(F.split(form, ""), lambda c, i: F.when(c == UNREADABLE, i + 1)))


def compare_squad_sizes(lists: DataFrame, pages: DataFrame, registry: DataFrame) -> DataFrame:
    """The squad sizes of two sources per year and registry team, and whether they agree.

    Both have ``name``, ``year`` and ``size``. Rows without a year, a size or a single
    registry team are left out. ``status`` is 'only_list', 'only_page', 'agree' if both have one size, the same, or else 'conflict'.
    """
    rows = lists.select(F.lit("list").alias("source"), "name", "year", "size").unionByName(pages.select(F.lit("page").alias("source"), "name", "year", "size"))
    rows = rows.dropna().distinct()
    teams = match_registry(rows.select("name").distinct(), registry).where(F.col("registry_team").isNotNull()).select("name", "registry_team")

    def sizes(source: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("source") == source, F.col("size")))).alias(f"{source}_sizes")

    listed, stored = F.col("list_sizes"), F.col("page_sizes")
    status = (F.when(F.size(stored) == 0, "only_list").when(F.size(listed) == 0, "only_page")
              .when((F.size(listed) == 1) & (listed == stored), "agree").otherwise("conflict"))
    return rows.join(teams, "name").groupBy("year", "registry_team").agg(sizes("list"), sizes("page")).withColumn("status", status)


def match_registry(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``registry_team`` and ``n_candidates`` to each row of ``names`` by its column ``name``.

    A name fits a team when their forms are equal, where an unreadable character
    of the name stands for any one character. ``n_candidates`` counts the forms that fit.
    The team is NULL unless exactly one fits; then it is the registry's spelling equal to
    the name, or else its smallest.

    Registry forms are masked at the places where names are unreadable, and then joined on
    equality. A form is repeated only for the different sets of places in names of its length.
    """
    names = names.withColumn("form", registry_form(F.col("name"))).withColumn("places", unreadable_places(F.col("form")))
    teams = registry.select("team").where(F.col("team").isNotNull()).distinct()
    forms = teams.groupBy(registry_form(F.col("team")).alias("form")).agg(F.min("team").alias("team"))
    masks = names.select("places", F.length("form").alias("n")).distinct()
    masked = F.aggregate("places", F.col("form"), lambda form, place: F.overlay(form, F.lit(UNREADABLE), place, F.lit(1)))
    index = (forms.join(masks, F.length("form") == F.col("n"))
             .groupBy("places", masked.alias("form")).agg(F.count("*").alias("n_candidates"), F.min("team").alias("smallest")))
    spelled = teams.select(F.col("team").alias("name"), F.col("team").alias("equal"))
    found = names.join(index, ["places", "form"], "left").join(spelled, "name", "left")
    team = F.when(F.col("n_candidates") == 1, F.coalesce("equal", "smallest"))
    return found.withColumn("registry_team", team).withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0))).drop("form", "places", "smallest", "equal")
