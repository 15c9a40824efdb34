"""The crosswalk of team names against a comparison of every name with every team."""

from __future__ import annotations

import random
import re

import pytest

from tabspark.operators.team_names import compare_squad_sizes, match_registry
from tabspark.plans.pages import queries as pages


def plain_form(name):
    return re.sub("<[^>]*>", "", name).strip().lower().removesuffix(" rep.")


def plain_matches(names, teams):
    found = {}
    for name in set(names):
        form = plain_form(name)
        fits = {t for t in teams if len(plain_form(t)) == len(form) and all(a in ("�", b) for a, b in zip(form, plain_form(t)))}
        forms = {plain_form(t) for t in fits}
        found[name] = (None if len(forms) != 1 else name if name in fits else min(fits), len(forms))
    return found


def test_names_match_as_if_compared_with_all_teams(spark):
    rng = random.Random(1)
    parts = ["an", "on", "ib", "Ü", "é", " "]
    teams = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(150)] + ["Onan Rep.", "ONAN", "x rep. rep.", "", "a�b", "acb"]
    names = ["a�b", "<b> Onan </b>", "onan REP.", "onan rep. rep.", "x < y", "�" * 4, "", "<i></i>", " Rep."]
    for team in teams * 4:
        letters = [("�" if rng.random() < 0.15 else c) for c in team]
        names.append(rng.choice(["", " ", "\t", "<b>"]) + rng.choice([str.upper, str.lower, str])("".join(letters)))
    table = spark.createDataFrame([(n,) for n in names], "name string").distinct()
    registry = spark.createDataFrame([(t,) for t in teams + teams[:9]], "team string")
    found = match_registry(table, registry)
    assert {r.name: (r.registry_team, r.n_candidates) for r in found.collect()} == plain_matches(names, teams)
    assert {n for _, n in plain_matches(names, teams).values()} > {0, 1, 2}


def test_crosswalk_covers_every_source(spark, tables_dir):
    found = pages.team_name_crosswalk(spark, tables_dir)
    read = lambda table, column: {r[0] for r in spark.read.parquet(f"{tables_dir}/{table}.parquet").select(column).collect()} - {None}
    names = {"feed": read("match_records", "home_team_name") | read("match_records", "away_team_name"), "squads": read("squad_lists", "team"),
             "pages": {r.heading for r in pages.squad_table_extract(spark, tables_dir).collect()}}
    matches = plain_matches(set.union(*names.values()), read("team_registry", "team"))
    assert sorted(map(tuple, found.collect())) == sorted((s, n, *matches[n]) for s in names for n in names[s])


def test_crosswalk_joins_on_equality(spark):
    names = spark.createDataFrame([("a",)], "name string")
    plan = match_registry(names, spark.createDataFrame([("a",)], "team string"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_squad_sizes_have_every_status(spark):
    # Made-up sizes under several spellings, with headings that are no team and missing values.
    lists = [("a", 2000, 23), (" A", 2000, 23), ("b", 2000, 0), ("c", 2000, 20), ("C", 2000, 22), ("a", 2001, None), ("a", None, 1), ("Notes", 2000, 3), ("d", 2000, 5)]
    pages = [("<b>A</b>", 2000, 23), ("b", 2000, -1), ("c", 2000, 22), ("c", 2000, 22), ("a", 2002, 11), (None, 2000, 1)]
    table = lambda rows: spark.createDataFrame(rows, "name string, year int, size int")
    found = compare_squad_sizes(table(lists), table(pages), spark.createDataFrame([(t,) for t in "abcd"], "team string"))
    assert sorted(map(tuple, found.collect())) == [
        (2000, "a", [23], [23], "agree"), (2000, "b", [0], [-1], "conflict"), (2000, "c", [20, 22], [22], "conflict"),
        (2000, "d", [5], [], "only_list"), (2002, "a", [], [11], "only_page")]


def test_squad_sizes_of_both_sources_are_compared(spark, tables_dir):
    teams = {(r.source, r.name): r.registry_team for r in pages.team_name_crosswalk(spark, tables_dir).collect()}
    sizes = {}
    rows = [("squads", r.team, r.year, r.players_listed) for r in spark.read.parquet(f"{tables_dir}/squad_lists.parquet").collect()]
    rows += [("pages", r.heading, r.year, r.n_rows) for r in pages.squad_table_extract(spark, tables_dir).collect()]
    for source, name, year, size in rows:
        team = teams.get((source, name))
        if None not in (team, year, size):
            sizes.setdefault((year, team), {"squads": set(), "pages": set()})[source].add(size)
    found = pages.squad_source_reconciliation(spark, tables_dir).collect()
    assert {(r.year, r.registry_team): (r.list_sizes, r.page_sizes) for r in found} == {k: (sorted(v["squads"]), sorted(v["pages"])) for k, v in sizes.items()}
    assert len(found) == len(sizes)
