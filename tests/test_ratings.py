"""Team strengths, bracket checks and exact quantiles against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators import running, team_stats

MATCH = "match_id long, loaded_at long, year int, home_team_name string, away_team_name string, home_team_goals int, away_team_goals int"


def dense_strengths(matches):
    """Newton's method on the whole matrix."""
    played = [m for m in matches if None not in m[3:] and m[3] != m[4]]
    teams = sorted({t for m in played for t in m[3:5]})
    place = {t: i for i, t in enumerate(teams)}
    s = np.zeros(len(teams))
    for _ in range(100):
        slope, curve = s.copy(), np.eye(len(s))
        for *_, a, b, x, y in played:
            i, j = place[a], place[b]
            p = 1 / (1 + np.exp(s[j] - s[i]))
            e, h = p - (1.0 if x > y else 0.5 if x == y else 0.0), p * (1 - p)
            slope[[i, j]] += e, -e
            curve[i, i] += h
            curve[j, j] += h
            curve[i, j] -= h
            curve[j, i] -= h
        s -= np.linalg.solve(curve, slope)
    return {t: (sum(t in m[3:5] for m in played), s[place[t]]) for t in teams}


def bracket(edition, first=0):
    """The knockout rows of a made-up edition, its first team of each match winning; rounds before ``first`` are absent."""
    teams, rows = [f"t{i}" for i in range(16 >> first)], []
    for stage in list(team_stats.KNOCKOUT_ROUNDS)[first:]:
        rows += [[edition, f" {stage.upper()}", a, b, 1, 0, None] for a, b in zip(teams[::2], teams[1::2])]
        teams = teams[::2]
    return rows


def test_brackets_have_every_status(spark):
    cases = {}

    def case(status, rows, edit=lambda rows: None):
        edit(rows)
        cases[len(cases)] = (sum(r[1] != "Group A" for r in rows), status)
        return [[len(cases) - 1, *r[1:]] for r in rows]

    def put(place, value):
        return lambda rows: rows[place[0]].__setitem__(place[1], value)

    def penalties(rows):
        rows[0][4:] = [None, 2, f"{rows[0][3]} win on penalties (4 - 3)"]

    rows = [
        *case("consistent", bracket(0)), *case("consistent", bracket(0, 1)), *case("consistent", bracket(0, 3)),
        *case("consistent", bracket(0), put((8, 2), "<b>T0</b> ")), *case("consistent", bracket(0), put((0, 4), 0)),
        *case("inconsistent", bracket(0), penalties), *case("inconsistent", bracket(0), put((0, 5), 2)), *case("inconsistent", bracket(0), put((8, 2), "new")),
        *case("inconsistent", bracket(0), put((8, 2), "t4")), *case("unreadable", bracket(0), put((14, 3), None)), *case("unreadable", bracket(0), put((0, 2), "a�")),
        *case("wrong_size", bracket(0)[1:]), *case("wrong_size", bracket(0)[:14]), *case("wrong_size", bracket(0) * 2), *case("wrong_size", [[0, "Group A", None, "x", 1, 1, None]]),
    ]
    df = spark.createDataFrame(rows, "edition_id long, stage string, home_team_name string, away_team_name string, home_team_goals int, away_team_goals int, win_conditions string")
    assert {r.edition_id: (r.knockout_matches, r.status) for r in team_stats.bracket_consistency(df).collect()} == cases


def test_quantiles_of_large_groups_are_exact(spark):
    df = spark.range(200_000).select((F.col("id") % 2 * F.lit(None)).alias("g"), (F.xxhash64("id") / 1e9).alias("v"))
    df = df.unionByName(spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 7.0), (2, None)], "g long, v double").select(F.col("g").cast(df.schema["g"].dataType), "v"))
    found = {r.g: (r.a, r.b) for r in running.quantiles(df, ["g"], "v", {"a": 0.5, "b": 0.95}).collect()}
    values = {k: g.v.to_numpy() for k, g in df.where("v is not null").toPandas().groupby("g", dropna=False)}
    assert len(found) == len(values)
    for k, v in values.items():
        assert found[None if np.isnan(k) else k] == pytest.approx(tuple(np.quantile(v, [0.5, 0.95])), rel=1e-12)


def test_small_tables_take_one_range(spark):
    assert running.in_ranges(spark.range(50), [], ["id"]).select("_range").distinct().count() == 1
