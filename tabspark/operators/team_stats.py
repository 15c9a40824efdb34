"""Per-team statistics from head-to-head match records.

Every match is turned into one row per side with ``inline(array(...))`` and a
single aggregation groups those rows; there is no per-side pass and no union.
Partial aggregation runs map-side, so a team that plays a large share of all
matches only adds one partial row per map task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.functions.numbers import safe_ratio
from tabspark.functions.text import strip_all, text_before

HOME, AWAY = "home_team_name", "away_team_name"
HOME_GOALS, AWAY_GOALS = "home_team_goals", "away_team_goals"

# Columns of the feed that the team statistics read.
STAT_COLUMNS = ["match_id", "loaded_at", "year", HOME, AWAY, HOME_GOALS, AWAY_GOALS]


def loose_name(col: Column) -> Column:
    """A team name without markup tags and surrounding white space, lower-cased."""
    return F.lower(strip_all(F.regexp_replace(col, "<[^>]*>", "")))


def match_winner(home: Column, away: Column, home_goals: Column, away_goals: Column) -> Column:
    """The side with strictly more goals; NULL on a draw or a missing score."""
    return F.when(home_goals > away_goals, home).when(home_goals < away_goals, away)


def knockout_winner(home: Column, away: Column, home_goals: Column, away_goals: Column, win_conditions: Column) -> Column:
    """The side with more goals or, on equal or missing goals, the one named as winning on penalties; else NULL."""
    on_penalties = F.when(win_conditions.startswith(F.concat(home, F.lit(" win on penalties"))), home).when(
        win_conditions.startswith(F.concat(away, F.lit(" win on penalties"))), away)
    return F.when(home_goals > away_goals, home).when(home_goals < away_goals, away).otherwise(on_penalties)


def side_rows(matches: DataFrame, *carry: str) -> DataFrame:
    """One row per (match, side): ``team``, ``side``, ``goals_for``, ``goals_against``.

    ``carry`` columns are copied onto both rows.
    """
    def side(name: str, team: str, gf: str, ga: str) -> Column:
        return F.struct(
            F.lit(name).alias("side"),
            F.col(team).alias("team"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    return matches.select(
        *carry,
        F.inline(F.array(side("home", HOME, HOME_GOALS, AWAY_GOALS),
                         side("away", AWAY, AWAY_GOALS, HOME_GOALS))),
    )


def _won(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, 1).otherwise(0)


def _drawn(gf: Column, ga: Column) -> Column:
    return F.when(gf == ga, 1).otherwise(0)


def season_totals(sides: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Sum side rows per ``keys``: goals for/against (NULL as 0), matches, wins and ``more``."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides.groupBy(*keys).agg(
        F.sum(F.coalesce(gf, F.lit(0))).cast("bigint").alias("goals_for"),
        F.sum(F.coalesce(ga, F.lit(0))).cast("bigint").alias("goals_against"),
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(_won(gf, ga)).cast("bigint").alias("wins"),
        *more,
    )


def complete_matches(current: DataFrame) -> DataFrame:
    """Current matches with a year and both team names."""
    return current.where(
        F.col("year").isNotNull() & F.col(HOME).isNotNull() & F.col(AWAY).isNotNull()
    )


def team_season_stats(current: DataFrame) -> DataFrame:
    """One row per (year, team) over matches with a year and both names.

    Columns: year, team, goals_for, goals_against, matches_played, goal_diff,
    wins, win_rate.
    """
    return _with_rates(season_totals(side_rows(complete_matches(current), "year"), ["year", "team"]))


def _with_rates(totals: DataFrame, *more: str | Column) -> DataFrame:
    return totals.select(
        "year", "team", "goals_for", "goals_against", "matches_played",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        "wins",
        safe_ratio(F.col("wins"), F.col("matches_played")).alias("win_rate"),
        *more,
    )


def labelled_season_stats(current: DataFrame, final: Column) -> DataFrame:
    """:func:`team_season_stats` with ``is_finalist``: 1 if the team played a match for which ``final`` holds.

    Statistics and label come from one aggregation. A match that lacks the other
    side's name counts for the label only.
    """
    complete = F.col(HOME).isNotNull() & F.col(AWAY).isNotNull()
    matches = current.where(F.col("year").isNotNull()).select("*", final.alias("_final"), complete.alias("_complete"))
    sides = side_rows(matches, "year", "_final", "_complete").where(F.col("team").isNotNull())
    goals = {c: F.when(F.col("_complete"), F.col(c)) for c in ("goals_for", "goals_against")}
    totals = season_totals(
        sides.withColumns(goals), ["year", "team"],
        F.count_if("_complete").alias("_played"), F.max(F.col("_final").cast("int")).alias("_label"))
    return _with_rates(
        totals.where(F.col("_played") > 0).withColumn("matches_played", F.col("_played")),
        F.coalesce("_label", F.lit(0)).alias("is_finalist"))


def with_earlier_seasons(seasons: DataFrame) -> DataFrame:
    """Replace each team-season's ``goal_diff`` and ``win_rate`` by those of the team's earlier seasons together.

    ``appearances`` counts these. For a team's first season it is 0 and the others are NULL.
    """
    earlier = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    wins, matches = F.sum("wins").over(earlier), F.sum("matches_played").over(earlier)
    return seasons.select(
        "year", "team", "is_finalist", F.sum("goal_diff").over(earlier).alias("goal_diff"),
        safe_ratio(wins, matches).alias("win_rate"), F.count("*").over(earlier).cast("int").alias("appearances"))


def season_restatements(feed: DataFrame) -> DataFrame:
    """How the team-season totals of each monthly publication differ from those of the month before.

    Totals are published on the first day of every month at 00:00 from the newest version of
    every match delivered before. ``feed`` holds all delivered versions. A version enters the totals with the first publication
    after its delivery and leaves them with the first after the next version's, so the
    publications are running sums of these changes and none is computed from all matches.
    ``change`` is 'new', 'removed' or 'changed'; the ``old_`` columns hold the totals of the month before.
    """
    def published(loaded_at: Column) -> Column:
        return F.add_months(F.trunc(loaded_at.cast("date"), "month"), 1)

    # A repeated row is followed by its like at once, so it never enters.
    following = F.lead("loaded_at").over(Window.partitionBy("match_id").orderBy("loaded_at"))
    versions = feed.select(*STAT_COLUMNS, published(F.col("loaded_at")).alias("_enters"), published(following).alias("_leaves"))
    versions = complete_matches(versions.where(F.col("_leaves").isNull() | (F.col("_enters") < F.col("_leaves"))))
    moves = F.inline(F.array(*(F.struct(F.col(c).alias("published_on"), F.lit(sign).alias("sign")) for c, sign in (("_enters", 1), ("_leaves", -1)))))
    sides = side_rows(versions, "year", "_enters", "_leaves").select("year", "team", "goals_for", "goals_against", moves).where("published_on is not null")

    gf, ga = F.col("goals_for"), F.col("goals_against")
    amounts = {"matches_played": F.lit(1), "wins": _won(gf, ga), "goals_for": F.coalesce(gf, F.lit(0)), "goals_against": F.coalesce(ga, F.lit(0))}
    changes = sides.groupBy("year", "team", "published_on").agg(*(F.sum(F.col("sign") * x).alias(c) for c, x in amounts.items()))
    so_far = Window.partitionBy("year", "team").orderBy("published_on")
    totals = changes.select("published_on", "year", "team", *(F.sum(c).over(so_far).alias(c) for c in amounts), *(F.col(c).alias(f"_{c}") for c in amounts))
    differs = reduce(or_, (F.col(f"_{c}") != 0 for c in amounts))
    now, before = F.col("matches_played") > 0, F.col("matches_played") > F.col("_matches_played")
    return totals.where(differs).select(
        "published_on", "year", "team", F.when(~before, "new").when(~now, "removed").otherwise("changed").alias("change"),
        *(F.when(now, F.col(c)).alias(c) for c in amounts), *(F.when(before, F.col(c) - F.col(f"_{c}")).alias(f"old_{c}") for c in amounts))


def group_standings(current: DataFrame) -> DataFrame:
    """The final table of every group of every edition.

    Groups are the stages that start with 'group '. Spellings of a team that
    differ only by markup, surrounding white space or case are one team. A win gives
    3 points and a draw 1. Teams equal in points, goal difference and goals share a position.
    """
    stage = F.lower(strip_all(F.col("stage")))
    names = {c: loose_name(F.col(c)) for c in (HOME, AWAY)}
    played = current.where(stage.startswith("group ")).dropna(subset=[HOME, AWAY, HOME_GOALS, AWAY_GOALS])
    sides = side_rows(played.withColumn("group_name", stage).withColumns(names).where(F.col(HOME) != F.col(AWAY)), "edition_id", "group_name")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = sides.groupBy("edition_id", "group_name", "team").agg(
        F.count("*").alias("played"), F.count_if(gf > ga).alias("won"), F.count_if(gf == ga).alias("drawn"), F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"),
    ).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best_first = Window.partitionBy("edition_id", "group_name").orderBy(F.desc("points"), (gf - ga).desc(), gf.desc())
    return table.withColumn("position", F.rank().over(best_first))


def team_season_stats_text_wins(current: DataFrame, delimiter: str = "after") -> DataFrame:
    """Team-season statistics whose wins come from the win-conditions text.

    The winner text is the part of ``win_conditions`` before the first
    ``delimiter``, stripped; a team wins a match when that text equals its name
    exactly. Goals and matches are as in :func:`team_season_stats`.
    """
    matches = complete_matches(current).withColumn(
        "_winner_text", text_before(F.col("win_conditions"), delimiter)
    )
    sides = side_rows(matches, "year", "_winner_text")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    totals = sides.groupBy("year", "team").agg(
        F.sum(F.coalesce(gf, F.lit(0))).cast("bigint").alias("goals_for"),
        F.sum(F.coalesce(ga, F.lit(0))).cast("bigint").alias("goals_against"),
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(F.col("_winner_text") == F.col("team")).alias("wins"),
    )
    return totals.select(
        "year", "team", "goals_for", "goals_against", "matches_played",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        "wins",
        safe_ratio(F.col("wins"), F.col("matches_played")).alias("win_rate"),
    )


def team_season_stats_home_only(matches: DataFrame, first_year: int = 1998,
                                last_year: int = 2022) -> DataFrame:
    """Team-season statistics as the original training step computed them.

    Raw rows (no deduplication, every version) of ``first_year``..``last_year``;
    goals and matches from home rows only (0 for a team seen only away), wins
    from either side, ``win_rate`` 0 when there are no home matches.
    """
    rows = matches.where(F.col("year").between(first_year, last_year))
    sides = side_rows(rows, "year").where(F.col("team").isNotNull())
    gf, ga = F.col("goals_for"), F.col("goals_against")
    home = F.col("side") == "home"
    totals = sides.groupBy("year", "team").agg(
        F.sum(F.when(home, F.coalesce(gf, F.lit(0))).otherwise(0)).cast("bigint").alias("goals_for"),
        F.sum(F.when(home, F.coalesce(ga, F.lit(0))).otherwise(0)).cast("bigint").alias("goals_against"),
        F.count_if(home).alias("matches_played"),
        F.sum(_won(gf, ga)).cast("bigint").alias("wins"),
    )
    return totals.select(
        "year", "team", "goals_for", "goals_against", "matches_played",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        "wins",
        F.coalesce(safe_ratio(F.col("wins"), F.col("matches_played")), F.lit(0.0)).alias("win_rate"),
    )


def side_stats(current: DataFrame) -> DataFrame:
    """Per (year, team, side): goals for, goals against and matches.

    Matches need a year; a NULL name skips that side only.
    """
    sides = side_rows(current.where(F.col("year").isNotNull()), "year")
    sides = sides.where(F.col("team").isNotNull())
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides.groupBy("year", "team", "side").agg(
        F.sum(F.coalesce(gf, F.lit(0))).cast("bigint").alias("goals_for"),
        F.sum(F.coalesce(ga, F.lit(0))).cast("bigint").alias("goals_against"),
        F.count(F.lit(1)).alias("matches"),
    )


def career_summary(current: DataFrame) -> DataFrame:
    """Career totals per team name over matches with a year.

    Aggregates per (team, year) first, then per team, so counting distinct
    seasons needs no extra expand and each step pre-aggregates map-side.
    """
    sides = side_rows(current.where(F.col("year").isNotNull()), "year")
    sides = sides.where(F.col("team").isNotNull())
    gf, ga = F.col("goals_for"), F.col("goals_against")
    per_season = sides.groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(_won(gf, ga)).alias("wins"),
        F.sum(_drawn(gf, ga)).alias("draws"),
        F.sum(F.coalesce(gf, F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(ga, F.lit(0))).alias("goals_against"),
    )
    return per_season.groupBy("team").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("matches").cast("bigint").alias("matches"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("draws").cast("bigint").alias("draws"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )


def head_to_head(current: DataFrame) -> DataFrame:
    """All-time record per unordered pair of team names.

    ``team_a`` is the smaller name by code point. Only matches with both names,
    both goals and two different names count.
    """
    m = current.where(
        F.col(HOME).isNotNull() & F.col(AWAY).isNotNull()
        & F.col(HOME_GOALS).isNotNull() & F.col(AWAY_GOALS).isNotNull()
        & (F.col(HOME) != F.col(AWAY))
    )
    home_is_a = F.col(HOME) < F.col(AWAY)
    a_goals = F.when(home_is_a, F.col(HOME_GOALS)).otherwise(F.col(AWAY_GOALS))
    b_goals = F.when(home_is_a, F.col(AWAY_GOALS)).otherwise(F.col(HOME_GOALS))
    m = m.select(
        F.least(HOME, AWAY).alias("team_a"),
        F.greatest(HOME, AWAY).alias("team_b"),
        a_goals.alias("ga"),
        b_goals.alias("gb"),
    )
    return m.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


def wins_per_season(current: DataFrame) -> DataFrame:
    """Matches won per (year, winner name); draws and missing scores excluded."""
    winner = match_winner(F.col(HOME), F.col(AWAY), F.col(HOME_GOALS), F.col(AWAY_GOALS))
    return (
        current.select("year", winner.alias("team"))
        .where(F.col("year").isNotNull() & F.col("team").isNotNull())
        .groupBy("year", "team")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def is_final_stage(stage: Column) -> Column:
    """True when the stage, stripped, is 'final' in any letter case."""
    return F.lower(strip_all(stage)) == "final"


def mentions_final(stage: Column) -> Column:
    """True when the stage contains 'final' in any letter case (NULL stage: false)."""
    return F.coalesce(F.lower(stage).contains("final"), F.lit(False))


def edition_results(current: DataFrame) -> DataFrame:
    """Per edition: competition, year, matches, goals and the champion of its final.

    The champion is the final's side with more goals; on equal or missing goals
    the side named as winning on penalties in ``win_conditions``. An edition
    without exactly one final has no champion.
    """
    hg, ag = F.col(HOME_GOALS), F.col(AWAY_GOALS)
    champion = knockout_winner(F.col(HOME), F.col(AWAY), hg, ag, F.col("win_conditions"))
    final = is_final_stage(F.col("stage"))
    agg = current.groupBy("edition_id").agg(
        F.max("competition").alias("competition"),
        F.max("year").alias("year"),
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.coalesce(hg, F.lit(0)) + F.coalesce(ag, F.lit(0))).cast("bigint").alias("goals"),
        F.count_if(final).alias("_finals"),
        F.max(F.when(final, F.struct(champion.alias("c")))).alias("_final"),
    )
    return agg.select(
        "edition_id", "competition", "year", "matches", "goals",
        F.when(F.col("_finals") == 1, F.col("_final.c")).alias("champion"),
    )


KNOCKOUT_ROUNDS = {"round of 16": 8, "quarter-finals": 4, "semi-finals": 2, "final": 1}    # and their matches


def bracket_consistency(current: DataFrame) -> DataFrame:
    """Per edition, whether its knockout matches form one bracket: ``edition_id``, ``knockout_matches`` and ``status``.

    ``status`` is the first that holds of: ``wrong_size`` unless the rounds have 8, 4,
    2 and 1 matches, of which the first rounds may be absent; ``unreadable`` if a name is missing or has an unreadable
    character; ``consistent`` if of every match exactly one side, its winner if it has one, plays in the next round, and
    no one else does; ``inconsistent``. Only the matches of editions of the right size, 15 at most, are brought together.
    """
    sizes = list(KNOCKOUT_ROUNDS.values())
    stage = F.lower(strip_all(F.col("stage")))
    number = F.coalesce(*(F.when(stage == name, i) for i, name in enumerate(KNOCKOUT_ROUNDS)))
    home, away = F.col(HOME), F.col(AWAY)
    winner = knockout_winner(home, away, F.col(HOME_GOALS), F.col(AWAY_GOALS), F.col("win_conditions"))
    matches = current.select("edition_id", number.alias("r"), loose_name(home).alias("a"), loose_name(away).alias("b"), loose_name(winner).alias("w"),
                             F.coalesce(home.contains("\ufffd") | away.contains("\ufffd"), F.lit(True)).alias("odd"))
    editions = matches.groupBy("edition_id").agg(
        F.count("r").alias("knockout_matches"), F.array(*(F.count_if(F.col("r") == i) for i in range(4))).alias("sizes"),
        F.coalesce(F.max(F.when(F.col("r").isNotNull(), F.col("odd"))), F.lit(False)).alias("odd"))
    right_sizes = [F.array(*(F.lit(n if i >= first else 0).cast("long") for i, n in enumerate(sizes))) for first in range(4)]
    editions = editions.withColumn("right", F.col("sizes").isin(right_sizes))

    readable = editions.where(F.col("right") & ~F.col("odd")).select("edition_id")
    rounds = matches.where(F.col("r").isNotNull()).join(readable, "edition_id").groupBy("edition_id").agg(F.collect_list(F.struct("r", "a", "b", "w")).alias("m"))
    sides = lambda r: F.flatten(F.transform(F.filter("m", lambda x: x["r"] == r), lambda x: F.array(x["a"], x["b"])))

    def advances(match: Column) -> Column:
        teams = sides(match["r"] + 1)
        a, b = F.array_contains(teams, match["a"]), F.array_contains(teams, match["b"])
        return (a != b) & (match["w"].isNull() | F.array_contains(teams, match["w"]))

    one_each = F.forall("m", lambda x: (x["r"] == 3) | advances(x))
    no_one_else = [(F.size(sides(F.lit(r))) == 0) | (F.size(F.array_except(sides(F.lit(r + 1)), sides(F.lit(r)))) == 0) for r in range(3)]
    fits = rounds.select("edition_id", (one_each & no_one_else[0] & no_one_else[1] & no_one_else[2]).alias("fits"))
    status = F.when(~F.col("right"), "wrong_size").when(F.col("odd"), "unreadable").when(F.col("fits"), "consistent").otherwise("inconsistent")
    return editions.join(fits, "edition_id", "left").select("edition_id", "knockout_matches", status.alias("status"))
