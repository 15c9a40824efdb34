-- Home-side sums over raw 1998-2022 rows with wins from either side.
WITH r AS (SELECT * FROM match_records WHERE year BETWEEN 1998 AND 2022),
s AS (
    SELECT year, home_team_name AS team, 1 AS home, home_team_goals AS gf, away_team_goals AS ga FROM r
    UNION ALL
    SELECT year, away_team_name, 0, away_team_goals, home_team_goals FROM r
)
SELECT year, team,
       CAST(coalesce(sum(gf) FILTER (WHERE home = 1), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(ga) FILTER (WHERE home = 1), 0) AS BIGINT) AS goals_against,
       count(*) FILTER (WHERE home = 1) AS matches_played,
       CAST(coalesce(sum(gf) FILTER (WHERE home = 1), 0) - coalesce(sum(ga) FILTER (WHERE home = 1), 0) AS BIGINT) AS goal_diff,
       count(*) FILTER (WHERE gf > ga) AS wins,
       CASE WHEN count(*) FILTER (WHERE home = 1) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE gf > ga) AS DOUBLE) / count(*) FILTER (WHERE home = 1) END AS win_rate
FROM s WHERE team IS NOT NULL GROUP BY year, team
