-- Ten best team-seasons of each year by win rate, then matches, then name.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM cur
    WHERE year IS NOT NULL AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL
),
s AS (
    SELECT year, home_team_name AS team, home_team_goals AS gf, away_team_goals AS ga FROM m
    UNION ALL
    SELECT year, away_team_name, away_team_goals, home_team_goals FROM m
),
stats AS (
    SELECT year, team,
           CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
           CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
           count(*) AS matches_played,
           CAST(coalesce(sum(gf), 0) - coalesce(sum(ga), 0) AS BIGINT) AS goal_diff,
           count(*) FILTER (WHERE gf > ga) AS wins,
           CAST(count(*) FILTER (WHERE gf > ga) AS DOUBLE) / count(*) AS win_rate
    FROM s GROUP BY year, team
)
SELECT year, CAST(rk AS INTEGER) AS rank, team, win_rate, matches_played FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY win_rate DESC, matches_played DESC, team) AS rk
    FROM stats
) WHERE rk <= 10
