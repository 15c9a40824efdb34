-- Team-season totals of every monthly publication, each computed from all rows delivered before it, compared with the month before.
WITH months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', loaded_at)), max(date_trunc('month', loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS published_on
    FROM match_records
),
cur AS (
    SELECT published_on, year, home_team_name, away_team_name, home_team_goals, away_team_goals
    FROM months JOIN match_records ON loaded_at < published_on
    QUALIFY row_number() OVER (PARTITION BY published_on, match_id ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM cur WHERE year IS NOT NULL AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL
),
s AS (
    SELECT published_on, year, home_team_name AS team, home_team_goals AS gf, away_team_goals AS ga FROM m
    UNION ALL
    SELECT published_on, year, away_team_name, away_team_goals, home_team_goals FROM m
),
t AS (
    SELECT published_on, year, team, count(*) AS matches_played, count(*) FILTER (WHERE gf > ga) AS wins,
           CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against
    FROM s GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (CAST(published_on + INTERVAL 1 MONTH AS DATE) AS published_on) FROM t
    WHERE published_on < (SELECT max(published_on) FROM months)
)
SELECT coalesce(t.published_on, e.published_on) AS published_on, coalesce(t.year, e.year) AS year, coalesce(t.team, e.team) AS team,
       CASE WHEN e.team IS NULL THEN 'new' WHEN t.team IS NULL THEN 'removed' ELSE 'changed' END AS change,
       t.matches_played, t.wins, t.goals_for, t.goals_against,
       e.matches_played AS old_matches_played, e.wins AS old_wins, e.goals_for AS old_goals_for, e.goals_against AS old_goals_against
FROM t FULL JOIN earlier e ON t.published_on = e.published_on AND t.year = e.year AND t.team = e.team
WHERE (t.matches_played, t.wins, t.goals_for, t.goals_against) IS DISTINCT FROM (e.matches_played, e.wins, e.goals_for, e.goals_against)
