-- Team-seasons labelled 1 when the team played a match whose stage mentions 'final'.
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
),
fin AS (
    SELECT DISTINCT year, team FROM (
        SELECT year, home_team_name AS team FROM cur WHERE contains(lower(stage), 'final')
        UNION ALL
        SELECT year, away_team_name FROM cur WHERE contains(lower(stage), 'final')
    ) WHERE year IS NOT NULL AND team IS NOT NULL
)
SELECT s.year, s.team, CASE WHEN fin.team IS NULL THEN 0 ELSE 1 END AS is_finalist
FROM stats s LEFT JOIN fin ON fin.year = s.year AND fin.team = s.team
