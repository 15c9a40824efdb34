-- All-time record per unordered pair of team names.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT least(home_team_name, away_team_name) AS team_a,
           greatest(home_team_name, away_team_name) AS team_b,
           CASE WHEN home_team_name < away_team_name THEN home_team_goals ELSE away_team_goals END AS ga,
           CASE WHEN home_team_name < away_team_name THEN away_team_goals ELSE home_team_goals END AS gb
    FROM cur
    WHERE home_team_name IS NOT NULL AND away_team_name IS NOT NULL
      AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
      AND home_team_name <> away_team_name
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS team_a_wins,
       count(*) FILTER (WHERE ga < gb) AS team_b_wins,
       count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS team_a_goals,
       CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM m GROUP BY team_a, team_b
