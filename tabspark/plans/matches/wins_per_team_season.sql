-- Matches won per (year, team) among current matches.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
w AS (
    SELECT year,
           CASE WHEN home_team_goals > away_team_goals THEN home_team_name
                WHEN home_team_goals < away_team_goals THEN away_team_name END AS team
    FROM cur
)
SELECT year, team, count(*) AS wins
FROM w WHERE year IS NOT NULL AND team IS NOT NULL
GROUP BY year, team
