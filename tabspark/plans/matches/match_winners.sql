-- Winner of every current match from its score.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
)
SELECT match_id, year,
       CASE WHEN home_team_goals > away_team_goals THEN home_team_name
            WHEN home_team_goals < away_team_goals THEN away_team_name END AS winner
FROM cur
