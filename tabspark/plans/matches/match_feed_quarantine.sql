-- Every rejected feed row with its reason.
SELECT match_id, loaded_at,
       CASE WHEN home_team_name IS NULL OR away_team_name IS NULL THEN 'missing_team'
            ELSE 'missing_year' END AS reason
FROM match_records
WHERE year IS NULL OR home_team_name IS NULL OR away_team_name IS NULL
