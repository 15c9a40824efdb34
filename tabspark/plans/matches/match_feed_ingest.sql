-- Every valid feed row (year and both team names present), unchanged.
SELECT * FROM match_records
WHERE year IS NOT NULL AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL
