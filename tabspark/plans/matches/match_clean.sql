-- Exact duplicates removed, rows missing a team dropped, team and goal columns renamed.
SELECT DISTINCT match_id, edition_id, year, stage,
       home_team_name AS home_team, away_team_name AS away_team,
       home_team_goals AS home_goals, away_team_goals AS away_goals,
       win_conditions, competition, attendance, notes, played_at, loaded_at
FROM match_records
WHERE home_team_name IS NOT NULL AND away_team_name IS NOT NULL
