-- Registry rows whose first or last year disagrees with the seasons seen in the feed.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
s AS (
    SELECT year, home_team_name AS team, 'home' AS side, home_team_goals AS gf, away_team_goals AS ga
    FROM cur WHERE year IS NOT NULL AND home_team_name IS NOT NULL
    UNION ALL
    SELECT year, away_team_name, 'away', away_team_goals, home_team_goals
    FROM cur WHERE year IS NOT NULL AND away_team_name IS NOT NULL
),
spans AS (
    SELECT team, min(year) AS observed_first_year, max(year) AS observed_last_year
    FROM s GROUP BY team
)
SELECT r.team, r.first_year AS registry_first_year, r.last_year AS registry_last_year,
       spans.observed_first_year, spans.observed_last_year
FROM team_registry r JOIN spans ON r.team = spans.team
WHERE (r.first_year IS NOT NULL AND r.first_year <> spans.observed_first_year)
   OR (r.last_year IS NOT NULL AND r.last_year <> spans.observed_last_year)
