-- Career totals per team name over current matches with a year.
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
)
SELECT team, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS seasons, count(*) AS matches,
       count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws,
       CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against
FROM s GROUP BY team
