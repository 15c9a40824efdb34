-- Feed team names with no exact registry team; near_match when a trimmed, lower-cased spelling matches.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
names AS (
    SELECT team, count(*) AS sides FROM (
        SELECT home_team_name AS team FROM cur UNION ALL SELECT away_team_name FROM cur
    ) WHERE team IS NOT NULL GROUP BY team
),
loose AS (
    SELECT DISTINCT lower(regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k FROM team_registry
)
SELECT n.team, n.sides,
       EXISTS (SELECT 1 FROM loose WHERE loose.k = lower(regexp_replace(n.team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS near_match
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM team_registry r WHERE r.team = n.team)
