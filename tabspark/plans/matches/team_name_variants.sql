-- Loose team names (markup removed, stripped, lower-cased) with more than one stored spelling.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
names AS (
    SELECT team, count(*) AS sides FROM (
        SELECT home_team_name AS team FROM cur UNION ALL SELECT away_team_name FROM cur
    ) WHERE team IS NOT NULL GROUP BY team
),
keyed AS (
    SELECT *, lower(regexp_replace(regexp_replace(team, '<[^>]*>', '', 'g'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key
    FROM names
)
SELECT name_key, count(*) AS n_variants, CAST(sum(sides) AS BIGINT) AS sides, list_sort(list(team)) AS variants
FROM keyed GROUP BY name_key HAVING count(*) > 1
